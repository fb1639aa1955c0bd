"""Compare executor-side numerical kernels with brute force on generated inputs."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.kernels import cooccurrence, least_squares, scoring
from ratewright.kernels.arrays import from_bytes, to_bytes, to_lists, to_matrix
from tests import brute_force

RANK = 3
LONGS = pa.list_(pa.int64())
DOUBLES = pa.list_(pa.float64())

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
ids = st.integers(-3, 12)
# A small value set produces many ties; large magnitudes make results sensitive to summation order.
elements = st.sampled_from([0.0, 0.0, 1.0, -1.0, 0.1, 0.3, 1e17, -1e17])
sides = st.dictionaries(
    ids, st.lists(elements, min_size=RANK, max_size=RANK), min_size=1
)
baskets = st.dictionaries(ids, st.sets(ids, min_size=1))


def tile_side(vectors, paired_ids=()):
    return pa.table(
        {
            "id": list(vectors),
            "features": pa.array(vectors.values(), DOUBLES),
            "paired": pa.array([sorted(paired_ids) or None] * len(vectors), LONGS),
        }
    )


@hypothesis_settings
@given(sides, sides, st.sets(ids), st.integers(1, 6))
def test_top_k_in_tile_matches_full_sort(left, right, excluded, k):
    actual = scoring.find_top_k_in_tile(
        tile_side(left, excluded), tile_side(right), RANK, k
    )
    candidates = {key: vector for key, vector in right.items() if key not in excluded}
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (key, position, *entry)
        for key, vector in left.items()
        for position, entry in enumerate(
            brute_force.rank_partners(vector, candidates)[:k], 1
        )
    ]


@hypothesis_settings
@given(sides, sides, st.sets(ids))
def test_outranking_candidate_counts_match_full_sort(left, right, seen):
    target = next(iter(right))
    rankings = [
        dict(brute_force.rank_partners(vector, right)) for vector in left.values()
    ]
    queries = tile_side(left, seen).append_column("partner", [[target] * len(left)])
    queries = queries.append_column(
        "score", [[ranking[target] for ranking in rankings]]
    )
    actual = scoring.count_outranking_candidates(queries, tile_side(right), RANK)
    outranking_ids = [
        list(ranking)[: list(ranking).index(target)] for ranking in rankings
    ]
    assert actual["n_ahead"].to_pylist() == [len(items) for items in outranking_ids]
    assert actual["n_paired_ahead"].to_pylist() == [
        len(seen & set(items)) for items in outranking_ids
    ]


@hypothesis_settings
@given(baskets, baskets)
def test_cooccurrence_counts_match_brute_force(left, right):
    tables = [
        pa.table(
            {"user_id": list(side), "items": pa.array(map(list, side.values()), LONGS)}
        )
        for side in (left, right)
    ]
    actual = cooccurrence.common_users(*tables).to_pylist()
    expected = Counter(
        pair for user in left for pair in product(left[user], right.get(user, ()))
    )
    assert {
        (row["item_id"], row["neighbour_id"]): row["n_common"] for row in actual
    } == expected


@hypothesis_settings
@given(
    st.lists(st.tuples(ids, ids, st.integers(-1, 10)), min_size=1), st.integers(1, 9)
)
def test_solutions_are_independent_of_batch_boundaries(rows, batch_size):
    rows = sorted(rows)
    item_factors = {
        item: np.random.default_rng(item + 3).normal(size=RANK) for _, item, _ in rows
    }
    users, items, ratings = zip(*rows)
    features = to_lists(np.array([item_factors[item] for item in items]))
    entries = pa.table(
        {"id": users, "n": [1] * len(rows), "total": ratings, "features": features}
    )
    objective = least_squares.Objective(RANK, reg_param=0.1)
    partial_equations = least_squares.compute_partial_equations(
        entries.to_batches(batch_size), objective
    )
    solutions = pa.Table.from_batches(
        least_squares.solve_equations(partial_equations, objective)
    ).to_pylist()
    assert {row["id"]: row["n_ratings"] for row in solutions} == Counter(users)
    expected = brute_force.solve_side(rows, brute_force.USER, item_factors)
    brute_force.assert_same_vectors(
        {row["id"]: row["features"] for row in solutions}, expected
    )


def test_nonnegative_solutions_satisfy_kkt_conditions():
    rng = np.random.default_rng(0)
    n_ids = 500
    entries_per_id = 9
    rank = 12
    reg_param = 1e-3
    vectors = rng.normal(size=(n_ids * entries_per_id, rank)) + 3 * rng.normal(
        size=(n_ids * entries_per_id, 1)
    )
    ratings = rng.normal(size=len(vectors))
    objective = least_squares.Objective(rank, reg_param, nonnegative=True)
    entries = (
        np.full(n_ids, entries_per_id),
        np.arange(len(vectors)),
        np.ones(len(vectors)),
        ratings,
    )
    solutions = objective.solve(
        objective.equations(least_squares.SparseRatings(*entries), vectors)
    )
    design = vectors.reshape(n_ids, entries_per_id, rank)
    errors = np.einsum("icr,ir->ic", design, solutions) - ratings.reshape(
        n_ids, entries_per_id
    )
    gradient = (
        np.einsum("icr,ic->ir", design, errors) + reg_param * entries_per_id * solutions
    )
    assert solutions.min() == 0 and gradient.min() > -1e-7
    np.testing.assert_allclose(gradient[solutions > 0], 0, atol=1e-7)


def test_matrices_round_trip_through_sliced_arrow_arrays():
    matrix = np.arange(12.0).reshape(4, 3)
    np.testing.assert_array_equal(to_matrix(to_lists(matrix)[1:3], 3), matrix[1:3])
    np.testing.assert_array_equal(from_bytes(to_bytes(matrix)[1:3], 3), matrix[1:3])
