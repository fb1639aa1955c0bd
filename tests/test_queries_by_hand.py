"""Compare query results with hand-computed values on minimal tables."""

from math import log2, nan, sqrt

import pytest

from ratewright.queries import quality, scorers, training
from tests.helpers import collect_sorted
from tests.samples import write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted(
        query(spark, write_tables(tmp_path, tables))
    )


def test_paired_comparison(run):
    # Every user's held-out item is 10. User 6 has scores from only one scorer.
    candidates = {
        "a": {1: 10, 2: 10, 3: 10, 4: 20, 5: 20, 6: 10},
        "b": {1: 10, 2: 20, 3: 20, 4: 10, 5: 20},
    }
    result = run(
        scorers.scorer_paired_comparison,
        candidate_scores=[
            (scorer, *pair, 1.0)
            for scorer in candidates
            for pair in candidates[scorer].items()
        ],
        holdout_ratings=[
            (user, item, 50 / item, 0) for user in range(1, 7) for item in (10, 20)
        ],
    )
    assert result == [("a", "b", 5, 1, 2, 1, 0.2, pytest.approx(1 / sqrt(3)))]


def test_catalogue_coverage(run):
    # The catalogue has items 1 to 12; items 3 to 12 are recommended to both users.
    (row,) = run(
        quality.catalogue_coverage,
        user_factors=[(1, [1.0]), (2, [2.0])],
        item_factors=[(item, [item]) for item in range(1, 13)],
        ratings=[
            (1, 12, 4.0, 0),
            (1, 12, 5.0, 0),
            (3, 12, 1.0, 0),
            (2, 1, 3.0, 0),
            (2, 5, nan, 0),
        ],
    )
    assert row == pytest.approx((20, 12, 10, 10 / 12, 40 / 240, 4 / 20, 1 / 20))


def test_graded_ndcg(run):
    # Items are ranked in the order 1, 2, 3. Item 9 has no vector, and user 2 has no positive gain.
    holdout_rows = [
        (1, 1, 1.0, 0),
        (1, 1, 2.0, 0),
        (1, 3, 4.0, 0),
        (1, 9, 5.0, 0),
        (2, 1, -1.0, 0),
    ]
    (row,) = run(
        quality.graded_ndcg_at_k,
        user_factors=[(1, [1.0]), (2, [1.0])],
        item_factors=[(item, [-item]) for item in (1, 2, 3)],
        holdout_ratings=holdout_rows,
    )
    assert row == pytest.approx((10, 1, (2 + 4 / 2) / (5 + 4 / log2(3) + 2 / 2)))


def test_item_neighbour_hit_rate(run):
    # Only items 10 and 20 co-occur in training (via user 1), which yields hits for users 2 and 3.
    holdout_rows = [
        (user, item, 5.0, 0) for user, item in enumerate([30, 20, 10, 10, 10], 1)
    ]
    train_rows = [
        (user, item, 3.0, 0)
        for user, item in ((1, 10), (1, 20), (2, 10), (3, 20), (4, 30))
    ]
    assert run(training.item_neighbour_hit_rate, ratings=holdout_rows + train_rows) == [
        (10, 5, 2, 0.4)
    ]
