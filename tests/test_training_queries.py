"""Tests for model training queries: exact counts against reference SQL, and holdout accuracy."""

from itertools import pairwise, product
from statistics import fmean

import pytest

from ratewright.queries import recommending, sql, streams, training
from tests.compare import assert_same_rows, query_single_row, query_table

WARM = "user_id IN (SELECT user_id FROM {0}) AND item_id IN (SELECT item_id FROM {0})"
WARM_HOLDOUT = f"""
WITH {sql.HISTORY}, {sql.HOLDOUT}, warm AS (FROM holdout WHERE {WARM.format("history")})
"""


def parametrize_query(query):
    return pytest.mark.parametrize(
        ("query", "tables"), [(query, "medium")], ids=["medium"]
    )


@pytest.fixture(scope="module")
def facts(medium_dir):
    return query_single_row(
        medium_dir,
        f"""{WARM_HOLDOUT}
        SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
               count(DISTINCT item_id) AS n_items, stddev_pop(rating) AS spread,
               avg(rating) AS mean, (SELECT count(*) FROM warm) AS n_scored,
               (SELECT sqrt(avg((rating - (SELECT avg(rating) FROM history)) ** 2)) FROM warm)
                   AS baseline_rmse
        FROM history""",
    )


def get_line_stats(data_dir, condition="true"):
    return query_single_row(
        data_dir,
        f"""WITH {sql.PARSED}
        SELECT [count(*), count(DISTINCT user_id), count(DISTINCT item_id)] AS size,
               stddev_pop(rating) AS spread
        FROM parsed WHERE {sql.IS_CLEAN} AND whole_rating IS NOT NULL AND {condition}""",
    )


def assert_beats_chance(row, line_stats):
    assert [row.n_ratings, row.n_users, row.n_items] == line_stats["size"]
    assert row.rmse < line_stats["spread"]
    assert min(row.ndcg, row.hit_rate) > 30 / row.n_items


@parametrize_query(training.als_evaluate)
def test_als_evaluate(outcome, medium_dir):
    (row,) = outcome.rows
    assert_beats_chance(row, get_line_stats(medium_dir))
    assert row[:3] == (20, 15, 0.1) and row.hit_rate == row.n_hits / row.n_users
    assert row.n_train / row.n_ratings == pytest.approx(0.8, abs=0.03)


@parametrize_query(training.als_grid_search)
def test_als_grid_search(outcome, medium_dir):
    rows = outcome.rows
    assert [row[:3] for row in rows] == list(product([15, 20], [10, 15], [0.05, 0.1]))
    assert len({row.rmse for row in rows}) == 8
    line_stats = get_line_stats(medium_dir, "ts IS NOT NULL")
    for row in rows:
        assert_beats_chance(row, line_stats)


@parametrize_query(training.als_hit_rate)
def test_als_hit_rate(outcome, medium_dir, facts):
    (row,) = outcome.rows
    scorable_sql = f"WITH {sql.LEAVE_ONE_OUT} FROM test WHERE {WARM.format('train')}"
    assert (row.n_users, row.n_train) == (
        facts["n_users"],
        facts["n_ratings"] - facts["n_users"],
    )
    assert (
        row.n_hits <= row.n_scorable == query_table(medium_dir, scorable_sql).num_rows
    )
    assert row.hit_rate > 50 / facts["n_items"]


@parametrize_query(training.als_factors)
def test_als_factors(outcome, medium_dir, facts):
    factors = outcome.table
    train_metrics = query_single_row(
        medium_dir,
        f"""WITH {sql.HISTORY}
        SELECT count(*) AS n, sqrt(avg((rating - {sql.PREDICTION}) ** 2)) AS rmse FROM history
        JOIN factors u ON u.side = 'user' AND u.id = user_id AND len(u.features) = 20
        JOIN factors i ON i.side = 'item' AND i.id = item_id""",
        factors=factors,
    )
    assert factors.num_rows == facts["n_users"] + facts["n_items"]
    assert (
        train_metrics["n"] == facts["n_ratings"]
        and train_metrics["rmse"] < 0.75 * facts["spread"]
    )


@parametrize_query(training.als_cold_start)
def test_als_cold_start(outcome, medium_dir, facts):
    result = outcome.table
    expected = query_table(
        medium_dir, f"{WARM_HOLDOUT} SELECT user_id, item_id, rating FROM warm"
    )
    assert_same_rows(result.drop_columns("prediction"), expected)
    rmse_sql = "SELECT sqrt(avg((rating - prediction) ** 2)) AS rmse FROM result"
    assert (
        query_single_row(medium_dir, rmse_sql, result=result)["rmse"]
        < 0.85 * facts["baseline_rmse"]
    )


@parametrize_query(training.als_recommend)
def test_als_recommend(outcome, medium_dir, facts):
    stats = query_single_row(
        medium_dir,
        f"""WITH {sql.HISTORY}
        SELECT count(DISTINCT (user_id, item_id)) AS n_pairs, max(position) AS last,
               max(rise) AS rise,
               (SELECT avg(rating) FROM history SEMI JOIN result USING (user_id, item_id)) AS liked
        FROM (SELECT *, prediction - lag(prediction) OVER (PARTITION BY user_id ORDER BY position)
                  AS rise FROM result)""",
        result=outcome.table,
    )
    assert (stats["n_pairs"], stats["last"]) == (10 * facts["n_users"], 10)
    assert stats["rise"] <= 0 and stats["liked"] > facts["mean"] + 0.5


@parametrize_query(training.als_cross_validation)
def test_als_cross_validation(outcome, facts):
    rows = outcome.rows
    assert [row.fold for row in rows] == [1, 2, 3, 4, 5]
    assert sum(row.n_test for row in rows) == facts["n_ratings"]
    for row in rows:
        assert (
            0.17 < row.n_test / row.n_ratings < 0.23
            and row.rmse < 0.85 * row.baseline_rmse
        )
        assert row.mean_rmse == pytest.approx(fmean(fold.rmse for fold in rows))


@parametrize_query(training.als_select_and_refit)
def test_als_select_and_refit(outcome, facts):
    rows = outcome.rows
    best, *others = sorted(rows, key=lambda row: row.validation_rmse)
    assert best.selected and best.holdout_rmse < facts["spread"]
    assert [(row.selected, row.holdout_rmse) for row in others] == [(False, None)] * 7
    assert {(r.n_ratings, r.n_holdout) for r in rows} == {
        (facts["n_ratings"], facts["n_scored"])
    }


@parametrize_query(training.als_repeat_spread)
def test_als_repeat_spread(outcome, facts):
    rows = outcome.rows
    assert len({row.rmse for row in rows}) == 5
    assert rows[0].overlap == 1 and all(0.5 < row.overlap < 1 for row in rows[1:])
    for row in rows:
        assert (row.n_users, row.n_scored) == (facts["n_users"], facts["n_scored"])
        assert (
            row.rmse / 0.85 < row.baseline_rmse == pytest.approx(facts["baseline_rmse"])
        )


@parametrize_query(training.als_variant_comparison)
def test_als_variant_comparison(outcome, facts):
    rows = outcome.rows
    explicit, implicit, nonnegative = rows
    assert explicit.min_factor < 0 <= nonnegative.min_factor
    assert (
        implicit.rmse is None and max(explicit.rmse, nonnegative.rmse) < facts["spread"]
    )
    assert all(row.ndcg > 0.02 and row.n_scored == facts["n_scored"] for row in rows)


@parametrize_query(training.als_convergence)
def test_als_convergence(outcome, facts):
    rows = outcome.rows
    expected = [(n, facts["n_ratings"], facts["n_scored"]) for n in range(1, 16)]
    assert [row[:3] for row in rows] == expected
    assert all(prev.objective > curr.objective for prev, curr in pairwise(rows))
    assert rows[-1].train_rmse < rows[-1].holdout_rmse < facts["spread"]


@parametrize_query(training.als_time_backtest)
def test_als_time_backtest(outcome, medium_dir):
    result = outcome.table
    expected_sql = " UNION ALL ".join(f"""(
        WITH {sql.HISTORY},
        dated AS (
            SELECT *, 100 * count(*) OVER (ORDER BY ts) / count(*) OVER () AS reached
            FROM history WHERE ts IS NOT NULL),
        train AS (FROM dated WHERE ts <= (SELECT min(ts) FROM dated WHERE reached >= {percent})),
        test AS (
            SELECT if({WARM.format("train")}, rating - (SELECT avg(rating) FROM train), NULL) AS e
            FROM dated WHERE ts > (SELECT max(ts) FROM train)
                AND ts <= (SELECT min(ts) FROM dated WHERE reached >= {percent + 10}))
        FROM (SELECT {percent} AS train_percent, max(ts) AS cutoff_ts, count(*) AS n_train
              FROM train),
             (SELECT count(*) AS n_test, count(e) AS n_scored, sqrt(avg(e * e)) AS baseline_rmse
              FROM test))""" for percent in (70, 80, 90))
    assert_same_rows(result.drop_columns("rmse"), query_table(medium_dir, expected_sql))
    assert all(row["rmse"] < row["baseline_rmse"] for row in result.to_pylist())


@parametrize_query(streams.stream_weekly_retrain)
def test_stream_weekly_retrain(outcome, medium_dir):
    result = outcome.table
    expected_sql = f"""
        WITH {sql.HISTORY}, {sql.MESSAGES},
        dated AS (SELECT *, date_trunc('week', received_at)::DATE AS week_start FROM messages),
        known AS (
            SELECT user_id, item_id, rating, DATE '1900-01-01' AS since FROM history
            UNION ALL SELECT user_id, item_id, rating, week_start FROM dated),
        models AS (
            SELECT week_start, count(*) AS n_train, avg(rating) AS mean,
                   list(DISTINCT user_id) AS users, list(DISTINCT item_id) AS items
            FROM (SELECT DISTINCT week_start FROM dated) JOIN known ON since < week_start
            GROUP BY week_start),
        errors AS (
            SELECT *, if(user_id IN users AND item_id IN items, rating - mean, NULL) AS e
            FROM dated JOIN models USING (week_start))
        SELECT week_start, n_train, count(*) AS n_messages, count(e) AS n_scored,
               sqrt(avg(e * e)) AS baseline_rmse
        FROM errors GROUP BY ALL"""
    assert_same_rows(result.drop_columns("rmse"), query_table(medium_dir, expected_sql))
    assert all(row["rmse"] < row["baseline_rmse"] for row in result.to_pylist())


@parametrize_query(training.given_split_hit_rates)
def test_given_split_hit_rates(outcome, medium_dir):
    popularity_sql = f"""
        WITH {sql.HISTORY}, {sql.HOLDOUT},
        targets AS (
            SELECT user_id, first(item_id ORDER BY rating DESC, item_id) AS target
            FROM holdout GROUP BY user_id),
        pairs AS (
            SELECT DISTINCT user_id, item_id, target
            FROM candidate_scores JOIN targets USING (user_id) WHERE {WARM.format("history")}),
        audiences AS (SELECT item_id, count(DISTINCT user_id) AS score FROM history GROUP BY ALL),
        ranked AS (
            SELECT *, row_number() OVER (
                PARTITION BY exclude_seen, user_id ORDER BY score DESC, item_id) AS position
            FROM (SELECT false AS exclude_seen, * FROM pairs
                  UNION ALL SELECT true, * FROM pairs ANTI JOIN history USING (user_id, item_id))
            JOIN audiences USING (item_id))
        SELECT exclude_seen, (SELECT count(*) FROM targets) AS n_users, count(*) AS n_candidates,
               count(*) FILTER (item_id = target) AS n_reachable,
               count(*) FILTER (item_id = target AND position <= 10) AS n_hits
        FROM ranked GROUP BY exclude_seen ORDER BY exclude_seen"""
    expected = [
        tuple(row.values())
        for row in query_table(medium_dir, popularity_sql).to_pylist()
    ]
    als_rows = outcome.rows[:2]
    popularity_rows = outcome.rows[2:]
    assert [row[1:-1] for row in popularity_rows] == expected
    for als, baseline in zip(als_rows, popularity_rows):
        assert als[1:5] == baseline[1:5] and als.n_hits > baseline.n_hits
        assert als.hit_rate == als.n_hits / als.n_users


@parametrize_query(training.als_release_gate)
def test_als_release_gate(outcome, medium_dir):
    retrained, stored = outcome.rows
    n_test = query_single_row(
        medium_dir, f"WITH {sql.MESSAGES} SELECT count(*) AS n FROM messages"
    )["n"]
    assert retrained.n_test == stored.n_test == n_test
    assert retrained.rmse < 1.15 * stored.rmse
    assert retrained.published == (retrained.rmse < stored.rmse) != stored.published
    assert all(row.n_listed == 10 * row.n_users * row.published for row in outcome.rows)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (training.als_evaluate, [(20, 15, 0.1, 0, 0, 0, 0, 0, 0, None, None, None)]),
        (training.als_hit_rate, [(10, 0, 0, 0, 0, None)]),
        (training.als_recommend, []),
        (training.als_warm_start, []),
        (training.fold_in_users, []),
        (training.explain_recommendations, []),
        (
            training.given_split_hit_rates,
            [
                (*key, 0, 0, 0, 0, None)
                for key in product(("als", "popularity"), (False, True))
            ],
        ),
        (
            training.als_release_gate,
            [
                (name, 0, 0, 0, 0, 0, None, name == "stored", 0)
                for name in ("retrained", "stored")
            ],
        ),
        (recommending.approx_recommend, []),
        (
            training.als_time_backtest,
            [(p, None, 0, 0, 0, None, None) for p in (70, 80, 90)],
        ),
        (
            training.als_cross_validation,
            [(n, 0, 0, 0, None, None, None) for n in range(1, 6)],
        ),
        (training.bias_baseline, [(n, 0, 0, None, None) for n in range(1, 11)]),
        (streams.stream_weekly_retrain, []),
        (streams.stream_online_factor_updates, []),
    ],
)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_zero_counts_and_null_metrics(outcome, expected):
    assert outcome.rows == expected
