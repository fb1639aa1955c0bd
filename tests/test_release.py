"""Test that releases are idempotent and atomic, and publish the better model."""

import pytest

from ratewright import AlsParams, FactorModel
from ratewright.plans import release
from ratewright.plans.release import Releases
from ratewright.sources.tables import RATINGS
from tests import brute_force, samples
from tests.helpers import (
    Stopped,
    make_factor_model,
    make_df,
    collect_sorted,
    vectors_of,
)

PARAMS = AlsParams(rank=3, max_iter=3)
UNSEEN_RATINGS = samples.make_synthetic_ratings(seed=1)


def stop(*_):
    raise Stopped


def test_publishes_better_model_exactly_once(spark, tastes, tmp_path, monkeypatch):
    users = samples.USERS[:20]
    items = samples.ITEMS[:4]
    stored_model = make_factor_model(
        spark, dict.fromkeys(users, [1.0]), dict.fromkeys(items, [9.0])
    )
    releases = Releases(spark, str(tmp_path))
    test = make_df(spark, UNSEEN_RATINGS, RATINGS)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(release, "publish_recommendations", stop)
        releases.decide(tastes, test, stored_model, PARAMS)
    with pytest.raises(LookupError):
        releases.published()

    rows = collect_sorted(releases.decide(tastes, test, stored_model, PARAMS))
    model, recommendations = releases.published()
    common_rows = [row for row in UNSEEN_RATINGS if row[0] in users and row[1] in items]
    user_factors = vectors_of(model.users)
    item_factors = vectors_of(model.items)
    n_common = len(common_rows)
    retrained_rmse = brute_force.rmse(
        common_rows, lambda user, item: user_factors[user] @ item_factors[item]
    )
    stored_rmse = brute_force.rmse(common_rows, lambda user, item: 9)
    assert rows == [
        (
            "retrained",
            60,
            30,
            len(UNSEEN_RATINGS),
            len(UNSEEN_RATINGS),
            n_common,
            pytest.approx(retrained_rmse),
            True,
            600,
        ),
        (
            "stored",
            20,
            4,
            len(UNSEEN_RATINGS),
            n_common,
            n_common,
            pytest.approx(stored_rmse),
            False,
            0,
        ),
    ]
    user, recommended = recommendations.first()
    assert list(dict(recommended)) == list(
        dict(brute_force.rank_partners(user_factors[user], item_factors)[:10])
    )
    unpublished_row = releases.latest().filter("NOT published").first()
    assert FactorModel.load(spark, unpublished_row.path).users.count == 20

    with monkeypatch.context() as patch:
        patch.setattr(release, "train", stop)
        assert (
            collect_sorted(
                releases.decide(tastes.repartition(3), test, stored_model, PARAMS)
            )
            == rows
        )
    assert releases.results.numbers() == [0]

    empty_holdout_result = releases.decide(
        tastes, test.limit(0), stored_model, PARAMS
    ).filter("published")
    assert collect_sorted(empty_holdout_result, "model", "rmse", "n_listed") == [
        ("stored", None, 80)
    ]
    assert releases.results.numbers() == [0, 1] and releases.published()[0].rank == 1
