"""The hit rate of any ``pyspark.ml`` estimator, on a given split or by leaving one out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.models.base import ColumnNames, Recommender, Trainer
from ratewright.models.factors import FactorModel
from ratewright.operators.grid import tiled_cross_join
from ratewright.operators.ranking_metrics import hit_rate
from ratewright.operators.ratings import PAIR, clean, get_top_item_per_user, narrow
from ratewright.operators.scores import DEFAULT_K, top_k, filter_valid_scores
from ratewright.operators.skew import among
from ratewright.operators.splits import (
    TrainTestSplit,
    leave_one_out,
    sides,
    write_split,
)
from ratewright.runtime.frames import union_all
from ratewright.runtime.threads import map_concurrently
from ratewright.runtime.workspace import checkpoint, new_scratch_path

Estimators = Estimator | Mapping[str, Estimator]


def evaluate_leave_one_out(
    estimators: Estimators,
    ratings: DataFrame,
    k: int = DEFAULT_K,
    names: ColumnNames = ColumnNames(),
    exclude_seen: bool = False,
) -> DataFrame:
    """How often each estimator puts a user's held-out favourite into their top ``k``.

    Every user's highest-rated row is held out, and each estimator is fitted on the other rows
    only. Rankings cover all items that the model can score. See ``evaluate_split`` for the rest.
    """
    labelled = leave_one_out(_normalize_ratings(ratings, names))
    split = sides(
        write_split(labelled, new_scratch_path(ratings.sparkSession, "leave-one-out"))
    )
    results = _evaluate(
        _estimators_by_name(estimators), split, None, k, names, [exclude_seen]
    )
    return results.drop("exclude_seen", "n_candidates")


def evaluate_split(
    estimators: Estimators,
    train: DataFrame,
    test: DataFrame,
    candidates: DataFrame | None = None,
    *,
    k: int = DEFAULT_K,
    names: ColumnNames = ColumnNames(),
    exclude_seen: bool | Sequence[bool] = False,
    n_users: int | None = None,
    param_maps: Sequence[Mapping[Param, object]] = ({},),
) -> DataFrame:
    """How often each estimator, fitted on ``train``, ranks a user's test item in their top ``k``.

    A user is tested on their highest-rated item in ``test``, and all ties go to the lower item.
    The hit rate divides by all test users, so one whose pair cannot be ranked is a miss;
    ``n_scorable`` counts the others. Rows without both ids and a finite rating are left out.

    Args:
        estimators: One estimator, or several by name.
        candidates: The pairs to rank, each once. Only those of test users count, and only if both
            ids occur in training. By default, all items that a model can score are ranked.
        names: The columns of the three tables, and of estimators from outside this library.
        exclude_seen: Whether training pairs are taken out before ranking. Several values give a
            row each, from one fit.
        n_users: Divide by this number instead of by the test users.
        param_maps: Settings to fit with, as ``ParamGridBuilder`` makes them. An estimator takes
            the entries for its own Params, which are added to its name.
    """
    split = TrainTestSplit(
        _normalize_ratings(train, names),
        checkpoint(get_top_item_per_user(_normalize_ratings(test, names))),
    )
    if candidates is not None:
        ids = (F.col(name).cast("bigint") for name in (names.user, names.item))
        pairs = candidates.select(*ids).toDF(*PAIR).distinct()
        for rows, key in (
            (split.test, "user_id"),
            *((split.train, key) for key in PAIR),
        ):
            pairs = among(pairs, rows, [key])
        candidates = checkpoint(pairs)
    variants = {}
    for name, estimator in _estimators_by_name(estimators).items():
        variants.update(map(partial(_build_variant, name, estimator), param_maps))
    choices = [exclude_seen] if isinstance(exclude_seen, bool) else exclude_seen
    results = _evaluate(variants, split, candidates, k, names, choices)
    if n_users is None:
        return results
    divisor = F.lit(n_users).cast("bigint")
    return results.withColumns(
        {"n_users": divisor, "hit_rate": F.try_divide("n_hits", divisor)}
    )


def _evaluate(
    estimators: Mapping[str, Estimator],
    split: TrainTestSplit,
    candidates: DataFrame | None,
    k: int,
    names: ColumnNames,
    exclusions: Sequence[bool],
) -> DataFrame:
    def allowed(pairs: DataFrame, exclude_seen: bool) -> DataFrame:
        seen = split.train.select(*PAIR).distinct()
        return (
            checkpoint(pairs.join(seen, PAIR, "left_anti")) if exclude_seen else pairs
        )

    targets = split.test.select(*PAIR)
    asked = targets if candidates is None else candidates
    pairs = {exclude_seen: allowed(asked, exclude_seen) for exclude_seen in exclusions}

    def measure(name: str, model: Recommender, exclude_seen: bool) -> DataFrame:
        scored = model.transform(pairs[exclude_seen])
        if candidates is None:
            ranked = model.recommend(
                k, split.test, split.train if exclude_seen else None
            )
            scorable = scored
            n_candidates = F.lit(None).cast("bigint")
        else:
            ranked = top_k(scored, k)
            scorable = scored.join(targets, PAIR, "left_semi")
            n_candidates = _count_subquery(pairs[exclude_seen])
        return hit_rate(ranked, split.test, k).select(
            F.lit(name).alias("estimator"),
            F.lit(exclude_seen).alias("exclude_seen"),
            "k",
            "n_users",
            _count_subquery(split.train).alias("n_train"),
            n_candidates.alias("n_candidates"),
            _count_subquery(scorable).alias("n_scorable"),
            "n_hits",
            "hit_rate",
        )

    def evaluate(name: str) -> DataFrame:
        model = _fit(estimators[name], split, names)
        return union_all(
            measure(name, model, exclude_seen) for exclude_seen in exclusions
        )

    return union_all(map_concurrently(targets.sparkSession, evaluate, estimators))


def _count_subquery(rows: DataFrame) -> Column:
    """As a subquery, a count costs nothing for a caller who drops its column."""
    return rows.agg(F.count("*")).scalar()


def _normalize_ratings(ratings: DataFrame, names: ColumnNames) -> DataFrame:
    return clean(narrow(ratings, names.user, names.item, names.rating))


def _estimators_by_name(estimators: Estimators) -> Mapping[str, Estimator]:
    if isinstance(estimators, Mapping):
        return estimators
    return {type(estimators).__name__: estimators}


def _build_variant(
    name: str, estimator: Estimator, param_map: Mapping
) -> tuple[str, Estimator]:
    own = {
        param: value
        for param, value in param_map.items()
        if param.parent == estimator.uid
    }
    settings = (f"{param.name}={value}" for param, value in own.items())
    return " ".join([name, *settings]), estimator.copy(own) if own else estimator


def _fit(
    estimator: Estimator, split: TrainTestSplit, names: ColumnNames
) -> Recommender:
    """A model that goes by the library's column names, whichever its estimator uses."""
    names = estimator.names if isinstance(estimator, Trainer) else names
    model = estimator.fit(split.train.toDF(names.user, names.item, names.rating))
    if isinstance(model, FactorModel):
        return FactorModel(model.users, model.items)
    if isinstance(model, Recommender):
        return model
    if isinstance(model, ALSModel):
        users = model.userFactors
        items = model.itemFactors
        return FactorModel.from_tables(
            users.withColumnRenamed("id", "user_id"),
            items.withColumnRenamed("id", "item_id"),
        )
    return _TransformOnlyModel(
        model, union_all(split).select("item_id").distinct(), names
    )


class _TransformOnlyModel(Recommender):
    """A model that offers only ``transform``; without candidates it is asked about every pair."""

    def __init__(self, model: Transformer, items: DataFrame, names: ColumnNames):
        super().__init__()
        self.model = model
        self.items = items
        self.names = names

    def _transform(self, dataset: DataFrame) -> DataFrame:
        theirs = {"user_id": self.names.user, "item_id": self.names.item}
        scored = self.model.transform(dataset.withColumnsRenamed(theirs))
        ours = {name: own for own, name in theirs.items()} | {
            self.names.prediction: "prediction"
        }
        return filter_valid_scores(scored.withColumnsRenamed(ours))

    def recommend(
        self, k: int, users: DataFrame, exclude: DataFrame | None = None
    ) -> DataFrame:
        users = users.select("user_id").distinct()
        pairs = tiled_cross_join(users, self.items, users.count(), self.items.count())
        if exclude is not None:
            pairs = pairs.join(exclude.select(*PAIR).distinct(), PAIR, "left_anti")
        return top_k(self.transform(pairs), k)
