"""Compute RMSE, NDCG and hit rate from rating text files for one ALS configuration or a grid."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.als import AlsParams, fit_in_stages
from ratewright.models.factors import FactorModel
from ratewright.models.matrix import RatingMatrix
from ratewright.operators.profiles import matrix_size
from ratewright.operators.ranking_metrics import hit_rate, mean_ndcg
from ratewright.operators.rating_metrics import rmse
from ratewright.operators.ratings import register_view, narrow
from ratewright.operators.scores import DEFAULT_K
from ratewright.operators.splits import (
    DEFAULT_SEED,
    TrainTestSplit,
    leave_one_out,
    random_split,
    sides,
    write_split,
)
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.frames import (
    fingerprint,
    local_frame,
    collect_single_row,
    merge_aggregates,
)
from ratewright.runtime.threads import map_concurrently, run_concurrently
from ratewright.runtime.workspace import new_scratch_path
from ratewright.sources.store import AppendTable
from ratewright.sources.text import read_ratings

log = logging.getLogger(__name__)

RESULT_SCHEMA = """
    rank int, max_iter int, reg_param double, n_ratings bigint, n_users bigint, n_items bigint,
    n_train bigint, n_scored bigint, n_hits bigint, rmse double, ndcg double, hit_rate double
"""
SPLIT_SIZES_SCHEMA = "split string, n_rows bigint"
INPUT_SCHEMA = "fingerprint string"


@dataclass(frozen=True)
class ParamGrid:
    """ALS hyperparameter grid; each combination of values is one configuration."""

    ranks: Sequence[int] = (15, 20)
    max_iters: Sequence[int] = (10, 15)
    reg_params: Sequence[float] = (0.05, 0.1)
    base: AlsParams = AlsParams()

    def configurations(self) -> list[AlsParams]:
        """Return all combinations in ascending order, taking other settings from ``base``."""
        values = sorted(set(product(self.ranks, self.max_iters, self.reg_params)))
        return [
            replace(self.base, rank=r, max_iter=n, reg_param=reg)
            for r, n, reg in values
        ]


def group_by_shared_run(configurations: Sequence[AlsParams]) -> list[list[AlsParams]]:
    """Group configurations that differ only in ``max_iter`` so they can share a training run."""
    runs: dict[AlsParams, list[AlsParams]] = {}
    for params in sorted(configurations, key=lambda config: config.max_iter):
        runs.setdefault(replace(params, max_iter=1), []).append(params)
    return list(runs.values())


class Benchmark:
    """Evaluate ALS configurations on the same two train/test splits of cleaned ratings.

    RMSE and NDCG use a model fitted on a random 80% of the user-item pairs. Hit rate uses a
    second model, fitted with each user's top-rated item held out. Rankings cover all items in
    the training set, including those the user has rated unless ``exclude_seen`` is set.
    """

    def __init__(
        self,
        ratings: DataFrame,
        k: int = DEFAULT_K,
        seed: int = DEFAULT_SEED,
        exclude_seen: bool = False,
        fits_at_once: int = 2,
    ):
        self.spark = ratings.sparkSession
        self.k = k
        self.exclude_seen = exclude_seen
        self.fits_at_once = fits_at_once
        labelled = write_split(
            leave_one_out(ratings), new_scratch_path(self.spark, "leave-one-out")
        )
        self.favourite = sides(labelled)
        self.random = sides(random_split(labelled.drop("split"), seed=seed))
        self.size, self._random_matrix, self._favourite_matrix = run_concurrently(
            self.spark,
            lambda: collect_single_row(matrix_size(labelled)),
            lambda: RatingMatrix(self.random.train),
            lambda: RatingMatrix(self.favourite.train),
        )

    def split_sizes(self) -> dict[str, int]:
        """Return the train and test row counts of the leave-one-out split."""
        return {"train": self._favourite_matrix.n_ratings, "test": self.size["n_users"]}

    def evaluate(
        self, configs: Sequence[AlsParams]
    ) -> Iterator[tuple[AlsParams, DataFrame]]:
        """Yield each configuration in a ``group_by_shared_run`` group and its result when ready."""
        max_iters = [params.max_iter for params in configs]
        random_models = fit_in_stages(self._random_matrix, configs[0], max_iters)
        leave_one_out_models = fit_in_stages(
            self._favourite_matrix, configs[0], max_iters
        )
        for params in configs:
            accuracy_metrics, hit_metrics = map_concurrently(
                self.spark,
                lambda task: task(),
                [
                    lambda: self._accuracy(next(random_models)),
                    lambda: self._hits(next(leave_one_out_models)),
                ],
                self.fits_at_once,
            )
            row = asdict(params) | self.size | accuracy_metrics | hit_metrics
            yield params, local_frame(self.spark, [row], RESULT_SCHEMA)

    def _accuracy(self, model: FactorModel) -> dict:
        test = self.random.test
        ndcg = mean_ndcg(self._ranking(model, self.random), test, self.k).select("ndcg")
        metrics = collect_single_row(merge_aggregates(rmse(model.score(test)), ndcg))
        return metrics | {"n_train": self._random_matrix.n_ratings}

    def _hits(self, model: FactorModel) -> dict:
        return collect_single_row(
            hit_rate(self._ranking(model, self.favourite), self.favourite.test, self.k)
        )

    def _ranking(self, model: FactorModel, split: TrainTestSplit) -> DataFrame:
        return model.recommend(
            self.k, exclude=split.train if self.exclude_seen else None
        )


def run_benchmark(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    params: AlsParams = AlsParams(),
    **options,
) -> DataFrame:
    """Evaluate one configuration on rating files; see ``run_sweep`` for the arguments."""
    grid = ParamGrid([params.rank], [params.max_iter], [params.reg_param], params)
    return run_sweep(spark, input_path, output_path, grid, **options)


def run_sweep(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    grid: ParamGrid = ParamGrid(),
    *,
    k: int = DEFAULT_K,
    rating_type: str = "double",
    require_ts: bool = False,
    exclude_seen: bool = False,
    fits_at_once: int = 8,
) -> DataFrame:
    """Evaluate a grid of configurations on rating files, and return one row for each.

    Each row is appended to the ``results`` table under ``output_path`` as soon as it is computed.
    Rerunning an interrupted sweep fits only the missing configurations. An output directory is
    therefore tied to one input dataset; different settings produce separate rows.

    Args:
        input_path: Headerless ``user::item::rating::ts`` files. The parsed rows are exposed as
            the SQL view ``dataset``, and those with a null field are then dropped.
        rating_type: ``int`` drops half-star ratings, ``double`` keeps them.
        require_ts: Whether to drop rows with a missing or invalid ``ts``.
        exclude_seen: Exclude each user's training items from their ranking.
        fits_at_once: Maximum concurrent model fits. Use 1 if a single fit saturates the cluster.

    Raises:
        ValueError: If the ratings differ from those used for earlier results in ``output_path``.
    """
    require_positive(fits_at_once=fits_at_once)
    results = AppendTable(spark, f"{output_path}/results", RESULT_SCHEMA)
    read_options_key = f"{rating_type}-{'with' if require_ts else 'without'}-ts"
    get_part_name = partial(
        _part_name, f"k_{k}-exclude_seen_{exclude_seen}-{read_options_key}"
    )
    dataset = read_ratings(spark, input_path, rating_type)
    if not require_ts:
        dataset = dataset.drop("ts")
    register_view(dataset)
    ratings = narrow(dataset.dropna())
    _require_same_input(
        ratings,
        AppendTable(spark, f"{output_path}/input", INPUT_SCHEMA),
        read_options_key,
    )

    pending = [
        params
        for params in grid.configurations()
        if get_part_name(params) not in results
    ]
    if pending:
        benchmark = Benchmark(
            ratings, k, grid.base.seed, exclude_seen, min(2, fits_at_once)
        )
        _record_split_sizes(benchmark, f"{output_path}/split_sizes", read_options_key)

        def evaluate_and_save(configs: list[AlsParams]) -> None:
            for params, result_df in benchmark.evaluate(configs):
                results.add(get_part_name(params), result_df)
                log.info("finished %s", params)

        map_concurrently(
            spark,
            evaluate_and_save,
            group_by_shared_run(pending),
            max(1, fits_at_once // 2),
        )
    return results.read(map(get_part_name, grid.configurations()))


def _part_name(test: str, params: AlsParams) -> str:
    return "-".join(
        [*(f"{name}_{value}" for name, value in asdict(params).items()), test]
    )


def _require_same_input(
    ratings: DataFrame, fingerprint_table: AppendTable, read_options_key: str
) -> None:
    """Record the ratings' fingerprint on the first call, and validate against it on later calls."""
    current_fingerprint = {"fingerprint": fingerprint(ratings)}
    if read_options_key not in fingerprint_table:
        fingerprint_table.add(
            read_options_key,
            local_frame(fingerprint_table.spark, [current_fingerprint], INPUT_SCHEMA),
        )
    elif (
        collect_single_row(fingerprint_table.read([read_options_key]))
        != current_fingerprint
    ):
        raise ValueError(
            "the input has changed since this sweep began; use a new output folder"
        )


def _record_split_sizes(benchmark: Benchmark, path: str, part_name: str) -> None:
    sizes = benchmark.split_sizes()
    log.info("leave-one-out split: %(train)d training rows, %(test)d held out", sizes)
    table = AppendTable(benchmark.spark, path, SPLIT_SIZES_SCHEMA)
    rows = [
        {"split": split_name, "n_rows": n_rows} for split_name, n_rows in sizes.items()
    ]
    table.add(part_name, local_frame(benchmark.spark, rows, SPLIT_SIZES_SCHEMA))
