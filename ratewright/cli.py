"""Run the main jobs from the command line."""

from __future__ import annotations

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.als import AlsParams
from ratewright.models.factors import FactorModel
from ratewright.operators import splits
from ratewright.operators.ratings import clean
from ratewright.operators.scores import DEFAULT_K
from ratewright.plans import training
from ratewright.plans.benchmark import ParamGrid, run_benchmark, run_sweep
from ratewright.plans.diagnostics import record_report
from ratewright.plans.release import Releases
from ratewright.queries.catalog import all_queries
from ratewright.runtime.frames import union_all
from ratewright.runtime.session import build_session
from ratewright.sources.tables import write_table
from ratewright.sources.text import LINE_SCHEMAS
from ratewright.streaming.job import clean_messages
from ratewright.streaming.loading import load_files

Command = Callable[[SparkSession, Namespace], DataFrame]

_MAX_DISPLAY_ROWS = 50
_SPLITS = ("random", "stratified", "leave-one-out", "leave-last-out")
_PATH_ARG_HELP = {
    "files": "headerless user::item::rating::ts text files",
    "ratings": "a Parquet table with user_id, item_id and rating",
    "test": "a Parquet table of test ratings",
    "model": "a folder with the two factor tables",
    "output": "the folder to write to",
}


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new rating files into a table, with a quarantine and a ledger."""
    return load_files(spark, args.files, args.output).ledger.read()


def split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a split of the ratings into a training side and a test side."""
    ratings = _load_ratings(spark, args.ratings)
    if args.method == "random":
        weights = {"train": 100 - args.test_percent, "test": args.test_percent}
        labelled = splits.random_split(ratings, weights, args.seed)
    elif args.method == "stratified":
        labelled = splits.stratified_split(ratings, args.test_percent, args.seed)
    elif args.method == "leave-one-out":
        labelled = splits.leave_one_out(ratings)
    else:
        labelled = splits.leave_last_out(ratings)
    return splits.write_split(labelled, args.output).groupBy("split").count()


def benchmark(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure one configuration by RMSE, NDCG and hit rate."""
    return run_benchmark(
        spark,
        args.files,
        args.output,
        _build_als_params(args),
        **_get_sweep_options(args),
    )


def sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure a grid of configurations; run it again to resume."""
    grid = ParamGrid(
        args.rank, args.max_iter, args.reg_param, AlsParams(**_get_als_options(args))
    )
    results = run_sweep(
        spark, args.files, args.output, grid, **_get_sweep_options(args)
    )
    return results.orderBy("rank", "max_iter", "reg_param")


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a factor model and save it."""
    model = training.train(
        _load_ratings(spark, args.ratings), args.model, _build_als_params(args)
    )
    return model.factors().groupBy("side").count()


def recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one ordered list for each user of a saved model."""
    model = FactorModel.load(spark, args.model)
    seen = None if args.exclude is None else _load_ratings(spark, args.exclude)
    return training.publish_recommendations(model, args.output, args.k, seen)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure a saved model on test ratings and record the result."""
    history = _load_ratings(spark, args.ratings)
    test = _load_ratings(spark, args.test)
    return record_report(args.model, history, test, args.output, args.test, args.k)


def release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain, test against a saved model, and publish the better one with its lists."""
    history = _load_ratings(spark, args.ratings, *args.also_train_on)
    test = _load_ratings(spark, args.test)
    if "message_id" in test.columns:
        test = clean_messages(test)
    stored = FactorModel.load(spark, args.model)
    return Releases(spark, args.output).decide(
        history, test, stored, _build_als_params(args), args.k
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any of the ready-made queries on a data folder."""
    result = all_queries()[args.name](spark, args.data_dir)
    return result if args.output is None else write_table(result, args.output)


def build_parser() -> ArgumentParser:
    """The parser for all commands; the chosen one is the parsed ``run``."""
    parser = ArgumentParser(prog="ratewright", description=__doc__)
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add(run: Command, *paths: str) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(run=run)
        for name in paths:
            command.add_argument(name, help=_PATH_ARG_HELP[name])
        return command

    add(load, "files", "output")

    command = add(split, "ratings", "output")
    command.add_argument(
        "--method", choices=_SPLITS, default="random", help="what to hold out"
    )
    command.add_argument(
        "--test-percent", type=int, default=20, help="if rows are drawn"
    )
    command.add_argument(
        "--seed", type=int, default=splits.DEFAULT_SEED, help="if rows are drawn"
    )

    command = add(benchmark, "files", "output")
    _add_fit_options(command)
    _add_sweep_options(command)

    command = add(sweep, "files", "output")
    _add_fit_options(command, nargs="+")
    _add_sweep_options(command)
    grid = ParamGrid()
    command.set_defaults(
        rank=grid.ranks, max_iter=grid.max_iters, reg_param=grid.reg_params
    )

    _add_fit_options(add(train, "ratings", "model"))

    command = add(recommend, "model", "output")
    command.add_argument(
        "--exclude", metavar="RATINGS", help="leave out these rated pairs"
    )
    _add_top_k_option(command)

    _add_top_k_option(add(report, "model", "ratings", "test", "output"))

    command = add(release, "model", "ratings", "test", "output")
    command.add_argument(
        "--also-train-on", nargs="+", default=[], help="further rating tables"
    )
    _add_fit_options(command)
    _add_top_k_option(command)

    command = add(query)
    command.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    command.add_argument("data_dir", help="the folder with the input tables")
    command.add_argument("--output", help="also write the whole result here")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ratewright").setLevel(logging.INFO)
    with build_session(f"ratewright {args.run.__name__}") as spark:
        args.run(spark, args).show(_MAX_DISPLAY_ROWS, truncate=80)


def _add_fit_options(command: ArgumentParser, nargs: str | None = None) -> None:
    usual = AlsParams()
    add = command.add_argument
    add("--rank", type=int, nargs=nargs, default=usual.rank, help="vector length")
    add("--max-iter", type=int, nargs=nargs, default=usual.max_iter, help="iterations")
    add(
        "--reg-param",
        type=float,
        nargs=nargs,
        default=usual.reg_param,
        help="regularisation",
    )
    add(
        "--seed",
        type=int,
        default=usual.seed,
        help="for the split and the random start",
    )
    add("--nonnegative", action="store_true", help="allow no negative vector elements")
    add("--implicit", action="store_true", help="fit whether a pair was rated, not how")


def _add_sweep_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add(
        "--rating-type",
        choices=LINE_SCHEMAS,
        default="double",
        help="int drops half stars",
    )
    add("--require-ts", action="store_true", help="drop lines without a valid ts")
    add(
        "--exclude-seen",
        action="store_true",
        help="take training items out of the rankings",
    )
    add("--fits-at-once", type=int, default=8, help="models fitted side by side")
    _add_top_k_option(command)


def _add_top_k_option(command: ArgumentParser) -> None:
    command.add_argument("-k", type=int, default=DEFAULT_K, help="list length")


def _build_als_params(args: Namespace) -> AlsParams:
    return AlsParams(args.rank, args.max_iter, args.reg_param, **_get_als_options(args))


def _get_als_options(args: Namespace) -> dict:
    return {
        "seed": args.seed,
        "nonnegative": args.nonnegative,
        "implicit": args.implicit,
    }


def _get_sweep_options(args: Namespace) -> dict:
    names = ("k", "rating_type", "require_ts", "exclude_seen", "fits_at_once")
    return {name: getattr(args, name) for name in names}


def _load_ratings(spark: SparkSession, *paths: str) -> DataFrame:
    return clean(union_all(map(spark.read.parquet, paths)))
