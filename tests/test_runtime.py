"""Tests for the checkpoint directory, concurrent execution and the CLI."""

from types import SimpleNamespace

import pytest

from ratewright.cli import build_parser
from ratewright.runtime.threads import map_concurrently
from ratewright.runtime.workspace import new_scratch_path, get_checkpoint_dir
from tests import samples
from tests.helpers import collect_sorted


def fake_cluster_session(conf):
    """Return a minimal cluster session stub that records the paths passed to setCheckpointDir."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, given=checkpoint_dirs)


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(spark, "split").startswith("hdfs:///shared/split-")
    assert spark.given == ["hdfs:///shared/"]


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_cluster_session({}))


def test_map_concurrently_preserves_order_and_propagates_properties_and_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "films")
    try:
        actual = map_concurrently(
            spark, lambda n: (n, context.getLocalProperty("team")), range(20)
        )
    finally:
        context.setLocalProperty("team", None)
    assert actual == [(n, "films") for n in range(20)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_cli_end_to_end(spark, tmp_path, small_dir):
    def run_cli(command):
        args = build_parser().parse_args(
            [arg.format(tmp_path) for arg in command.split()]
        )
        return args.run(spark, args)

    lines = ("::".join(map(str, row)) for row in samples.make_synthetic_ratings())
    (tmp_path / "ratings.dat").write_text("\n".join(lines))
    assert run_cli("load {}/ratings.dat {}/loaded").first().n_loaded == 1_500
    split_sizes = run_cli("split {}/loaded/ratings {}/split --method leave-one-out")
    assert collect_sorted(split_sizes) == [("test", 60), ("train", 1_440)]
    factor_counts = run_cli("train {}/split/split=train {}/model --rank 3 --max-iter 2")
    assert collect_sorted(factor_counts) == [("item", 30), ("user", 60)]
    recommendations = run_cli(
        "recommend {}/model {}/lists -k 2 --exclude {}/split/split=train"
    ).collect()
    # The guest account has rated every item, so it gets no recommendations.
    assert [len(row.recommendations) for row in recommendations] == [2] * 59
    report = run_cli(
        "report {}/model {}/split/split=train {}/split/split=test {}/reports"
    )
    assert collect_sorted(report, "exclude_seen", "n_ranked") == [
        (False, 60),
        (True, 59),
    ]
    sweep_results = run_cli(
        "sweep {}/ratings.dat {}/sweep --rank 2 3 --max-iter 1 --reg-param 0.1"
    )
    assert collect_sorted(sweep_results, "rank") == [(2,), (3,)]
    assert (
        run_cli("benchmark {}/ratings.dat {}/sweep --rank 2 --max-iter 1").first()
        == sweep_results.first()
    )
    split_paths = "{}/split/split=train {}/split/split=test"
    release_command = f"release {{}}/model {split_paths} {{}}/out --rank 2 --max-iter 1 --implicit --nonnegative"
    assert collect_sorted(run_cli(release_command), "model", "published") == [
        ("retrained", False),
        ("stored", True),
    ]
    saved_params = spark.read.parquet(
        f"{tmp_path}/out/models/*/retrained/params.parquet"
    )
    assert collect_sorted(saved_params, "rank", "implicit", "nonnegative") == [
        (2, True, True)
    ]
    assert (
        run_cli(f"query ratings_summary {small_dir} --output {{}}/summary").count() == 1
    )
