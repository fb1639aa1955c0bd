"""Tests for reading and loading rating files. The malformed lines are synthetic."""

import gzip
import os

import pytest
from pyspark.errors import StreamingQueryException

from ratewright import read_ratings
from ratewright.sources.text import read_lines, restore_files
from ratewright.streaming.loading import load_files
from tests import samples
from tests.helpers import make_df, stopping_after, collect_sorted

LINES = [
    "1::10::5::100",
    "1::11::3.5::101",
    "2::10::4.0::102",
    "2::11::::103",
    "3::10::2::oops",
    "3::11::1",
    "x::12::3::106",
    "4::12::3::107::extra",
    "1::10::5::100",
]


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "first.dat").write_text("\r\n".join([*LINES, "  "]))
    return input_dir


@pytest.mark.parametrize(
    ("rating_type", "dated", "undated"), [("int", 3, 5), ("double", 5, 7)]
)
def test_valid_row_counts_depend_on_rating_type(
    spark, inbox, rating_type, dated, undated
):
    df = read_ratings(spark, str(inbox), rating_type)
    assert df.count() == len(LINES)
    assert (df.dropna().count(), df.drop("ts").dropna().count()) == (dated, undated)


def test_reads_gzip_file_with_custom_separator(spark, tmp_path):
    (tmp_path / "ratings.gz").write_bytes(gzip.compress(b"1|2|3.5|4\n"))
    assert collect_sorted(read_ratings(spark, str(tmp_path), separator="|")) == [
        (1, 2, 3.5, 4)
    ]


def test_restore_files_preserves_all_lines(spark, tmp_path):
    archive_df = make_df(
        spark,
        samples.make_edge_case_tables()["rating_lines"],
        "file_name string, line string",
    )
    restore_files(archive_df, f"{tmp_path}/files")
    assert collect_sorted(
        read_lines(spark, f"{tmp_path}/files"), "line"
    ) == collect_sorted(archive_df, "line")


def test_restore_files_preserves_leading_bom_on_any_line(spark, tmp_path):
    rows = [("a", "\ufeff1::2::3::4")] * 2 + [("a", "5::2::3::4"), ("b", "\ufeff")]
    archive_df = make_df(spark, rows, "file_name string, line string").coalesce(1)
    restore_files(archive_df, f"{tmp_path}/files")
    assert collect_sorted(
        read_lines(spark, f"{tmp_path}/files"), "line"
    ) == collect_sorted(archive_df, "line")
    assert collect_sorted(read_ratings(spark, f"{tmp_path}/files"), "user_id") == [
        (None,)
    ] * 3 + [(5,)]


def test_malformed_lines_are_quarantined_unchanged(spark, inbox, tmp_path):
    target = load_files(spark, str(inbox), f"{tmp_path}/out")
    quarantined = collect_sorted(target.quarantine.read())
    assert [row[1:] for row in quarantined] == [
        ("bad_rating", LINES[3]),
        ("bad_user", LINES[6]),
    ]
    assert all(row[0].endswith("/first.dat") for row in quarantined)
    assert [row[1:] for row in collect_sorted(target.ledger.read())] == [
        (10, 1, 1, 0, 1, 7, 2)
    ]


@pytest.mark.parametrize("last_written", ["quarantine", "ratings", "ledger"])
def test_files_are_loaded_exactly_once_after_restart(
    spark, inbox, tmp_path, monkeypatch, last_written
):
    output_dir = f"{tmp_path}/out"
    with stopping_after(monkeypatch, f"/{last_written}/part=0"):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            load_files(spark, str(inbox), output_dir)
    late_file = inbox / "late [*] {a,b} 100%.dat"
    late_file.write_text("9::9::0.5::9\n")
    os.utime(late_file, (86_400, 86_400))
    (inbox / "empty.dat").touch()
    for _ in range(2):
        target = load_files(spark, str(inbox), output_dir)
    assert spark.read.parquet(f"{output_dir}/ratings").count() == 8
    assert target.quarantine.read().count() == 2
    assert collect_sorted(target.ledger.read(), "n_loaded") == [(1,), (7,)]
