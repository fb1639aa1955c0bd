"""Headerless rating files with lines of the form ``user::item::rating::ts``."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewright.functions.parsing import parse_number
from ratewright.sources.tables import RATINGS

SEPARATOR = "::"
_BYTE_ORDER_MARK = "\ufeff"
_MARKED_LINES_PER_PART = 10_000

# Declared line schemas by rating type. Under "int", half stars and "4.0" do not parse.
LINE_SCHEMAS = {
    "int": "user_id bigint, item_id bigint, rating int, ts bigint",
    "double": RATINGS,
}

# Line statuses and their SQL conditions; the first match wins.
LINE_CLASSES = {
    "blank": "trim(line) = ''",
    "bad_user": "user_id IS NULL",
    "bad_item": "item_id IS NULL",
    "bad_rating": "rating IS NULL",
    "loaded": "true",
}


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Recursively read the files at ``paths`` as ``file_name`` (a full URI) and ``line``."""
    return with_file_name(spark.read.text(paths, recursiveFileLookup=True))


def with_file_name(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` from a text file scan."""
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line")


def parse_lines(
    lines: DataFrame, rating_type: str = "double", separator: str = SEPARATOR
) -> DataFrame:
    """Add typed columns parsed from ``line``.

    Missing or malformed fields become null, and extra fields are ignored.
    """
    if rating_type not in LINE_SCHEMAS:
        raise ValueError(
            f"rating_type must be one of {sorted(LINE_SCHEMAS)}, not {rating_type!r}"
        )
    schema = StructType.fromDDL(LINE_SCHEMAS[rating_type])
    fields = [
        parse_number(F.get("_texts", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    split_lines = lines.withColumn(
        "_texts", F.split("line", re.escape(separator), len(schema) + 1)
    )
    # inline blocks predicate pushdown, so downstream filters do not each re-parse the line.
    return split_lines.select(*lines.columns, F.inline(F.array(F.struct(*fields))))


def classify_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse lines, allowing fractional ratings, and add a ``status`` from ``LINE_CLASSES``."""
    cases = " ".join(
        f"WHEN {rule} THEN '{status}'" for status, rule in LINE_CLASSES.items()
    )
    return parse_lines(lines, "double", separator).withColumn(
        "status", F.expr(f"CASE {cases} END")
    )


def read_ratings(
    spark: SparkSession,
    path: str,
    rating_type: str = "double",
    separator: str = SEPARATOR,
) -> DataFrame:
    """Read one row per non-blank line; malformed fields become null."""
    lines = read_lines(spark, path).select("line").filter(F.col("line").rlike(r"\S"))
    return parse_lines(lines, rating_type, separator).drop("line")


def restored_folder_name(file_name_col: str) -> Column:
    """Build a unique, filesystem-safe folder name for an archived file."""
    readable_prefix = F.when(
        F.col(file_name_col).rlike(r"\A[\w.-]{1,128}\z"), F.col(file_name_col)
    )
    return F.concat_ws("-", readable_prefix, F.sha2(file_name_col, 256))


def extract_restored_folder_name(path_col: str) -> Column:
    """Extract the ``restored_folder_name`` from the path of a restored text file."""
    return F.regexp_extract(path_col, "/file=([^/]+)/[^/]+$", 1)


def restore_files(archive: DataFrame, output_path: str) -> None:
    """Write an archive table of ``file_name`` and ``line`` back to text, leaving lines unchanged.

    Each file becomes a directory of part files, so that large files are written in parallel.
    """
    lines = archive.select(restored_folder_name("file_name").alias("file"), "line")
    has_bom = F.col("line").startswith(_BYTE_ORDER_MARK)
    observation = Observation()
    observed_lines = lines.observe(observation, F.count_if(has_bom).alias("n_marked"))
    observed_lines.filter(~has_bom).write.partitionBy("file").text(output_path)
    if observation.get["n_marked"]:
        # Readers strip a byte order mark (BOM) at the start of a part file. To preserve lines that
        # begin with one, write them to separate part files prefixed with an extra BOM.
        part_id = F.expr(f"monotonically_increasing_id() DIV {_MARKED_LINES_PER_PART}")
        content = F.concat(F.lit(_BYTE_ORDER_MARK), F.listagg("line", F.lit("\n")))
        parts = (
            lines.filter(has_bom)
            .withColumn("part", part_id)
            .groupBy("file", "part")
            .agg(content)
        )
        writer = parts.drop("part").write.mode("append").option("maxRecordsPerFile", 1)
        writer.partitionBy("file").text(output_path)
