"""Helpers for adding computed columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm.kernels.texts import SLICE_BYTES, iter_text_slices

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def sanitize_utf8(name: str = "text") -> Column:
    """Cast a column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(name).cast("string")).alias(name)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    name: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF to whole texts, about ``slice_bytes`` at a time.

    Batches sent to Python are copied several times off-heap. If the session has no batch size
    configured, this sets it to 4 MiB for the rest of the session (Spark's default is 64 MiB).
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_to_slices, result_type)(sanitize_utf8(name))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name.

    The struct is evaluated once, even if a downstream filter references its fields.
    """
    fields = F.inline(F.array(struct_col))
    passthrough_columns = df.drop(*df.select(fields).columns).columns
    return df.select(*map(_quote_identifier, passthrough_columns), fields)


def nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select("text", F.struct("*").alias("row"))


def _quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that it can contain dots or other special characters."""
    return "`" + name.replace("`", "``") + "`"
