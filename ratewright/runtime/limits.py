"""Size thresholds at which a job switches from its small-table plan to its large-table plan."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.ratewright."


@dataclass(frozen=True)
class Limits:
    """Thresholds for choosing an execution plan, configurable as ``spark.ratewright.<name>``.

    They never truncate results.

    Attributes:
        broadcast_bytes: Maximum size of a broadcast table.
        group_rows: Maximum rows per key in one task before the key is split.
        tile_side: Number of ids along one side of a tile of the user-item matrix.
    """

    broadcast_bytes: int = 64 * 1024 * 1024
    group_rows: int = 100_000
    tile_side: int = 32_768

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session config, using defaults for any that are unset."""
        settings = {
            field.name: int(
                spark.conf.get(SETTING_PREFIX + field.name, str(field.default))
            )
            for field in fields(cls)
        }
        return cls(**settings)


def count_chunks(total: int, size: int) -> int:
    """Return the number of chunks, ``ceil(total / size)``, with a minimum of one."""
    return max(1, -(-total // size))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or its default parallelism if larger."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)
