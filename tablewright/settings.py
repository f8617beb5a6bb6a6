"""Performance tuning settings, read from the session configuration. None affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration property with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Target rows per table data file, and therefore per sort task. Lower it for wide rows.
ROWS_PER_FILE = Setting("spark.tablewright.rowsPerFile", 1_000_000)

# Default number of rows per core in one commit: a few minutes of work.
WAVE_ROWS_PER_CORE = Setting("spark.tablewright.waveRowsPerCore", 16_000_000)

# A keyed write with up to this many keys broadcasts them instead of shuffling the table's rows.
MAX_BROADCAST_KEYS = Setting("spark.tablewright.maxBroadcastKeys", 1_000_000)

# A group of up to this many rows is always processed as a single window partition.
MAX_GROUP_ROWS = Setting("spark.tablewright.maxGroupRows", 100_000)


def max_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions configured for the session."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(int(initial or 1), int(spark.conf.get("spark.sql.shuffle.partitions")))
