"""Deterministic synthetic tables of any size, for testing a backfill or purge before a real run.

Every value is derived from the row's key, so expected counts can be calculated by hand.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from tablewright.functions.epochs import Pair
from tablewright.functions.instants import MICROS_PER_SECOND, timestamp_literal
from tablewright.storage.sizing import estimate_task_count

# For each column pair of the transaction table: the timestamp of key 0, the divisor of keys with
# a null source, and the divisor of keys whose target is left null for the backfill.
_FIRST_CREATED = datetime(2026, 1, 1, tzinfo=UTC)
_TRANSACTION_PATTERN = (
    (Pair("created", "created_at", "created_ts"), _FIRST_CREATED, 17, 2),
    (
        Pair("processed", "processed_at", "processed_ts"),
        _FIRST_CREATED + timedelta(0, 60),
        19,
        3,
    ),
)

# The timestamp of key 0 for old and recent audit records.
_OLD_RECORDS_FROM = datetime(2026, 3, 1, tzinfo=UTC)
_RECENT_RECORDS_FROM = datetime(2026, 4, 15, tzinfo=UTC)


def generate_transactions(
    spark: SparkSession, rows: int = 50_000, payload_bytes: int = 100
) -> DataFrame:
    """Generate a transaction table with ids 1 to ``rows``, about 64% of them pending backfill."""
    _require_non_negative(rows=rows, payload_bytes=payload_bytes)
    key = col("id")
    source_cols, target_cols = [], []
    for pair, start, null_source_every, null_target_every in _TRANSACTION_PATTERN:
        source = when(
            key % null_source_every != 0, _epoch_after(timestamp_literal(start), key)
        )
        target = when(key % null_target_every != 0, timestamp_micros(source))
        source_cols.append(source.alias(pair.source))
        target_cols.append(target.alias(pair.target))
    payload = lit("x" * payload_bytes).alias("payload")
    return spark.range(1, rows + 1).select(key, *source_cols, *target_cols, payload)


def generate_audit(
    spark: SparkSession,
    rows: int = 30_000,
    old_rows: int = 12_000,
    payload_bytes: int = 120,
) -> DataFrame:
    """Generate an audit table with ids 1 to ``rows``, the first ``old_rows`` dated from March.

    Each task generates at most one file's worth of consecutive ids, so writing needs no shuffle.
    """
    _require_non_negative(rows=rows, old_rows=old_rows, payload_bytes=payload_bytes)
    key = col("id")
    old = timestamp_literal(_OLD_RECORDS_FROM)
    recent = timestamp_literal(_RECENT_RECORDS_FROM)
    start = when(key <= old_rows, old).otherwise(recent)
    task_count = estimate_task_count(spark, rows, rows * payload_bytes)
    return spark.range(1, rows + 1, numPartitions=task_count).select(
        key.alias("audit_record_id"),
        timestamp_micros(_epoch_after(start, key)).alias("created_at"),
        lit("a" * payload_bytes).alias("payload"),
    )


def _epoch_after(start: Column, seconds: Column) -> Column:
    return unix_micros(start) + seconds * MICROS_PER_SECOND


def _require_non_negative(**sizes: int) -> None:
    for name, size in sizes.items():
        if size < 0:
            raise ValueError(f"{name} must not be negative, got {size}")
