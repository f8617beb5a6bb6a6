"""Build manifests, which have one row per batch of a planned backfill or purge."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewright.functions.basics import count_true, is_true, int_div
from tablewright.functions.instants import timestamp_literal
from tablewright.operators.deletes import is_expired
from tablewright.operators.numbering import (
    POSITION,
    batch_no_for_position,
    count_batches,
    number_rows,
    validate_batch_size,
)
from tablewright.operators.ordering import Ordering, running_sum
from tablewright.plans.key_grid import KeyGrid, batch_indexes

_QUANTILE_ERROR = 0.0005
_MAX_EXACT_DOUBLE_INT = 2**53


def build_range_manifest(
    df: DataFrame,
    key: str,
    predicate: Column,
    batch_size: int = 5000,
    skip_empty: bool = False,
) -> DataFrame:
    """Split the span of matching keys into ranges of width ``batch_size``.

    Returns ``batch_no``, ``from_id``, ``to_id`` and ``expected_rows``. Ranges with no matching
    rows are included unless ``skip_empty`` is set, which is useful for sparse keys. The manifest
    is empty if no rows match.
    """
    matching_df = df.filter(predicate)
    grid = KeyGrid.over(matching_df, key, batch_size)
    by_batch = matching_df.groupBy(grid.batch_of(key).alias("batch_no"))
    counts_df = by_batch.agg(F.count("*").alias("expected_rows"))
    if skip_empty:
        return counts_df.select("batch_no", *grid.bounds(), "expected_rows")
    return grid.batches(df.sparkSession).join(counts_df, "batch_no", "left").fillna(0)


def build_balanced_manifest(
    df: DataFrame, key: str, predicate: Column, batch_size: int = 5000
) -> DataFrame:
    """Split the keys into ranges of ``batch_size`` matching rows each.

    Returns the columns of ``build_range_manifest`` plus ``rows_in_range``, which also counts
    non-matching rows.
    """
    validate_batch_size(batch_size)
    keys_df = df.select(key, is_true(predicate).alias("matches"))
    numbered_df = Ordering.overall([key]).running(
        keys_df,
        row_no=running_sum(lit(1)),
        match_no=running_sum(col("matches").cast("long")),
    )
    by_batch = numbered_df.filter("matches").groupBy(
        batch_no_for_position("match_no", batch_size).alias("batch_no")
    )
    rows_in_range = F.max("row_no") - F.min("row_no") + 1
    return by_batch.agg(*_range_aggregates(key), rows_in_range.alias("rows_in_range"))


def build_approximate_manifest(
    df: DataFrame, key: str, predicate: Column, num_ranges: int = 32
) -> DataFrame:
    """Split the matching keys into at most ``num_ranges`` non-empty ranges of similar row count.

    Returns the columns of ``build_range_manifest``. Split points come from approximate quantiles
    to avoid sorting the keys; the row counts are exact.
    """
    if num_ranges <= 0:
        raise ValueError(f"ranges must be positive, got {num_ranges}")
    keys_df = df.filter(predicate).select(key)
    row_count, lo, hi = keys_df.agg(F.count("*"), F.min(key), F.max(key)).first()
    num_ranges = min(num_ranges, row_count)
    if num_ranges <= 1:
        range_index = lit(0)
    elif hi - lo < _MAX_EXACT_DOUBLE_INT:
        offset = col(key).cast("long") - lo
        # Use the midpoint between ranks so that floating-point error cannot shift a split point.
        probabilities = [
            (split * row_count // num_ranges - 0.5) / row_count
            for split in range(1, num_ranges)
        ]
        splits = keys_df.select(offset.alias(key)).approxQuantile(
            key, probabilities, _QUANTILE_ERROR
        )
        range_index = count_true(offset > int(split) for split in splits)
    else:
        # approxQuantile uses doubles, which lose precision over a span this wide. Use exact ranks.
        keys_df = number_rows(keys_df, [key]).rows
        range_index = int_div((col(POSITION) - 1) * num_ranges, row_count)
    numbered_df = keys_df.withColumn("batch_no", range_index.cast("long") + 1)
    return numbered_df.groupBy("batch_no").agg(*_range_aggregates(key))


def build_delete_manifest(
    df: DataFrame, time_col: str, cutoff: datetime, batch_size: int = 5000
) -> DataFrame:
    """Build a manifest with one batch per ``batch_size`` expired rows, and at least one batch.

    Returns ``batch_no``, ``offset_no`` (rows deleted before it), ``batch_size`` and ``cutoff``.
    """
    validate_batch_size(batch_size)
    expired_count = df.filter(is_expired(time_col, cutoff)).count()
    batch_count = max(1, count_batches(expired_count, batch_size))
    return build_delete_batches(df.sparkSession, batch_count, cutoff, batch_size)


def build_delete_batches(
    spark: SparkSession, count: int, cutoff: datetime, batch_size: int
) -> DataFrame:
    """Generate ``count`` batches with the columns of ``build_delete_manifest``."""
    return batch_indexes(spark, count).select(
        (col("id") + 1).alias("batch_no"),
        (col("id") * batch_size).alias("offset_no"),
        lit(batch_size).cast("long").alias("batch_size"),
        timestamp_literal(cutoff).alias("cutoff"),
    )


def _range_aggregates(key: str) -> list[Column]:
    return [
        F.min(key).alias("from_id"),
        F.max(key).alias("to_id"),
        F.count("*").alias("expected_rows"),
    ]
