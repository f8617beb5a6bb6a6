"""Delete rows by predicate, key or retention cutoff."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tablewright.functions.basics import floor_div, is_true
from tablewright.functions.instants import to_micros, timestamp_literal, micros_between
from tablewright.operators.joins import distinct_keys, enable_skew_join
from tablewright.operators.numbering import first_rows, number_rows_small


def is_expired(time_col: str, cutoff: datetime) -> Column:
    """True for rows with a timestamp strictly before the cutoff."""
    return col(time_col) < timestamp_literal(cutoff)


def is_retained(time_col: str, cutoff: datetime) -> Column:
    """True for unexpired rows, including null timestamps. Supports Parquet predicate pushdown."""
    return col(time_col).isNull() | ~is_expired(time_col, cutoff)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Delete matching rows. Rows where the predicate evaluates to null are retained."""
    return df.filter(~is_true(predicate))


def delete_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Delete rows by key. ``keys_df`` may contain null, duplicate and unmatched keys."""
    return df.join(distinct_keys(keys_df, key), key, "left_anti").select(*df.columns)


def cascade_delete(
    child_df: DataFrame, deleted_keys_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Delete the child rows of deleted parents, allowing for skew in the foreign key.

    ``deleted_keys_df`` must have the parent key as its only column. Existing orphans are retained.
    """
    parent_keys_df = enable_skew_join(
        distinct_keys(deleted_keys_df.toDF(foreign_key), foreign_key)
    )
    return child_df.join(parent_keys_df, foreign_key, "left_anti").select(
        *child_df.columns
    )


def get_oldest_expired_keys(
    df: DataFrame, time_col: str, key: str, cutoff: datetime, count: int
) -> DataFrame:
    """Return the timestamp, key and ``POSITION`` of the ``count`` oldest expired rows.

    Ties are broken by key.
    """
    return first_rows(
        df.filter(is_expired(time_col, cutoff)).select(time_col, key),
        [time_col, key],
        count,
    )


def get_oldest_expired_rows(
    df: DataFrame, time_col: str, key: str, cutoff: datetime, count: int
) -> DataFrame:
    """Return the ``count`` oldest expired rows with all their columns and ``POSITION``.

    Only row groups up to the last selected timestamp are read in full.
    """
    oldest_keys_df = get_oldest_expired_keys(df, time_col, key, cutoff, count)
    upper_bound = oldest_keys_df.agg(F.max(struct(unix_micros(time_col), key))).first()[
        0
    ]
    predicate = (
        lit(False)
        if upper_bound is None
        else is_at_or_before(time_col, key, *upper_bound)
    )
    return number_rows_small(df.filter(predicate), [time_col, key], count)


def is_at_or_before(time_col: str, key: str, last_micros: int, last_key: int) -> Column:
    """True for rows at or before the given bound in (timestamp, key) order."""
    last_time = timestamp_micros(lit(last_micros))
    return (col(time_col) < last_time) | (
        (col(time_col) == last_time) & (col(key) <= last_key)
    )


def find_first_unlocked_pass(
    locks_df: DataFrame, key: str, start: datetime, interval: timedelta
) -> DataFrame:
    """Return, for each locked key, the first ``pass_no`` at which all its locks are released.

    Pass 1 runs at ``start``, and later passes run every ``interval``. A lock ends at its
    ``released_at``; if that is null, it is never released and ``pass_no`` is null.
    """
    locks_by_key = locks_df.filter(col(key).isNotNull()).groupBy(key)
    all_released = bool_and(col("released_at").isNotNull())
    passes_missed = -floor_div(
        micros_between(F.max("released_at"), timestamp_literal(start)),
        to_micros(interval),
    )
    first_pass = greatest(passes_missed, lit(0)) + 1
    return locks_by_key.agg(when(all_released, first_pass).alias("pass_no"))
