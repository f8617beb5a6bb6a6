"""Conditional updates, updates by key and timestamp backfills."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tablewright.functions.basics import any_of
from tablewright.functions.epochs import Pair, needs_backfill
from tablewright.functions.instants import to_local_timestamp
from tablewright.operators.joins import distinct_keys


@dataclass(frozen=True)
class Change:
    """An update specification: column assignments for the rows that match ``predicate``.

    Jobs can only be resumed safely if an updated row no longer matches the predicate.
    """

    predicate: Column
    assignments: Mapping[str, Column]

    def limited_to(self, condition: Column) -> "Change":
        """Return a copy restricted to rows that also match ``condition``."""
        return Change(condition & self.predicate, self.assignments)

    def also_setting(self, **assignments: Column) -> "Change":
        """Return a copy with additional column assignments."""
        return Change(self.predicate, {**self.assignments, **assignments})


def timestamp_backfill(pairs: Sequence[Pair]) -> Change:
    """Build a change that fills nulls in each target column from its source column."""
    return Change(needs_backfill(pairs), {pair.target: pair.filled for pair in pairs})


def guarded_timestamp_backfill(pairs: Sequence[Pair]) -> Change:
    """Build a backfill that skips source values that are not plausible epoch microseconds."""
    return Change(
        any_of(pair.needs_fill & pair.has_plausible_source for pair in pairs),
        {
            pair.target: when(pair.has_plausible_source, pair.filled).otherwise(
                col(pair.target)
            )
            for pair in pairs
        },
    )


def update_where(rows: DataFrame, change: Change) -> DataFrame:
    """Apply a change. Assignments read the pre-update values, and column types are preserved."""
    return rows.withColumns(
        {
            name: when(
                change.predicate, value.cast(rows.schema[name].dataType)
            ).otherwise(col(name))
            for name, value in change.assignments.items()
        }
    )


def update_from(
    rows: DataFrame, source: DataFrame, key: str | list[str], change: Change
) -> DataFrame:
    """Apply a change to the rows whose key is in ``source``, which must have unique keys.

    The change may reference the other columns of ``source``.
    """
    joined_df = rows.join(source.withColumn("_listed", lit(True)), key, "left")
    return update_where(joined_df, change.limited_to(col("_listed"))).select(
        *rows.columns
    )


def update_from_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, change: Change
) -> DataFrame:
    """Apply a change by key. ``keys_df`` may contain null, duplicate and unmatched keys."""
    return update_from(rows, distinct_keys(keys_df, key), key, change)


def keys_to_change(
    rows: DataFrame, keys_df: DataFrame, key: str, change: Change
) -> DataFrame:
    """Return the keys of the rows that ``update_from_keys`` would update."""
    matching_df = rows.filter(change.predicate).select(key)
    return matching_df.join(distinct_keys(keys_df, key), key, "left_semi")


def backfill_timestamps(rows: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Fill nulls in each target column from its source column, preserving existing values."""
    return rows.withColumns({pair.target: pair.filled for pair in pairs})


def backfill_wall_clock(
    rows: DataFrame, pairs: Sequence[Pair], time_zone: str
) -> DataFrame:
    """Backfill the target columns and convert them to naive local timestamps in ``time_zone``."""
    return rows.withColumns(
        {pair.target: to_local_timestamp(pair.filled, time_zone) for pair in pairs}
    )


def scan_pending(
    rows: DataFrame,
    key: str,
    pairs: Sequence[Pair],
    lo: int | None = None,
    hi: int | None = None,
) -> DataFrame:
    """Return the rows pending backfill, with a ``needs_<name>`` flag for each column pair.

    ``lo`` and ``hi`` are optional inclusive bounds on the key.
    """
    pending_df = rows.filter(needs_backfill(pairs))
    if lo is not None:
        pending_df = pending_df.filter(col(key) >= lo)
    if hi is not None:
        pending_df = pending_df.filter(col(key) <= hi)
    backfill_flags = [pair.needs_fill.alias(f"needs_{pair.name}") for pair in pairs]
    return pending_df.select(key, *(pair.source for pair in pairs), *backfill_flags)
