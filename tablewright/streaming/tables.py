"""Streaming jobs that backfill, upsert into, or enforce retention on a stored table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tablewright.jobs.writes import insert_if_absent, update_listed, upsert_rows
from tablewright.operators.merges import (
    last_per_key,
    null_violation_reason,
    filter_new_or_newer,
    anti_join,
)
from tablewright.operators.queues import is_pending_entry
from tablewright.operators.updates import Change, update_where
from tablewright.storage.layouts import Days
from tablewright.storage.tables import StoredTable
from tablewright.streaming.sinks import for_each_batch


def drain_queue_stream(
    requests: DataFrame,
    table: StoredTable,
    change: Change,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Apply ``change`` to the target row of each request whose status is pending or null."""
    pending_keys = requests.filter(col("status").isNull() | is_pending_entry()).select(
        table.key
    )
    process_batch = partial(update_listed, table, change=change)
    return for_each_batch(pending_keys, process_batch, [table], checkpoint, every)


def merge_arrivals_stream(
    arrivals: DataFrame,
    table: StoredTable,
    quarantine: StoredTable,
    checkpoint: str,
    *,
    version: str,
    required: Sequence[str] = (),
    change: Change | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert new and updated rows by key, applying ``change`` to them before writing.

    The row with the highest ``version`` is kept, regardless of arrival order. Rows with a null
    key or ``required`` column are written to ``quarantine``, which is keyed by version, with the
    rejection reason in the ``verdict`` column.
    """
    key_cols = [table.key]
    rejection_reason = null_violation_reason([table.key, *required])

    def process_batch(batch_df: DataFrame) -> None:
        rejected_df = batch_df.filter(rejection_reason.isNotNull()).withColumn(
            "verdict", rejection_reason
        )
        insert_if_absent(quarantine, rejected_df.distinct())
        latest_df = last_per_key(
            batch_df.filter(rejection_reason.isNull()), key_cols, [version]
        )
        with table.lock:
            updates_df = filter_new_or_newer(
                table.read_around(batch_df.select(*key_cols)),
                latest_df,
                key_cols,
                version,
            )
            upsert_rows(
                table,
                updates_df if change is None else update_where(updates_df, change),
            )

    return for_each_batch(
        arrivals, process_batch, [table, quarantine], checkpoint, every
    )


def rolling_retention_stream(
    records: DataFrame,
    table: StoredTable,
    keep_days: int,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append records by UTC day, retaining only the latest day and ``keep_days`` days before it.

    The latest day is tracked through the table's partitions, and expiring a day just drops its
    partition. Full records are shuffled once, on write; existing records are matched by key alone.
    """
    layout, key_cols = table.layout, [table.key]
    if not isinstance(layout, Days):
        raise ValueError(f"{table.name} is not stored by day")

    def process_batch(batch_df: DataFrame) -> None:
        with table.lock:
            batch_keys = table.freeze(batch_df.select(*layout.columns))
            existing_days = table.partitions()
            latest_day = max(
                {*existing_days, *batch_keys.partitions} - {Days.UNDATED}, default=0
            )
            cutoff_day = latest_day - keep_days
            target_days = {day for day in batch_keys.partitions if day >= cutoff_day}
            new_df = batch_df.filter(layout.partition() >= cutoff_day)
            if overlapping_days := target_days.intersection(existing_days):
                existing_df = table.read_partitions(overlapping_days).select(
                    *layout.columns
                )
                duplicates = table.freeze(
                    existing_df.join(batch_keys.rows, key_cols, "left_semi")
                )
                new_df = (
                    anti_join(new_df, duplicates.rows, key_cols)
                    if duplicates.count
                    else new_df
                )
            table.append(target_days, layout.arrange(new_df).distinct(), arranged=True)
            table.drop_partitions([day for day in existing_days if day < cutoff_day])

    return for_each_batch(records, process_batch, [table], checkpoint, every)
