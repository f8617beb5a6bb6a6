"""Work queues: one entry per key, with a status, an attempt count and audit timestamps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tablewright.functions.basics import is_true
from tablewright.functions.instants import timestamp_literal
from tablewright.operators.deletes import delete_by_keys
from tablewright.operators.joins import distinct_keys, enable_skew_join
from tablewright.operators.merges import first_per_key
from tablewright.operators.numbering import (
    POSITION,
    batch_no_for_position,
    first_rows,
    validate_batch_size,
)
from tablewright.operators.updates import Change, update_from_keys

PENDING, DONE = "pending", "done"


def is_pending_entry() -> Column:
    """True for entries that have not been processed yet."""
    return col("status") == PENDING


def has_known_status() -> Column:
    """True if the status is exactly ``pending`` or ``done``; null if the status is null."""
    return col("status").isin(PENDING, DONE)


def build_queue(df: DataFrame, key: str, predicate: Column, now: datetime) -> DataFrame:
    """Create a pending queue entry for every matching row."""
    return _entries(df.filter(predicate), key, lit(PENDING), timestamp_literal(now))


def validate_requests(
    requests_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Add a rejection ``reason`` to each request, or null if the request is valid.

    A valid request has a key that exists in ``target_df`` and a known or null status.
    """
    unmatched_df = distinct_keys(requests_df, key).join(
        target_df.select(key), key, "left_anti"
    )
    reason = (
        when(col(key).isNull(), f"null_{key}")
        .when(~has_known_status(), "bad_status")
        .when(col("_unknown"), f"unknown_{key}")
    )
    joined_df = requests_df.join(
        enable_skew_join(unmatched_df.withColumn("_unknown", lit(True))), key, "left"
    )
    return joined_df.withColumn("reason", reason).drop("_unknown")


def entries_from_requests(requests_df: DataFrame, key: str) -> DataFrame:
    """Create one entry per key from its earliest request. A null status defaults to pending."""
    earliest_df = first_per_key(requests_df, [key], ["requested_at", "request_id"])
    return _entries(
        earliest_df, key, coalesce("status", lit(PENDING)), col("requested_at")
    )


def claim_batch(queue_df: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Return the ``batch_size`` pending entries with the lowest keys."""
    validate_batch_size(batch_size)
    return first_rows(queue_df.filter(is_pending_entry()), [key], batch_size).drop(
        POSITION
    )


def claim_batches_skip_locked(
    df: DataFrame,
    locked_keys_df: DataFrame,
    key: str,
    predicate: Column,
    order_by: Sequence[str],
    batch_size: int,
    num_workers: int = 1,
) -> DataFrame:
    """Assign one batch of matching rows to each ``worker_no``, skipping locked keys."""
    validate_batch_size(batch_size)
    unlocked_df = delete_by_keys(df.filter(predicate), locked_keys_df, key)
    claimed_df = first_rows(unlocked_df, order_by, num_workers * batch_size)
    worker_no = batch_no_for_position(POSITION, batch_size).cast("int")
    return claimed_df.withColumn("worker_no", worker_no).drop(POSITION)


def build_completion_change(now: datetime) -> Change:
    """Build an idempotent change that marks pending entries done and increments ``attempts``."""
    assignments = {
        "status": lit(DONE),
        "attempts": col("attempts") + 1,
        "updated_at": timestamp_literal(now),
    }
    return Change(is_pending_entry(), assignments)


def mark_done(
    queue_df: DataFrame, keys_df: DataFrame, key: str, now: datetime
) -> DataFrame:
    """Mark pending entries for the given keys as done, whether or not their target rows changed."""
    return update_from_keys(queue_df, keys_df, key, build_completion_change(now))


def reconcile_queue(
    df: DataFrame, queue_df: DataFrame, key: str, predicate: Column
) -> DataFrame:
    """Return keys that are inconsistent between a queue and its table, each with a ``finding``."""
    needs_work = col("_needs_work")
    status = col("status")
    target_df = df.select(key, is_true(predicate).alias("_needs_work"))
    entries_df = queue_df.select(key, "status", "attempts", lit(True).alias("_queued"))
    finding = (
        when(needs_work.isNull(), "orphan")
        .when(needs_work & col("_queued").isNull(), "not_queued")
        .when(needs_work & (status == DONE), "done_but_pending")
        .when(~needs_work & (status == PENDING), "nothing_to_do")
    )
    findings_df = target_df.join(entries_df, key, "full").select(
        key, finding.alias("finding"), "attempts"
    )
    return findings_df.filter(col("finding").isNotNull())


def _entries(df: DataFrame, key: str, status: Column, created_at: Column) -> DataFrame:
    return df.select(
        key,
        status.alias("status"),
        lit(0).alias("attempts"),
        created_at.alias("created_at"),
        created_at.alias("updated_at"),
    )
