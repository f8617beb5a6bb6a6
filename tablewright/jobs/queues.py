"""Populate and drain a persistent work queue."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tablewright.functions.batches import QUEUE_UPDATE
from tablewright.jobs.runs import DEFAULT_OPTIONS, BatchRun, RunOptions, Wave
from tablewright.jobs.writes import insert_if_absent, update_claimed
from tablewright.operators.deletes import delete_by_keys
from tablewright.operators.numbering import POSITION, batch_no_for_position, number_rows
from tablewright.operators.queues import (
    build_queue,
    build_completion_change,
    entries_from_requests,
    is_pending_entry,
    validate_requests,
)
from tablewright.operators.updates import Change, update_from
from tablewright.plans.saved import Plan
from tablewright.storage.folders import unique_name
from tablewright.storage.layouts import KeyRanges
from tablewright.storage.scratch import materialize
from tablewright.storage.tables import GuardCallback, StoredTable, WorkSet, load_table


class QueueDrain(BatchRun):
    """A run that processes a queue's pending entries in ascending key order.

    Entries are claimed once, at construction; locked keys in ``held`` are skipped. Each wave
    writes its updates before marking its entries done. If a run is interrupted between those
    steps, the next run reclaims the entries, finds nothing to update, and marks them done.
    """

    operation = QUEUE_UPDATE

    def __init__(
        self,
        table: StoredTable,
        queue: StoredTable,
        change: Change,
        options: RunOptions = DEFAULT_OPTIONS,
        now: datetime | None = None,
        held: DataFrame | None = None,
    ):
        pending = queue.read(is_pending_entry()).select(*queue.layout.columns)
        eligible = pending if held is None else delete_by_keys(pending, held, table.key)
        self.claimed = number_rows(eligible, [table.key])
        self.queue = queue
        self.change = change
        self.now = now
        plan = Plan.for_rows(table.spark, self.claimed.count, options.batch_size)
        super().__init__(table, plan, options)

    def apply(self, wave: Wave, guard: GuardCallback) -> DataFrame:
        updated_keys = self.store_changes(wave, guard)
        return self.plan.with_changed_rows(
            wave.first, wave.last, updated_keys.rows, count("*")
        )

    def conclude(self, wave: Wave) -> None:
        self.mark_entries(wave)

    def store_changes(self, wave: Wave, guard: GuardCallback | None = None) -> WorkSet:
        """Apply the change to the wave's claimed rows, and return the keys actually updated."""
        batch_position = batch_no_for_position(POSITION, self.options.batch_size).alias(
            POSITION
        )
        claims = self._entries(wave).select(self.table.key, batch_position)
        return update_claimed(self.table, claims, self.change, guard)

    def mark_entries(self, wave: Wave) -> None:
        """Mark every entry claimed by the wave as done."""
        queue, entries = self.queue, self._entries(wave)
        completion_change = build_completion_change(self.now or datetime.now(UTC))
        with queue.lock:
            max_rows = min(wave.size * self.options.batch_size, self.claimed.count)
            keys = WorkSet(
                entries.select(queue.key), queue.partitions_holding(entries), max_rows
            )
            queue.rewrite_keyed(keys, partial(update_from, change=completion_change))

    def report(self) -> DataFrame:
        """Return claimed entry and updated row counts per committed batch, with running totals."""
        return self.totals(
            total_grabbed="expected_rows", total_updated="changed_rows"
        ).select(
            "batch_no",
            col("expected_rows").alias("grabbed"),
            col("changed_rows").alias("updated"),
            "total_grabbed",
            "total_updated",
        )

    def _entries(self, wave: Wave) -> DataFrame:
        batch_size = self.options.batch_size
        return self.claimed.between(
            (wave.first - 1) * batch_size + 1, wave.last * batch_size
        )


def drain_queue(
    table: StoredTable,
    queue: StoredTable,
    change: Change,
    options: RunOptions = DEFAULT_OPTIONS,
    now: datetime | None = None,
    held: DataFrame | None = None,
) -> QueueDrain:
    """Apply a change to all rows with a pending queue entry, and mark those entries done."""
    return QueueDrain(table, queue, change, options, now, held).execute()


def create_queue(
    table: StoredTable, name: str, change: Change, now: datetime | None = None
) -> StoredTable:
    """Create a queue table with an entry for each row that needs the change.

    The queue reuses the source table's partitioning where possible to avoid a shuffle on write.
    """
    entries = build_queue(
        table.read(), table.key, change.predicate, now or datetime.now(UTC)
    )
    is_key_partitioned = isinstance(table.layout, KeyRanges)
    layout = table.layout if is_key_partitioned else KeyRanges.fit(entries, table.key)
    return load_table(
        table.workspace, name, entries, layout, arranged=is_key_partitioned
    )


def refill_queue(
    queue: StoredTable,
    source_df: DataFrame,
    change: Change,
    now: datetime | None = None,
) -> WorkSet:
    """Enqueue rows that need the change and have no queue entry, and return the new entries."""
    entries = build_queue(
        source_df, queue.key, change.predicate, now or datetime.now(UTC)
    )
    return insert_if_absent(queue, entries)


def enqueue_requests(
    queue: StoredTable, requests: DataFrame, targets: DataFrame
) -> DataFrame:
    """Validate raw requests against ``targets`` and enqueue the keys not already in the queue.

    Returns the saved quarantine: the deduplicated invalid requests, each with its ``reason``.
    """
    validated = materialize(validate_requests(requests.distinct(), targets, queue.key))
    is_invalid = col("reason").isNotNull()
    quarantine = queue.workspace.save(
        unique_name("rejected_requests"), validated.filter(is_invalid)
    )
    insert_if_absent(
        queue, entries_from_requests(validated.filter(~is_invalid), queue.key)
    )
    return quarantine
