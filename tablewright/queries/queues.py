"""Queue-driven backfills and work queue maintenance."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import queues as jobs
from tablewright.jobs.confirmations import validate_queue_drained
from tablewright.jobs.runs import RunOptions, Wave
from tablewright.operators import queues
from tablewright.queries import ledger
from tablewright.queries.ledger import (
    BATCH_SIZE,
    JOB_CLOCK,
    KEY,
    TARGETS,
    NO_PAUSE_OPTIONS,
)
from tablewright.reports import progress
from tablewright.sources.schemas import QUEUE_REQUESTS, TRANSACTION_LOG, UPDATE_QUEUE
from tablewright.storage.tables import open_table

WORKERS = 4


def queue_backfill_run(
    spark: SparkSession, data_dir: str, options: RunOptions = NO_PAUSE_OPTIONS
) -> DataFrame:
    """Backfill missing timestamps using a new queue that tracks progress per key.

    Returns every transaction's timestamps with the status and attempts of its queue entry, if any.
    """
    table = ledger.create_transactions_table(spark, data_dir)
    change = ledger.backfill()
    queue = jobs.create_queue(table, UPDATE_QUEUE.name, change, JOB_CLOCK)
    queued_count = queue.read().count()
    jobs.drain_queue(table, queue, change, options, JOB_CLOCK)
    validate_queue_drained(queue, queued_count)
    queue_df = queue.read().select(KEY, "status", "attempts")
    return table.read().select(KEY, *TARGETS).join(queue_df, KEY, "left")


def drain_queue(
    spark: SparkSession, data_dir: str, options: RunOptions = NO_PAUSE_OPTIONS
) -> DataFrame:
    """Drain the existing queue, and report the entries claimed and rows changed per batch."""
    table, queue = ledger.create_transactions_and_queue_tables(spark, data_dir)
    return jobs.drain_queue(
        table, queue, ledger.backfill(), options, JOB_CLOCK
    ).report()


def resume_queue_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a drain after writing its middle batch but before marking it done, then resume.

    Returns the queue with each entry's timestamps, matching the result of an uninterrupted drain.
    """
    table, queue = ledger.create_transactions_and_queue_tables(spark, data_dir)
    partial_run = jobs.QueueDrain(
        table, queue, ledger.backfill(), NO_PAUSE_OPTIONS, JOB_CLOCK
    )
    if middle_batch := (partial_run.plan.count + 1) // 2:
        partial_run.execute(up_to=middle_batch - 1)
        partial_run.store_changes(Wave(middle_batch, middle_batch))

    table = open_table(table.workspace, TRANSACTION_LOG.name)
    queue = open_table(table.workspace, UPDATE_QUEUE.name)
    jobs.drain_queue(
        table,
        queue,
        ledger.backfill(),
        NO_PAUSE_OPTIONS.resuming(partial_run.run_id),
        JOB_CLOCK,
    )
    queue_df = queue.read().select(KEY, "status", "attempts", "updated_at")
    return queue_df.join(table.read().select(KEY, *TARGETS), KEY, "left")


def refill_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue pending transactions that have no queue entry, and return the full queue."""
    queue = ledger.create_queue_table(spark, data_dir)
    jobs.refill_queue(
        queue, TRANSACTION_LOG.read(spark, data_dir), ledger.backfill(), JOB_CLOCK
    )
    return queue.read()


def enqueue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue valid raw requests, quarantine the rest, and return the queue."""
    queue = ledger.create_queue_table(spark, data_dir)
    requests_df = QUEUE_REQUESTS.read(spark, data_dir)
    jobs.enqueue_requests(queue, requests_df, TRANSACTION_LOG.read(spark, data_dir))
    return queue.read()


def build_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries for a new queue without writing them."""
    txn_df = TRANSACTION_LOG.read(spark, data_dir)
    return queues.build_queue(txn_df, KEY, ledger.pending(), JOB_CLOCK)


def claim_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that the next batch of a drain would claim."""
    return queues.claim_batch(UPDATE_QUEUE.read(spark, data_dir), KEY, BATCH_SIZE)


def claim_skipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a batch of pending entries to each of four workers, skipping locked entries."""
    queue_df = UPDATE_QUEUE.read(spark, data_dir)
    is_pending = queues.is_pending_entry()
    locks_df = ledger.read_row_locks(spark, data_dir, UPDATE_QUEUE)
    claimed_df = queues.claim_batches_skip_locked(
        queue_df, locks_df, KEY, is_pending, [KEY], BATCH_SIZE, WORKERS
    )
    return claimed_df.select(KEY, "worker_no", "attempts")


def mark_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue with entries marked done where the transaction needs no backfill."""
    complete_df = TRANSACTION_LOG.read(spark, data_dir).filter(~ledger.pending())
    return queues.mark_done(
        UPDATE_QUEUE.read(spark, data_dir), complete_df, KEY, JOB_CLOCK
    )


def queue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, pending and done entry counts for the queue."""
    return progress.queue_stats(UPDATE_QUEUE.read(spark, data_dir))


def reconcile_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the queue with the transactions, which may have changed since it was populated.

    A ``finding`` is ``not_queued``, ``done_but_pending``, ``nothing_to_do`` or ``orphan``.
    """
    txn_df = TRANSACTION_LOG.read(spark, data_dir)
    queue_df = UPDATE_QUEUE.read(spark, data_dir)
    return queues.reconcile_queue(txn_df, queue_df, KEY, ledger.pending())
