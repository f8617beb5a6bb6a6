"""Queries that replay stored tables through the streaming jobs.

Each table is delivered in several batches, and the job is stopped and restarted from its
checkpoint between them. Each query returns the stored state after the final batch.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.jobs.backfill import backfill_with_concurrent_writers
from tablewright.operators.updates import Change
from tablewright.queries import ledger
from tablewright.queries.ledger import KEY, LINE, MONITORING_SCOPE
from tablewright.sources.schemas import (
    AUDIT_RECORD,
    LOCK_SNAPSHOTS,
    QUEUE_REQUESTS,
    RUN_LOG,
    SERVER_METRICS,
    SESSION_SNAPSHOTS,
    TRANSACTION_EXPORT,
    TRANSACTION_LOG,
    Source,
)
from tablewright.storage.layouts import Days, KeyRanges
from tablewright.storage.tables import StoredTable, create_table
from tablewright.storage.workspace import Workspace
from tablewright.streaming import monitors, tables
from tablewright.streaming.feeds import Feed, replay

CHECKPOINT = "checkpoint"
RETENTION_DAYS = 60
WAVES_BESIDE_WRITERS = 3


def drain_queue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each transaction as its request arrives, and return all timestamps."""
    table = ledger.create_transactions_table(spark, data_dir)
    feed = Feed(table.workspace, "requests", QUEUE_REQUESTS.read(spark, data_dir))
    change = ledger.backfill()
    checkpoint = table.workspace.path(CHECKPOINT)
    replay(
        [feed],
        partial(tables.drain_queue_stream, feed.stream, table, change, checkpoint),
    )
    return table.read().select(KEY, *ledger.TARGETS)


def backfill_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table by validating, backfilling and upserting a stream of new and updated rows."""
    export_df = TRANSACTION_EXPORT.read(spark, data_dir)
    schema = export_df.select(*export_df.drop(LINE).columns, LINE).schema
    table = create_table(
        Workspace(spark), TRANSACTION_LOG.name, schema, KeyRanges.growing(KEY)
    )
    _run_merge_stream(export_df, table, ledger.backfill())
    return table.read()


def backfill_beside_live_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill while a stream upserts the export into the same table, without lost updates.

    Returns the table, where ``line_id`` identifies each row's latest upsert, if any.
    """
    table = ledger.create_transactions_table(
        spark, data_dir, **{LINE: lit(None).cast("long")}
    )
    options = replace(ledger.NO_PAUSE_OPTIONS, min_waves=WAVES_BESIDE_WRITERS)
    with ThreadPoolExecutor(max_workers=1) as pool:
        merge_future = pool.submit(
            _run_merge_stream, TRANSACTION_EXPORT.read(spark, data_dir), table
        )
        backfill_with_concurrent_writers(
            table, ledger.backfill(), merge_future.result, options
        )
    return table.read()


def rolling_retention_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest audit records with a 60-day retention window relative to the latest record."""
    records = AUDIT_RECORD.read(spark, data_dir)
    workspace = Workspace(spark)
    daily_layout = Days(ledger.AUDIT_KEY, ledger.AUDIT_TIME)
    table = create_table(workspace, AUDIT_RECORD.name, records.schema, daily_layout)
    feed = Feed(workspace, "records", records, in_order_of=ledger.AUDIT_KEY)
    job = partial(tables.rolling_retention_stream, feed.stream, table, RETENTION_DAYS)
    replay([feed], partial(job, workspace.path(CHECKPOINT)))
    return table.read()


def run_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the live progress of all runs; ``next_batch_no`` is the batch to resume from."""
    return _run_monitor_stream(
        monitors.run_progress_monitor(), spark, data_dir, RUN_LOG
    ).drop("first_seen")


def lock_wait_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on blocked ledger sessions per server and minute, as a signal to pause maintenance."""
    monitor = monitors.lock_wait_monitor(MONITORING_SCOPE.database)
    return _run_monitor_stream(monitor, spark, data_dir, SESSION_SNAPSHOTS).drop(
        "minute"
    )


def waiting_locks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications blocked by maintenance by joining independent lock and session streams."""
    monitor = monitors.waiting_locks_monitor(MONITORING_SCOPE.relations)
    return _run_monitor_stream(
        monitor, spark, data_dir, LOCK_SNAPSHOTS, SESSION_SNAPSHOTS
    )


def health_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert while a server's replication lag exceeds 5 s or application latency exceeds 250 ms.

    Returns one row per sequence of consecutive breaches, with its peak and the time it cleared.
    """
    return _run_monitor_stream(
        monitors.health_monitor(), spark, data_dir, SERVER_METRICS
    )


def _run_merge_stream(
    dump: DataFrame, table: StoredTable, change: Change | None = None
) -> None:
    workspace = table.workspace
    schema = dump.withColumn("verdict", lit("")).schema
    quarantine = create_table(
        workspace, "rejected_lines", schema, KeyRanges.growing(LINE)
    )
    feed = Feed(workspace, "lines", dump)
    job = partial(
        tables.merge_arrivals_stream,
        feed.stream,
        table,
        quarantine,
        workspace.path(CHECKPOINT),
        version=LINE,
        required=ledger.REQUIRED,
        change=change,
    )
    replay([feed], job)


def _run_monitor_stream(
    monitor: monitors.Monitor, spark: SparkSession, data_dir: str, *sources: Source
) -> DataFrame:
    workspace = Workspace(spark)
    inputs = {s.name: s.read(spark, data_dir) for s in sources}
    report_table = monitor.create_tables(workspace, list(inputs.values()))
    feeds = [Feed(workspace, name, df) for name, df in inputs.items()]
    streams = [feed.stream for feed in feeds]
    replay(
        feeds, partial(monitor.follow, workspace, streams, workspace.path(CHECKPOINT))
    )
    return report_table.read()
