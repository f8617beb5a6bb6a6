"""Column names, dates, table layouts and query helpers specific to the ledger database."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.epochs import Pair
from tablewright.jobs.runs import RunOptions
from tablewright.operators.joins import union_by_name
from tablewright.operators.updates import Change, timestamp_backfill
from tablewright.reports.constraints import enforce_constraints
from tablewright.reports.monitor import MonitorTarget
from tablewright.reports.progress import progress_views
from tablewright.session import run_concurrently
from tablewright.sources.schemas import (
    AUDIT_RECORD,
    HELD_ROWS,
    TRANSACTION_EXPORT,
    TRANSACTION_LOG,
    UPDATE_QUEUE,
    Source,
)
from tablewright.storage.layouts import KeyRanges, Layout, Months
from tablewright.storage.statistics import refresh_statistics
from tablewright.storage.tables import StoredTable, WorkSet, load_table
from tablewright.storage.workspace import Workspace

KEY = "id"
LINE = "line_id"
REQUIRED = ("payload",)
PAIRS = (
    Pair("created", source="created_at", target="created_ts"),
    Pair("processed", source="processed_at", target="processed_ts"),
)
TARGETS = tuple(pair.target for pair in PAIRS)

AUDIT_KEY = "audit_record_id"
AUDIT_TIME = "created_at"
AUDIT_REQUIRED = (AUDIT_TIME, "payload")
AUDIT_LAYOUT = Months(AUDIT_KEY, AUDIT_TIME)

CUTOFF = datetime(2026, 4, 7, tzinfo=UTC)
JOB_CLOCK = datetime(2026, 7, 1, tzinfo=UTC)

BATCH_SIZE = 5000
PURGE_BATCH_SIZE = 3000
RESUMED_BATCH_SIZE = 2500

# Stored copies have no concurrent users, so batches do not need throttling.
NO_PAUSE_OPTIONS = RunOptions(batch_size=BATCH_SIZE, pause_seconds=0)

MONITORING_SCOPE = MonitorTarget(
    database="ledger",
    schema="app",
    relations=("app.transaction_log", "app.audit_record"),
)


def backfill() -> Change:
    """Return the ``Change`` that backfills missing transaction timestamps."""
    return timestamp_backfill(PAIRS)


def pending() -> Column:
    """Return a predicate matching the transactions that the backfill would update."""
    return backfill().predicate


def read_row_locks(spark: SparkSession, data_dir: str, table: Source) -> DataFrame:
    """Read the row locks that other sessions hold on a table."""
    return HELD_ROWS.read(spark, data_dir).filter(col("table_name") == table.name)


def read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction export, dropping rows with nulls in the key or required columns."""
    return TRANSACTION_EXPORT.read(spark, data_dir).dropna(subset=[KEY, *REQUIRED])


def create_transactions_table(
    spark: SparkSession, data_dir: str, **extra: Column
) -> StoredTable:
    """Load transactions and ``extra`` columns into a new workspace, partitioned by key range."""
    df = TRANSACTION_LOG.read(spark, data_dir).withColumns(extra)
    return load_table(
        Workspace(spark), TRANSACTION_LOG.name, df, KeyRanges.fit(df, KEY)
    )


def create_queue_table(spark: SparkSession, data_dir: str) -> StoredTable:
    """Load the work queue into a new workspace, partitioned by key range."""
    queue_df = UPDATE_QUEUE.read(spark, data_dir)
    return load_table(
        Workspace(spark), UPDATE_QUEUE.name, queue_df, KeyRanges.fit(queue_df, KEY)
    )


def create_audit_table(spark: SparkSession, data_dir: str) -> StoredTable:
    """Load the audit records into a new workspace, partitioned by month."""
    audit_df = AUDIT_RECORD.read(spark, data_dir)
    return load_table(Workspace(spark), AUDIT_RECORD.name, audit_df, AUDIT_LAYOUT)


def create_transactions_and_queue_tables(
    spark: SparkSession, data_dir: str
) -> list[StoredTable]:
    """Load the transaction and queue tables into a new workspace with the same partitioning."""
    key_layout = KeyRanges.fit(TRANSACTION_LOG.read(spark, data_dir), KEY)
    return create_tables(
        spark, data_dir, {TRANSACTION_LOG: key_layout, UPDATE_QUEUE: key_layout}
    )


def create_transactions_and_audit_tables(
    spark: SparkSession, data_dir: str
) -> list[StoredTable]:
    """Load the transaction and audit tables into a new workspace."""
    key_layout = KeyRanges.fit(TRANSACTION_LOG.read(spark, data_dir), KEY)
    return create_tables(
        spark, data_dir, {TRANSACTION_LOG: key_layout, AUDIT_RECORD: AUDIT_LAYOUT}
    )


def create_tables(
    spark: SparkSession, data_dir: str, layouts: Mapping[Source, Layout]
) -> list[StoredTable]:
    """Load the sources concurrently into a new workspace, each with its given layout."""
    workspace = Workspace(spark)
    load_tasks = [
        partial(
            load_table, workspace, source.name, source.read(spark, data_dir), layout
        )
        for source, layout in layouts.items()
    ]
    return run_concurrently(spark, *load_tasks)


def set_up(
    workspace: Workspace, txn_df: DataFrame, audit_df: DataFrame
) -> list[StoredTable]:
    """Reset a workspace and load transactions and audit records with progress views and statistics.

    Duplicate keys and missing required values fail validation before anything is dropped.
    """
    spark = workspace.spark
    key_layout, *_ = run_concurrently(
        spark,
        partial(KeyRanges.fit, txn_df, KEY),
        partial(enforce_constraints, txn_df, TRANSACTION_LOG.name, KEY, REQUIRED),
        partial(
            enforce_constraints, audit_df, AUDIT_RECORD.name, AUDIT_KEY, AUDIT_REQUIRED
        ),
    )
    workspace.reset()

    def load_and_analyze(source: Source, df: DataFrame, layout: Layout) -> StoredTable:
        table = load_table(workspace, source.name, df, layout)
        refresh_statistics(table)
        return table

    txn_table, audit_table = run_concurrently(
        spark,
        partial(load_and_analyze, TRANSACTION_LOG, txn_df, key_layout),
        partial(load_and_analyze, AUDIT_RECORD, audit_df, AUDIT_LAYOUT),
    )
    progress_views(txn_table, PAIRS, audit_table, AUDIT_TIME, CUTOFF)
    return [txn_table, audit_table]


def read_with_annotation(
    table: StoredTable, work_set: WorkSet, col_name: str, value: Column
) -> DataFrame:
    """Read a table and add ``col_name``: ``value`` for keys in ``work_set``, otherwise null."""
    annotations_df = work_set.rows.select(table.key, value.alias(col_name))
    full_work_set = WorkSet(annotations_df, table.partitions(), work_set.count)
    joined_df = table.joined_with(
        full_work_set, lambda df, other, on: df.join(other, on, "left")
    )
    return joined_df.select(*table.read().columns, col_name)


def union_run_reports(reports: Sequence[DataFrame]) -> DataFrame:
    """Union the reports of consecutive runs, prepending a 1-based ``run_no`` column."""
    run_dfs = (
        df.select(lit(n).alias("run_no"), "*") for n, df in enumerate(reports, start=1)
    )
    return union_by_name(run_dfs)
