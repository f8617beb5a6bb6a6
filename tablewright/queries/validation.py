"""Progress metrics, data quality checks and the end-to-end maintenance cycle."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.cycle import run_maintenance_cycle
from tablewright.jobs.purge import purge_expired
from tablewright.jobs.runs import DEFAULT_OPTIONS, RunOptions
from tablewright.operators.deletes import is_expired
from tablewright.operators.joins import union_by_name
from tablewright.operators.merges import last_per_key
from tablewright.operators.queues import has_known_status
from tablewright.queries import ledger
from tablewright.queries.ledger import AUDIT_TIME, CUTOFF, KEY, LINE, PAIRS
from tablewright.reports import constraints, progress, validation
from tablewright.sources.schemas import (
    AUDIT_RECORD,
    QUEUE_REQUESTS,
    TRANSACTION_EXPORT,
    TRANSACTION_LOG,
    UPDATE_QUEUE,
)
from tablewright.storage.workspace import Workspace

logger = logging.getLogger(__name__)

_TABLE_METRICS = {
    "backfill_table_rows": "transaction_rows",
    "retention_table_rows": "audit_rows",
}


def maintenance_cycle(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = ledger.BATCH_SIZE,
    pause_seconds: float = DEFAULT_OPTIONS.pause_seconds,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Run the backfill and purge with all safeguards; return progress metrics before and after."""
    options = RunOptions(batch_size, pause_seconds)
    transactions, audit = ledger.create_transactions_and_audit_tables(spark, data_dir)
    cycle = run_maintenance_cycle(
        transactions, PAIRS, audit, AUDIT_TIME, cutoff, options
    )
    return cycle.metrics.replace(_TABLE_METRICS, subset=["metric"])


def progress_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register progress views over the transaction and audit tables, and return their metrics."""
    transactions, audit = ledger.create_transactions_and_audit_tables(spark, data_dir)
    views = progress.progress_views(transactions, PAIRS, audit, AUDIT_TIME, CUTOFF)
    return views.metrics().replace(_TABLE_METRICS, subset=["metric"])


def backfill_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all transactions, those pending backfill, and those with no source to backfill from."""
    return progress.backfill_stats(TRANSACTION_LOG.read(spark, data_dir), PAIRS)


def retention_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and expired audit records to track purge progress."""
    return progress.retention_stats(
        AUDIT_RECORD.read(spark, data_dir), AUDIT_TIME, CUTOFF
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in the export, requests and queue.

    Covers unique, not-null, status and foreign key constraints.
    """
    export_df = TRANSACTION_EXPORT.read(spark, data_dir)
    export_violations = constraints.check_constraints(
        export_df,
        unique={"export_repeated_key": KEY},
        not_null={"export_null_key": KEY, "export_null_payload": "payload"},
    )
    request_violations = constraints.check_constraints(
        QUEUE_REQUESTS.read(spark, data_dir),
        not_null={"request_null_key": KEY},
        checks={"request_bad_status": has_known_status()},
        parents={"request_orphan": (KEY, TRANSACTION_LOG.read(spark, data_dir))},
    )
    queue_violations = constraints.check_constraints(
        UPDATE_QUEUE.read(spark, data_dir),
        parents={"queue_orphan_in_export": (KEY, export_df)},
    )
    return union_by_name([export_violations, request_violations, queue_violations])


def check_idempotence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the backfill leaves no matched row pending and overwrites no existing value."""
    return validation.check_change(
        TRANSACTION_LOG.read(spark, data_dir), ledger.backfill()
    )


def check_epoch_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source values and mismatched target timestamps by inferred epoch unit."""
    return validation.check_epoch_units(TRANSACTION_LOG.read(spark, data_dir), PAIRS)


def check_zone_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect target timestamps offset from their source by a multiple of 15 minutes.

    Such offsets indicate a backfill that ran in the wrong time zone.
    """
    return validation.check_zone_offsets(
        TRANSACTION_LOG.read(spark, data_dir), KEY, PAIRS
    )


def audit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit an external backfill row by row, using the export as its result.

    Returns each id's ``verdict``. Row counts per verdict are logged and saved.
    """
    before_df = TRANSACTION_LOG.read(spark, data_dir)
    workspace = Workspace(spark)
    after_df = last_per_key(
        TRANSACTION_EXPORT.read(spark, data_dir).dropna(subset=KEY), [KEY], [LINE]
    )
    audited_df = validation.audit_change(before_df, after_df, KEY, ledger.backfill())
    verdicts = workspace.save("verdicts", audited_df)
    counts = workspace.save("verdict_counts", validation.verdict_counts(verdicts))
    logger.info("rows per verdict: %s", dict(counts.collect()))
    return verdicts


def audit_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge while skipping locked rows, audit the result against the input, and count verdicts."""
    table = ledger.create_audit_table(spark, data_dir)
    row_locks = ledger.read_row_locks(spark, data_dir, AUDIT_RECORD)
    purge_expired(table, AUDIT_TIME, CUTOFF, ledger.NO_PAUSE_OPTIONS, row_locks)
    before_df = AUDIT_RECORD.read(spark, data_dir)
    delete_condition = is_expired(AUDIT_TIME, CUTOFF)
    verdicts = validation.audit_delete(
        before_df, table.read(), table.key, delete_condition
    )
    return validation.verdict_counts(verdicts)


def sample_backfilled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten backfilled rows per batch for manual review."""
    df = TRANSACTION_LOG.read(spark, data_dir)
    sample = validation.sample_changed_rows(
        df, KEY, ledger.backfill(), ledger.BATCH_SIZE
    )
    return sample.select(
        KEY, "batch_no", *(pair.source for pair in PAIRS), *ledger.TARGETS
    )
