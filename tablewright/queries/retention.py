"""Queries for audit table purges, deletes by key and cascading deletes."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from tablewright.functions.basics import sum_or_zero
from tablewright.functions.instants import utc_day, utc_month
from tablewright.jobs import bulk_retention, purge
from tablewright.jobs.backups import backup_rows, read_backup, restore_deleted_rows
from tablewright.jobs.confirmations import validate_purge
from tablewright.jobs.paced import purge_while_healthy
from tablewright.jobs.recovery import recover_purge
from tablewright.jobs.runs import RunOptions, Wave
from tablewright.jobs.writes import delete_cascading, delete_listed
from tablewright.operators import deletes
from tablewright.operators.joins import union_by_name
from tablewright.operators.numbering import POSITION
from tablewright.queries import ledger
from tablewright.queries.ledger import AUDIT_KEY, AUDIT_TIME, CUTOFF, NO_PAUSE_OPTIONS
from tablewright.reports.health import DEFAULT_LIMITS, HealthLimits
from tablewright.reports.progress import retention_stats
from tablewright.sources.schemas import (
    AUDIT_RECORD,
    LINEITEM,
    ORDERS,
    QUEUE_REQUESTS,
    SERVER_METRICS,
)
from tablewright.storage.layouts import KeyRanges
from tablewright.storage.scratch import materialize
from tablewright.storage.statistics import refresh_statistics
from tablewright.storage.tables import StoredTable, open_table
from tablewright.storage.upkeep import clean_up, read_all_data_files, storage_report
from tablewright.storage.workspace import Workspace

PURGE_OPTIONS = replace(NO_PAUSE_OPTIONS, batch_size=ledger.PURGE_BATCH_SIZE)
CORRECTED_CUTOFF = datetime(2026, 4, 1, tzinfo=UTC)
REBUILD_CUTOFF = datetime(2026, 6, 1, tzinfo=UTC)
ORDER_CUTOFF = "1997-08-15 00:00:00"


def generated_purge_run(
    spark: SparkSession, data_dir: str, options: RunOptions = NO_PAUSE_OPTIONS
) -> DataFrame:
    """Purge expired records using a saved delete manifest, which can be approved in advance.

    Fails unless exactly the expired records were deleted. Returns all records: deleted ones with
    their ``batch_no`` and retained ones with their payload.
    """
    table = ledger.create_audit_table(spark, data_dir)
    unexpired_count = _count_unexpired(table)
    manifest = purge.save_delete_manifest(table, AUDIT_TIME, CUTOFF, options.batch_size)
    run = purge.apply_delete_manifest(table, manifest, AUDIT_TIME, options)
    validate_purge(table, AUDIT_TIME, CUTOFF, unexpired_count)
    records = union_by_name([run.deleted_rows(), table.read()])
    return records.select(AUDIT_KEY, AUDIT_TIME, "batch_no", "payload")


def purge_expired(
    spark: SparkSession, data_dir: str, options: RunOptions = PURGE_OPTIONS
) -> DataFrame:
    """Purge expired records, oldest first, without a delete manifest.

    Returns each batch's deleted count, the running total, and its last record's timestamp and id.
    """
    table = ledger.create_audit_table(spark, data_dir)
    return _build_purge_report(purge.purge_expired(table, AUDIT_TIME, CUTOFF, options))


def resume_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a purge halfway, then replan from the remaining rows and resume in smaller batches."""
    table = ledger.create_audit_table(spark, data_dir)
    unexpired_count = _count_unexpired(table)
    manifest = purge.save_delete_manifest(table, AUDIT_TIME, CUTOFF, ledger.BATCH_SIZE)
    first_run = purge.prepare_purge_from_manifest(
        table, manifest, AUDIT_TIME, NO_PAUSE_OPTIONS
    )
    first_run.execute(up_to=first_run.plan.count // 2)
    manifest = purge.save_delete_manifest(
        table, AUDIT_TIME, CUTOFF, ledger.RESUMED_BATCH_SIZE
    )
    resumed_run = purge.apply_delete_manifest(
        table, manifest, AUDIT_TIME, NO_PAUSE_OPTIONS.resuming(first_run.run_id)
    )
    validate_purge(table, AUDIT_TIME, CUTOFF, unexpired_count)
    return ledger.union_run_reports(
        [_build_purge_report(first_run), _build_purge_report(resumed_run)]
    ).drop("total_deleted")


def recover_killed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a purge crash that loses the catalog, then recover from storage alone.

    Returns daily row counts for the input, the reopened table and the final table.
    """
    workspace_dir = _simulate_killed_purge(ledger.create_audit_table(spark, data_dir))
    table = open_table(Workspace.at(spark, workspace_dir), AUDIT_RECORD.name)
    unexpired_count = _count_unexpired(table)
    reopened_df = materialize(_sum_by_day(table.read(), rows_reopened=lit(1)))
    recover_purge(table, AUDIT_TIME, options=NO_PAUSE_OPTIONS)
    validate_purge(table, AUDIT_TIME, CUTOFF, unexpired_count)
    before_df = _sum_by_day(AUDIT_RECORD.read(spark, data_dir), rows_before=lit(1))
    payload_bytes = octet_length("payload")
    after_df = _sum_by_day(
        table.read(), rows_after=lit(1), payload_bytes_after=payload_bytes
    )
    daily_df = union_by_name([before_df, reopened_df, after_df])
    return daily_df.groupBy("record_day").agg(
        *(sum_or_zero(c).alias(c) for c in daily_df.columns[1:])
    )


def purge_paused_by_health(
    spark: SparkSession, data_dir: str, limits: HealthLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Purge one batch per healthy metrics reading of the first server, pausing otherwise.

    Returns every planned batch, including those that never ran, with its start time, the number
    of readings it was paused for and its remaining row count.
    """
    table = ledger.create_audit_table(spark, data_dir)
    metrics_df = SERVER_METRICS.read(spark, data_dir)
    first_server_df = metrics_df.filter(
        col("server_id") == metrics_df.agg(F.min("server_id")).first()[0]
    )
    run = purge_while_healthy(
        table, AUDIT_TIME, CUTOFF, first_server_df, limits, PURGE_OPTIONS
    )
    return run.report().select(
        "batch_no",
        col("last_key").alias("last_record_id"),
        "started_at",
        "paused_readings",
        col("changed_rows").alias("deleted"),
        "still_stored",
    )


def purge_skipping_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge while skipping locked rows, and report each expired record as deleted or skipped."""
    table = ledger.create_audit_table(spark, data_dir)
    row_locks = ledger.read_row_locks(spark, data_dir, AUDIT_RECORD)
    run = purge.purge_expired(table, AUDIT_TIME, CUTOFF, PURGE_OPTIONS, row_locks)
    records = union_by_name([run.deleted_rows(), _save_locked_expired_rows(table)])
    return records.select(
        AUDIT_KEY, col("batch_no").isNull().alias("skipped"), "batch_no"
    )


def purge_until_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the purge every minute as locks are released, and report the passes that deleted rows.

    Lock release times come from the input, so there is no actual wait between passes.
    """
    table = ledger.create_audit_table(spark, data_dir)
    row_locks = ledger.read_row_locks(spark, data_dir, AUDIT_RECORD)
    run = purge.RepeatedPurge(
        table, AUDIT_TIME, CUTOFF, row_locks, ledger.JOB_CLOCK, NO_PAUSE_OPTIONS
    )
    run.execute()
    _save_locked_expired_rows(table)
    return run.report()


def oldest_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a purge's first batch: the 5000 oldest expired records, ranked in ``place``."""
    records = AUDIT_RECORD.read(spark, data_dir)
    batch = deletes.get_oldest_expired_rows(
        records, AUDIT_TIME, AUDIT_KEY, CUTOFF, ledger.BATCH_SIZE
    )
    return batch.withColumnRenamed(POSITION, "place")


def drop_expired_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge by dropping monthly partitions, so only the cutoff month needs to be rewritten.

    Returns each month as ``dropped``, ``rewritten`` or ``kept``, with row counts before and after.
    """
    return bulk_retention.drop_expired_partitions(
        ledger.create_audit_table(spark, data_dir), CUTOFF
    )


def rebuild_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table with only the records from June 2026 onward, then point the view at it."""
    table = ledger.create_audit_table(spark, data_dir)
    view_name = "current_audit_record"
    view = bulk_retention.publish_as_view(table, view_name)
    retain_condition = deletes.is_retained(AUDIT_TIME, REBUILD_CUTOFF)
    bulk_retention.rebuild_and_swap(table, view_name, retain_condition)
    return spark.table(view)


def clean_up_after_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge, delete unreferenced data files, and count the rows and payload bytes left on disk."""
    table = ledger.create_audit_table(spark, data_dir)
    bulk_retention.expire_months(table, CUTOFF)
    clean_up(table)
    refresh_statistics(table)
    on_disk_df = read_all_data_files(table)
    return _sum_by_day(
        on_disk_df, stored_rows=lit(1), payload_bytes=octet_length("payload")
    )


def leftover_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per month, how much data purged by another run remains in superseded files."""
    workspace_dir = ledger.create_audit_table(spark, data_dir).workspace.home
    bulk_retention.expire_months(
        open_table(Workspace.at(spark, workspace_dir), AUDIT_RECORD.name), CUTOFF
    )
    table = open_table(Workspace.at(spark, workspace_dir), AUDIT_RECORD.name)
    report, _ = storage_report(table, "payload", by=utc_month(AUDIT_TIME))
    return report.withColumnRenamed("period", "month_start")


def purge_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge with a backup, restore April's records, and return daily row counts for each stage."""
    table = ledger.create_audit_table(spark, data_dir)
    stage_counts = {}

    def capture_daily_counts(stage: str, df: DataFrame) -> None:
        stage_counts[stage] = materialize(_sum_by_day(df, **{stage: lit(1)}))

    capture_daily_counts("rows_before", table.read())
    backup = backup_rows(table, deletes.is_expired(AUDIT_TIME, CUTOFF))
    capture_daily_counts("backup_rows", read_backup(table, backup))
    bulk_retention.expire_months(table, CUTOFF)
    capture_daily_counts("rows_after_purge", table.read())
    restore_deleted_rows(
        table, backup, deletes.is_retained(AUDIT_TIME, CORRECTED_CUTOFF)
    )
    capture_daily_counts("rows_after_restore", table.read())
    by_day = union_by_name(stage_counts.values()).groupBy("record_day")
    return by_day.agg(*(sum_or_zero(stage).alias(stage) for stage in stage_counts))


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested transactions and return the remaining rows."""
    table = ledger.create_transactions_table(spark, data_dir)
    delete_listed(table, QUEUE_REQUESTS.read(spark, data_dir))
    return table.read()


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete transactions created before the cutoff and their queue entries; return the queue."""
    table, queue = ledger.create_transactions_and_queue_tables(spark, data_dir)
    delete_cascading(
        table, deletes.is_expired("created_ts", CUTOFF), {queue: ledger.KEY}
    )
    return queue.read()


def purge_orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired orders and their line items, and summarize remaining rows per order key."""
    layouts = {
        ORDERS: KeyRanges.fit(ORDERS.read(spark, data_dir), "o_orderkey"),
        LINEITEM: KeyRanges.fit(
            LINEITEM.read(spark, data_dir), "l_orderkey", unique=False
        ),
    }
    orders, line_items = ledger.create_tables(spark, data_dir, layouts)
    is_expired = col("o_orderdate") < lit(ORDER_CUTOFF).cast("timestamp_ntz")
    delete_cascading(orders, is_expired, {line_items: line_items.key})
    remaining_df = union_by_name(
        [orders.read().select(orders.key), line_items.read().select(line_items.key)]
    )
    return remaining_df.groupBy(
        coalesce(orders.key, line_items.key).alias("order_key")
    ).agg(
        (count(orders.key) > 0).alias("has_order"),
        count(line_items.key).alias("line_rows"),
    )


def _simulate_killed_purge(table: StoredTable) -> str:
    """Simulate a crash between deleting and logging the middle batch; return the workspace path."""
    manifest = purge.save_delete_manifest(table, AUDIT_TIME, CUTOFF, ledger.BATCH_SIZE)
    run = purge.prepare_purge_from_manifest(
        table, manifest, AUDIT_TIME, NO_PAUSE_OPTIONS
    )
    middle_batch = (run.plan.count + 1) // 2
    run.execute(up_to=middle_batch - 1).delete(Wave(middle_batch, middle_batch))
    table.spark.sql(f"DROP DATABASE {table.workspace.namespace} CASCADE")
    return table.workspace.home


def _sum_by_day(df: DataFrame, **metrics: Column) -> DataFrame:
    by_day = df.groupBy(utc_day(AUDIT_TIME).alias("record_day"))
    return by_day.agg(*(F.sum(value).alias(name) for name, value in metrics.items()))


def _count_unexpired(table: StoredTable) -> int:
    total, expired = retention_stats(table.read(), AUDIT_TIME, CUTOFF).first()
    return total - expired


def _build_purge_report(run: purge.Purge) -> DataFrame:
    column_renames = {"last_time": "last_created_at", "last_key": "last_record_id"}
    return run.report().withColumnsRenamed(column_renames)


def _save_locked_expired_rows(table: StoredTable) -> DataFrame:
    locked_df = purge.read_expired_rows(table, AUDIT_TIME, CUTOFF).select(
        AUDIT_TIME, AUDIT_KEY
    )
    return table.workspace.save("expired_but_held", locked_df)
