"""Queries that set up tables, merge exports into them and profile their storage."""

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length

from tablewright.functions.basics import sum_or_zero
from tablewright.functions.instants import utc_month
from tablewright.jobs.loading import insert_missing_lines, load_with_quarantine
from tablewright.jobs.writes import upsert_rows
from tablewright.operators.deletes import is_expired
from tablewright.operators.merges import KEPT, last_per_key, with_merge_action
from tablewright.queries import ledger
from tablewright.queries.ledger import (
    AUDIT_KEY,
    AUDIT_TIME,
    CUTOFF,
    KEY,
    LINE,
    REQUIRED,
)
from tablewright.sources.schemas import (
    AUDIT_RECORD,
    TRANSACTION_EXPORT,
    TRANSACTION_LOG,
)
from tablewright.sources.seeds import generate_audit, generate_transactions
from tablewright.storage import upkeep
from tablewright.storage.layouts import KeyRanges
from tablewright.storage.statistics import analyze_table
from tablewright.storage.tables import StoredTable, load_table
from tablewright.storage.workspace import Workspace


def reset_and_load_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Reload the transaction and audit tables, and report their sizes and counts of rows to change.

    Overwrites the contents of ``namespace``. By default, each data directory has its own namespace.
    """
    namespace = namespace or f"ledger_{zlib.crc32(data_dir.encode()):08x}"
    txn_df = TRANSACTION_LOG.read(spark, data_dir)
    audit_df = AUDIT_RECORD.read(spark, data_dir)
    txn_table, audit_table = ledger.set_up(
        Workspace(spark, namespace), txn_df, audit_df
    )
    return _summarize_table(txn_table, ledger.pending()).unionByName(
        _summarize_table(audit_table, is_expired(AUDIT_TIME, CUTOFF))
    )


def seed_transaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with one synthetic transaction per source row, for testing a backfill."""
    count = TRANSACTION_LOG.read(spark, data_dir).count()
    df = generate_transactions(spark, count)
    layout = KeyRanges.sized(spark, KEY, count, span=count)
    return load_table(Workspace(spark), TRANSACTION_LOG.name, df, layout).read()


def seed_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with one synthetic audit record per source row, 40% of them expired."""
    count = AUDIT_RECORD.read(spark, data_dir).count()
    audit_df = generate_audit(spark, count, old_rows=count * 2 // 5)
    workspace = Workspace(spark)
    layout = ledger.AUDIT_LAYOUT
    return load_table(
        workspace, AUDIT_RECORD.name, audit_df, layout, arranged=True
    ).read()


def load_export_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows from a raw export and quarantine rejected rows for inspection.

    Returns each line's ``verdict``: ``loaded``, ``null_id``, ``null_payload`` or ``repeated_id``.
    """
    raw_df = TRANSACTION_EXPORT.read(spark, data_dir)
    workspace = Workspace(spark)
    layout = KeyRanges.fit(raw_df, KEY)
    result = load_with_quarantine(
        workspace, TRANSACTION_LOG.name, raw_df, layout, REQUIRED, LINE
    )
    return result.verdicts


def insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert export rows whose ids are not in the table, leaving existing rows unchanged.

    Uses the first valid line for each new id. Returns the table with new rows flagged ``inserted``.
    """
    table = ledger.create_transactions_table(spark, data_dir)
    inserted = insert_missing_lines(
        table, ledger.read_valid_lines(spark, data_dir), LINE
    )
    return ledger.read_with_annotation(table, inserted, "inserted", lit(True)).fillna(
        {"inserted": False}
    )


def restore_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last valid export line per id, and return the table with each row's ``action``."""
    table = ledger.create_transactions_table(spark, data_dir)
    latest_df = last_per_key(
        ledger.read_valid_lines(spark, data_dir), [KEY], [LINE]
    ).drop(LINE)
    changes_df = with_merge_action(table.read(), latest_df, [KEY]).filter(
        col("action") != KEPT
    )
    upserted = upsert_rows(table, changes_df)
    return ledger.read_with_annotation(table, upserted, "action", col("action")).fillna(
        {"action": KEPT}
    )


def cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit records clustered by time and key, and return each with its file name."""
    audit_df = AUDIT_RECORD.read(spark, data_dir)
    sort_cols = [AUDIT_TIME, AUDIT_KEY]
    clustered_df = upkeep.cluster_table(
        audit_df, sort_cols, Workspace(spark), AUDIT_RECORD.name
    )
    return clustered_df.select(*audit_df.columns, "_metadata.file_name")


def table_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, file and byte counts per monthly partition of the audit table, for job sizing."""
    table = ledger.create_audit_table(spark, data_dir)
    profile_df = upkeep.table_size_profile(table, "payload", by=utc_month(AUDIT_TIME))
    return profile_df.withColumnRenamed("partition", "month_start")


def analyze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction and audit tables, then compute and return their column statistics."""
    txn_table, audit_table = ledger.create_transactions_and_audit_tables(
        spark, data_dir
    )
    return analyze_table(txn_table).unionByName(analyze_table(audit_table))


def _summarize_table(table: StoredTable, change_predicate: Column) -> DataFrame:
    return table.read().agg(
        lit(table.short_name).alias("table_name"),
        F.count("*").alias("total_rows"),
        F.min(table.key).alias("min_key"),
        F.max(table.key).alias("max_key"),
        sum_or_zero(octet_length("payload")).alias("payload_bytes"),
        count_if(change_predicate).alias("rows_to_change"),
    )
