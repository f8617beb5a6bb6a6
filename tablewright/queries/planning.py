"""Job sizing, batch planning and dry runs. None of these queries modifies a source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.basics import LONG_MAX
from tablewright.jobs import dry_runs
from tablewright.plans import coverage, manifests
from tablewright.plans.scripts import export_statements, render_deletes, render_updates
from tablewright.queries import ledger
from tablewright.queries.ledger import AUDIT_KEY, AUDIT_TIME, BATCH_SIZE, CUTOFF, KEY
from tablewright.reports import progress
from tablewright.sources.schemas import AUDIT_RECORD, EDITED_MANIFEST, TRANSACTION_LOG
from tablewright.storage.folders import shared_folder
from tablewright.storage.workspace import Workspace

PARALLEL_RANGES = 32


def range_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of backfill id ranges with the expected update count for each."""
    txn_df = TRANSACTION_LOG.read(spark, data_dir)
    return manifests.build_range_manifest(txn_df, KEY, ledger.pending(), BATCH_SIZE)


def balanced_range_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan batches by pending row count rather than range width, which suits sparse ids."""
    txn_df = TRANSACTION_LOG.read(spark, data_dir)
    manifest = manifests.build_balanced_manifest(
        txn_df, KEY, ledger.pending(), BATCH_SIZE
    )
    return manifest.withColumnRenamed("expected_rows", "pending_rows")


def approx_range_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the backfill into approximately balanced ranges for 32 workers without sorting ids."""
    txn_df = TRANSACTION_LOG.read(spark, data_dir)
    manifest = manifests.build_approximate_manifest(
        txn_df, KEY, ledger.pending(), PARALLEL_RANGES
    )
    return manifest.withColumnsRenamed(
        {"batch_no": "range_no", "expected_rows": "pending_rows"}
    )


def delete_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of delete batches for expired audit records."""
    audit_df = AUDIT_RECORD.read(spark, data_dir)
    return manifests.build_delete_manifest(audit_df, AUDIT_TIME, CUTOFF, BATCH_SIZE)


def export_update_script(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the backfill as a SQL script for manual review, and return its statement blocks.

    Overwrites any script at ``path``, which defaults to ``backfill.sql`` in the shared folder.
    """
    table_name = f"{ledger.MONITORING_SCOPE.schema}.{TRANSACTION_LOG.name}"
    script_df = render_updates(
        range_manifest(spark, data_dir), table_name, KEY, ledger.PAIRS
    )
    export_statements(script_df, path or f"{shared_folder(spark)}/backfill.sql")
    return script_df


def export_delete_script(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the purge as a SQL script for manual review, and return its statement blocks.

    Overwrites any script at ``path``, which defaults to ``purge.sql`` in the shared folder.
    """
    table_name = f"{ledger.MONITORING_SCOPE.schema}.{AUDIT_RECORD.name}"
    script_df = render_deletes(
        delete_manifest(spark, data_dir), table_name, AUDIT_TIME, AUDIT_KEY
    )
    export_statements(script_df, path or f"{shared_folder(spark)}/purge.sql")
    return script_df


def review_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a manually edited manifest for invalid bounds, overlapping ranges and gaps."""
    manifest = EDITED_MANIFEST.read(spark, data_dir)
    txn_df = TRANSACTION_LOG.read(spark, data_dir)
    return coverage.validate_manifest(manifest, txn_df, KEY, ledger.pending())


def manifest_coverage_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of pending ids that the edited manifest does not cover."""
    manifest = EDITED_MANIFEST.read(spark, data_dir)
    txn_df = TRANSACTION_LOG.read(spark, data_dir)
    return coverage.find_coverage_gaps(manifest, txn_df, KEY, ledger.pending())


def key_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of total and pending ids to check equal-width batches for skew."""
    txn_df = TRANSACTION_LOG.read(spark, data_dir)
    return progress.key_distribution(txn_df, KEY, ledger.pending(), BATCH_SIZE)


def retention_cutoff_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows and bytes each candidate retention cutoff would delete.

    ``prefer_rebuild`` flags cutoffs deleting over half the rows, where copying the rest is cheaper.
    """
    return progress.cutoff_preview(
        AUDIT_RECORD.read(spark, data_dir), AUDIT_TIME, "payload"
    )


def dry_run_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill on the first id range and return row counts, discarding the updates.

    The elapsed time and Spark query plan are logged and saved with the counts.
    """
    txn_df = TRANSACTION_LOG.read(spark, data_dir)
    from_id = txn_df.agg(F.min(KEY)).first()[0]
    to_id = None if from_id is None else min(from_id + BATCH_SIZE - 1, LONG_MAX)
    return _save_dry_run_metrics(
        spark, dry_runs.dry_run_update(txn_df, KEY, from_id, to_id, ledger.backfill())
    )


def dry_run_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the selection of the first delete batch, and return its row count and time range."""
    audit_df = AUDIT_RECORD.read(spark, data_dir)
    dry_run = dry_runs.dry_run_delete(
        audit_df, AUDIT_TIME, AUDIT_KEY, CUTOFF, BATCH_SIZE
    )
    return _save_dry_run_metrics(spark, dry_run)


def _save_dry_run_metrics(spark: SparkSession, trial: dry_runs.DryRun) -> DataFrame:
    return Workspace(spark).save("dry_run", trial.as_row(spark)).select(*trial.figures)
