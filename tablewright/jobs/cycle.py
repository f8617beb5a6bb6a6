"""Entry point for the end-to-end maintenance cycle."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tablewright.errors import ValidationFailed
from tablewright.functions.epochs import Pair
from tablewright.jobs.backfill import apply_update_manifest, save_update_manifest
from tablewright.jobs.dry_runs import DryRun, dry_run_update
from tablewright.jobs.purge import apply_delete_manifest, save_delete_manifest
from tablewright.jobs.runs import DEFAULT_OPTIONS, RunOptions
from tablewright.operators.updates import timestamp_backfill
from tablewright.plans.key_grid import KeyGrid
from tablewright.reports.progress import progress_views
from tablewright.reports.runs import run_summary
from tablewright.storage.folders import unique_name
from tablewright.storage.scratch import literal_rows
from tablewright.storage.tables import StoredTable


@dataclass(frozen=True)
class CycleResult:
    """The dry-run result, before and after metrics, and the saved summary of both runs."""

    trial: DryRun
    metrics: DataFrame
    summary: DataFrame


def run_maintenance_cycle(
    backfill_table: StoredTable,
    column_pairs: Sequence[Pair],
    purge_table: StoredTable,
    time_col: str,
    cutoff: datetime,
    options: RunOptions = DEFAULT_OPTIONS,
) -> CycleResult:
    """Collect metrics, dry-run a batch, save both plans, backfill, purge, validate and summarize.

    Raises ``ValidationFailed`` if work remains or any metric changed unexpectedly.
    """
    workspace = backfill_table.workspace
    change = timestamp_backfill(column_pairs)
    views = progress_views(backfill_table, column_pairs, purge_table, time_col, cutoff)
    before = views.figures()

    grid = KeyGrid.over(
        backfill_table.read(change.predicate), backfill_table.key, options.batch_size
    )
    min_key, max_key = grid.keys_of(1, 1)
    first_batch = backfill_table.read(backfill_table.layout.near_keys(min_key, max_key))
    dry_run = dry_run_update(first_batch, backfill_table.key, min_key, max_key, change)

    update_path = save_update_manifest(backfill_table, change, options.batch_size)
    delete_path = save_delete_manifest(
        purge_table, time_col, cutoff, options.batch_size
    )
    backfill = apply_update_manifest(backfill_table, update_path, change, options)
    purge = apply_delete_manifest(purge_table, delete_path, time_col, options)

    after = views.figures()
    expected = before | {
        "backfillable_remaining": 0,
        "old_rows": 0,
        "retention_table_rows": before["retention_table_rows"] - before["old_rows"],
    }
    runs = run_summary(backfill.log.read().unionByName(purge.log.read()))
    audit_columns = {
        "pause_seconds": lit(options.pause_seconds),
        "trial_seconds": lit(dry_run.seconds),
        "plan": when(col("run_id") == backfill.run_id, update_path).otherwise(
            delete_path
        ),
        "validated": lit(after == expected),
    }
    summary = workspace.save(
        unique_name("execution_summary"), runs.withColumns(audit_columns)
    )
    if after != expected:
        raise ValidationFailed(
            f"expected {expected} after maintenance, but found {after}"
        )
    metrics = [
        {
            "metric": lit(name),
            "value_before": lit(before[name]).cast("long"),
            "value_after": lit(after[name]).cast("long"),
        }
        for name in before
    ]
    return CycleResult(dry_run, literal_rows(workspace.spark, metrics), summary)
