"""Resume an interrupted run from its persisted state: table, plan and log."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from tablewright.functions.batches import is_committed
from tablewright.jobs.batch_log import read_logs
from tablewright.jobs.purge import Purge, read_expired_rows
from tablewright.jobs.runs import DEFAULT_OPTIONS, RunOptions
from tablewright.operators.numbering import POSITION, count_batches
from tablewright.plans.saved import read_delete_plan, read_update_plan
from tablewright.storage.folders import qualified_path, unique_name
from tablewright.storage.tables import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecoveryResult:
    """The run that completed a plan, and the saved batch statuses from earlier runs.

    ``findings`` shows whether each ``batch_no`` was ``done`` according to the table and whether
    it was ``logged`` as committed.
    """

    run: Purge
    findings: DataFrame


def recover_purge(
    table: StoredTable,
    time_col: str,
    path: str | None = None,
    options: RunOptions = DEFAULT_OPTIONS,
) -> RecoveryResult:
    """Resume the delete plan at ``path`` (default: the table's latest) with a new log.

    Batches are logged after they commit, so the log of a killed run may lag. Progress is therefore
    inferred from the table: the remaining expired rows are assigned to the plan's last batches.
    """
    path = path or table.workspace.latest_saved(f"{table.short_name}_delete_plan")
    plan, batch_size, cutoff = read_delete_plan(table.spark, path)
    completed_count = max(
        0,
        plan.count
        - count_batches(read_expired_rows(table, time_col, cutoff).count(), batch_size),
    )
    logged_batches = _get_committed_batches(table, path)
    batch_statuses = table.workspace.save(
        unique_name("recovery"),
        plan.batches.join(logged_batches, "batch_no", "left").select(
            "batch_no",
            (col(POSITION) <= completed_count).alias("done"),
            col("run_id").isNotNull().alias("logged"),
        ),
    )
    if unlogged_count := batch_statuses.filter("done AND NOT logged").count():
        logger.warning("%d finished batches of %s are in no log", unlogged_count, path)
    last_run_id = logged_batches.agg(max_by("run_id", "batch_no")).first()[0]
    options = replace(options, batch_size=batch_size, resumes_run_id=last_run_id)
    run = Purge(table, time_col, cutoff, options, plan=plan.after(completed_count))
    return RecoveryResult(run.execute(), batch_statuses)


def trim_update_plan(table: StoredTable, path: str | None = None) -> str:
    """Save an update plan that excludes batches logged as committed, and return its path.

    ``path`` defaults to the table's latest plan. A batch that was committed but never logged stays
    in the plan and is a no-op when rerun.
    """
    plan_name = f"{table.short_name}_update_plan"
    path = path or table.workspace.latest_saved(plan_name)
    plan, _ = read_update_plan(table.spark, path)
    remaining = plan.batches.join(
        _get_committed_batches(table, path), "batch_no", "left_anti"
    )
    return table.workspace.save_dated(plan_name, remaining.drop(POSITION))


def _get_committed_batches(table: StoredTable, path: str) -> DataFrame:
    """Return each ``batch_no`` logged as committed for a plan, with its latest ``run_id``."""
    is_plan_commit = (
        col("plan_path") == qualified_path(table.spark, path)
    ) & is_committed()
    batches = read_logs(table.workspace).filter(
        is_plan_commit & (col("table_name") == table.name)
    )
    return batches.groupBy("batch_no").agg(
        max_by("run_id", "finished_at").alias("run_id")
    )
