"""Tests for recovering from storage alone after losing the catalog and in-memory run state."""

import pytest
from pyspark.sql.functions import col

from tablewright import open_table
from tablewright.errors import MaintenanceError
from tablewright.jobs.backfill import apply_update_manifest, save_update_manifest
from tablewright.jobs.batch_log import read_logs
from tablewright.jobs.confirmations import validate_update, validate_purge
from tablewright.jobs.purge import prepare_purge_from_manifest, save_delete_manifest
from tablewright.jobs.recovery import recover_purge, trim_update_plan
from tablewright.jobs.runs import Wave
from tablewright.queries.ledger import AUDIT_TIME, CUTOFF, backfill
from tests.support.tables import (
    FOUR_RANGES,
    create_daily_audit_table,
    simulate_catalog_loss,
    collect_rows,
    create_small_transactions_table,
    no_pause_options,
    collect_values,
)


def test_backfill_resumes_from_manifest_and_log(workspace):
    table = create_small_transactions_table(workspace)
    manifest_path = save_update_manifest(table, backfill(), 50)
    apply_update_manifest(
        table, manifest_path, backfill(), no_pause_options(50, max_batches=2)
    )

    table = open_table(simulate_catalog_loss(workspace), "transactions")
    run = apply_update_manifest(table, trim_update_plan(table), backfill())
    assert table.layout == FOUR_RANGES
    assert collect_values(run.log.read(), "batch_no") == [3, 4, 5]
    assert collect_values(read_logs(table.workspace), "batch_no") == [1, 2, 3, 4, 5]
    validate_update(table, backfill(), 250)


def test_purge_recovery_uses_table_state_when_log_is_stale(workspace):
    table = create_daily_audit_table(workspace)
    crashed_run = prepare_purge_from_manifest(
        table, save_delete_manifest(table, AUDIT_TIME, CUTOFF, 50), AUDIT_TIME
    )
    crashed_run.execute(up_to=1).delete(Wave(2, 2))

    table = open_table(simulate_catalog_loss(workspace), "records")
    assert collect_values(table.read(), "audit_record_id") == list(range(200))
    recovery = recover_purge(table, AUDIT_TIME)
    assert collect_rows(recovery.findings.filter("done")) == [
        (1, True, True),
        (2, True, False),
    ]
    log_rows = collect_rows(
        recovery.run.log.read(), "batch_no", "changed_rows", "resumes_run_id"
    )
    assert log_rows == [(3, 50, crashed_run.run_id), (4, 42, crashed_run.run_id)]
    validate_purge(table, AUDIT_TIME, CUTOFF, 108)


def test_crash_between_partition_swaps_commits_neither_partition(
    workspace, monkeypatch
):
    table = create_small_transactions_table(workspace)
    statements, original_sql = [], workspace.spark.sql

    def crash_after_first_swap(statement):
        if any("SET LOCATION" in executed for executed in statements):
            raise SystemExit
        statements.append(statement)
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(workspace.spark, "sql", crash_after_first_swap)
        table.replace([0, 1], table.read(col("id").isin(1, 70)))
    assert (
        open_table(simulate_catalog_loss(workspace), "transactions").read().count()
        == 250
    )


def test_table_is_not_recovered_after_workspace_reset(workspace):
    create_small_transactions_table(workspace)
    workspace.reset()
    with pytest.raises(MaintenanceError, match="no table"):
        open_table(simulate_catalog_loss(workspace), "transactions")
