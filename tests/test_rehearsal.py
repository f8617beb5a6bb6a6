"""End-to-end workflow tests on synthetic tables with analytically derived row counts."""

import pytest

from tablewright import KeyRanges, load_table
from tablewright.jobs.backfill import (
    apply_update_manifest,
    backfill_by_range,
    save_update_manifest,
)
from tablewright.jobs.backups import snapshot_keys
from tablewright.jobs.confirmations import validate_table_equals
from tablewright.jobs.dry_runs import dry_run_update
from tablewright.jobs.purge import (
    apply_delete_manifest,
    purge_expired,
    save_delete_manifest,
)
from tablewright.jobs.queues import create_queue, drain_queue
from tablewright.operators.updates import backfill_timestamps
from tablewright.queries.ledger import (
    AUDIT_LAYOUT,
    AUDIT_TIME,
    CUTOFF,
    PAIRS,
    backfill,
    pending,
)
from tablewright.reports.progress import backfill_stats, queue_stats, retention_stats
from tablewright.sources.seeds import generate_audit, generate_transactions
from tests.support.tables import collect_rows, no_pause_options, collect_values


@pytest.fixture
def transactions(spark, workspace):
    df = generate_transactions(spark)
    return load_table(workspace, "transactions", df, KeyRanges.fit(df, "id"))


@pytest.fixture
def records(spark, workspace):
    return load_table(workspace, "records", generate_audit(spark), AUDIT_LAYOUT)


def assert_backfilled(table) -> None:
    assert collect_rows(backfill_stats(table.read(), PAIRS)) == [
        (50_000, 0, 2941, 2631)
    ]
    validate_table_equals(
        table, backfill_timestamps(generate_transactions(table.spark), PAIRS)
    )


def assert_purged(table) -> None:
    assert collect_rows(retention_stats(table.read(), AUDIT_TIME, CUTOFF)) == [
        (18_000, 0)
    ]


def test_generators_support_custom_row_counts(spark):
    transactions_df = generate_transactions(spark, 12_345, 10)
    audit_df = generate_audit(spark, 6789, 2345, 10)
    assert collect_rows(backfill_stats(transactions_df, PAIRS)) == [
        (12_345, 7874, 726, 649)
    ]
    assert collect_rows(retention_stats(audit_df, AUDIT_TIME, CUTOFF)) == [(6789, 2345)]
    with pytest.raises(ValueError, match="old_rows"):
        generate_audit(spark, old_rows=-1)


def test_dry_run_reports_batch_metrics_without_modifying_table(transactions):
    dry_run = dry_run_update(transactions.read(), "id", 1, 5000, backfill())
    assert (dry_run.figures["rows_matched"], dry_run.figures["rows_filtered"]) == (
        3189,
        1811,
    )
    assert dry_run.seconds > 0
    assert "LessThanOrEqual(id,5000)" in dry_run.plan
    assert transactions.read(pending()).count() == 31_889


def test_backfill_from_manifest(transactions):
    manifest_path = save_update_manifest(transactions, backfill(), 4000)
    batches = collect_rows(
        apply_update_manifest(transactions, manifest_path, backfill()).report()
    )
    assert batches[0] == (1, 2, 4001, 2552, 2552)
    assert batches[-1] == (13, 48_002, 50_000, 1275, 31_889)
    assert_backfilled(transactions)


def test_backfill_by_range_completes_and_preserves_key_snapshot(transactions):
    snapshot_df = snapshot_keys(transactions, pending(), limit=10)
    batches = collect_rows(
        backfill_by_range(transactions, backfill(), no_pause_options(3500)).report()
    )
    assert batches[0] == (1, 2, 3501, 2234, 2234)
    assert batches[-1] == (15, 49_002, 50_000, 638, 31_889)
    assert_backfilled(transactions)
    assert collect_values(snapshot_df, "id") == [2, 3, 4, 6, 8, 9, 10, 12, 14, 15]


def test_backfill_from_queue(transactions):
    queue = create_queue(transactions, "queue", backfill())
    run = drain_queue(transactions, queue, backfill(), no_pause_options(2500))
    assert collect_values(run.report(), "updated") == [1889] + [2500] * 12
    assert collect_rows(queue_stats(queue.read())) == [(31_889, 0, 31_889)]
    assert_backfilled(transactions)


def test_purge_in_one_call(records):
    run = purge_expired(records, AUDIT_TIME, CUTOFF, no_pause_options(2500))
    assert collect_values(run.report(), "total_deleted") == [
        2500,
        5000,
        7500,
        10_000,
        12_000,
    ]
    assert_purged(records)


def test_purge_from_manifest(records):
    manifest_path = save_delete_manifest(records, AUDIT_TIME, CUTOFF, 4000)
    run = apply_delete_manifest(records, manifest_path, AUDIT_TIME)
    assert collect_values(run.report(), "deleted") == [4000] * 3
    assert_purged(records)
