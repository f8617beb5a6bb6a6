"""Tests for purging, dropping partitions, rebuilding and restoring stored tables."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import assert_true, col

from tablewright import KeyRanges, Workspace, load_table
from tablewright.errors import PlanError, ValidationFailed
from tablewright.jobs.backups import backup_rows, restore_deleted_rows
from tablewright.jobs.bulk_retention import (
    expire_months,
    publish_as_view,
    rebuild_and_swap,
)
from tablewright.jobs.confirmations import validate_purge
from tablewright.jobs.purge import (
    Purge,
    RepeatedPurge,
    apply_delete_manifest,
    purge_expired,
    purge_until_complete,
    save_delete_manifest,
)
from tablewright.jobs.writes import delete_rows
from tablewright.operators.deletes import is_expired
from tablewright.settings import WAVE_ROWS_PER_CORE
from tablewright.sources.schemas import AUDIT_RECORD
from tests.support.tables import (
    NEW_YEAR,
    NOW,
    create_daily_audit_table,
    files_by_partition,
    make_df,
    collect_rows,
    new_session,
    no_pause_options,
    collect_values,
)

KEY, TIME = "audit_record_id", "created_at"
CUTOFF = datetime(2026, 4, 7, tzinfo=UTC)
EXPIRED, KEPT = 192, 108
HOLDS_SCHEMA = "audit_record_id bigint, released_at timestamp_ltz"


@pytest.fixture
def table(workspace):
    return create_daily_audit_table(workspace)


def test_partial_purge_deletes_oldest_rows_and_breaks_ties_by_key(table):
    files_before = files_by_partition(table)
    run = purge_expired(
        table, TIME, CUTOFF, no_pause_options(25, max_batches=3, batches_per_wave=2)
    )
    assert collect_rows(run.report(), "total_deleted", "last_key") == [
        (25, 274),
        (50, 251),
        (75, 224),
    ]
    assert collect_values(table.read(), KEY) == [*range(224), 225]
    files_after = files_by_partition(table)
    assert [
        month
        for month in sorted(files_before)
        if files_after.get(month) != files_before[month]
    ] == [
        202601,
        202602,
    ]
    with pytest.raises(ValidationFailed, match="expired"):
        validate_purge(table, TIME, CUTOFF, KEPT)

    purge_expired(table, TIME, CUTOFF)
    validate_purge(table, TIME, CUTOFF, KEPT)
    assert purge_expired(table, TIME, CUTOFF).report().count() == 0


def test_default_waves_end_at_month_boundaries(spark):
    session = new_session(spark, {WAVE_ROWS_PER_CORE.name: "0"})
    table = create_daily_audit_table(Workspace(session))
    run = purge_expired(table, TIME, CUTOFF, no_pause_options(20))
    assert collect_values(run.log.read(), "wave_no") == [1, 1, 1, 2, 2, 3, 3, 3, 3, 4]
    validate_purge(table, TIME, CUTOFF, KEPT)


def test_purge_supports_key_partitioned_table_and_keeps_null_timestamps(
    spark, workspace
):
    rows = [(1, None, ""), (2, CUTOFF, ""), (3, NEW_YEAR, ""), (4, NEW_YEAR, "")]
    layout = KeyRanges(KEY, shift=1, ranges=3)
    table = load_table(
        workspace, "by_key", make_df(spark, AUDIT_RECORD.schema, rows), layout
    )
    purge_expired(table, TIME, CUTOFF)
    assert (collect_values(table.read(), KEY), table.partitions()) == ([1, 2], [0, 1])
    with pytest.raises(ValueError, match="not stored by month"):
        expire_months(table, CUTOFF)


def test_purge_runs_only_batches_in_manifest(spark, workspace, table):
    manifest_df = spark.read.parquet(save_delete_manifest(table, TIME, CUTOFF, 50))
    workspace.save("trimmed", manifest_df.filter("batch_no IN (1, 4)"))
    run = apply_delete_manifest(table, workspace.path("trimmed"), TIME)
    assert collect_values(run.deleted_rows(), "batch_no") == [1] * 50 + [4] * 50
    assert collect_values(table.read(), KEY) == list(range(200))

    workspace.save("uneven", manifest_df.withColumn("batch_size", col("batch_no")))
    for invalid_manifest in ("uneven", "missing"):
        with pytest.raises(PlanError):
            apply_delete_manifest(table, workspace.path(invalid_manifest), TIME)


def test_purge_aborts_on_row_count_mismatch(spark, table):
    run = Purge(table, TIME, CUTOFF)
    table.append(
        [202601], make_df(spark, AUDIT_RECORD.schema, [(999, NEW_YEAR, "late")])
    )
    with pytest.raises(ValidationFailed, match="193 rows, not 192"):
        run.execute()
    assert table.read().count() == 301
    apply_delete_manifest(table, run.save_remaining_plan(), TIME)
    validate_purge(table, TIME, CUTOFF, KEPT)


def test_row_count_mismatch_still_commits_earlier_batches_in_wave(spark, table):
    run = Purge(table, TIME, CUTOFF, no_pause_options(50))
    late_df = make_df(
        spark, AUDIT_RECORD.schema, [(999, NEW_YEAR + timedelta(days=60), "late")]
    )
    table.append([202603], late_df)
    with pytest.raises(ValidationFailed, match="51 rows, not 50"):
        run.execute()
    assert collect_values(run.outcomes(), "outcome") == [
        "committed",
        "committed",
        "failed",
        "not_run",
    ]
    assert table.read().count() == 201


def test_passes_committed_together_log_separate_row_counts(spark, table):
    holds_df = make_df(
        spark, HOLDS_SCHEMA, [(key, NOW + timedelta(minutes=1)) for key in (298, 299)]
    )
    run = RepeatedPurge(table, TIME, CUTOFF, holds_df, NOW, no_pause_options(10))
    delete_rows(table, col(KEY) == 299)
    table.append(
        [202601], make_df(spark, AUDIT_RECORD.schema, [(999, NEW_YEAR, "late")])
    )
    assert collect_rows(run.execute().report(), "pass_no", "deleted") == [
        (1, EXPIRED - 1),
        (2, 1),
    ]


def test_purge_rejects_timezone_naive_cutoff(table):
    with pytest.raises(ValueError, match="time zone"):
        purge_expired(table, TIME, datetime(2026, 4, 7))


def test_each_pass_waits_for_scheduled_time_and_skips_held_rows(spark, table):
    minute, waits = timedelta(minutes=1), []
    holds_df = make_df(
        spark,
        HOLDS_SCHEMA,
        [(299, NOW), (298, NOW + 2.5 * minute), (297, None), (297, NOW)],
    )

    def record_wait(scheduled_at):
        waits.append((scheduled_at, table.read().count() - KEPT))

    run = RepeatedPurge(
        table, TIME, CUTOFF, holds_df, NOW, wait_until=record_wait
    ).execute()
    assert waits == [(NOW, EXPIRED), (NOW + 3 * minute, 2)]
    assert collect_rows(run.report()) == [(1, EXPIRED - 2, 2), (4, 1, 1)]
    assert collect_values(table.read(is_expired(TIME, CUTOFF)), KEY) == [297]


def test_released_holds_do_not_delay_purge(spark, table):
    holds_df = make_df(spark, HOLDS_SCHEMA, [(299, datetime(2001, 1, 1, tzinfo=UTC))])
    assert collect_rows(
        purge_until_complete(table, TIME, CUTOFF, holds_df).report()
    ) == [(1, EXPIRED, 0)]


def test_expire_months_drops_cutoff_partition_when_fully_expired(table):
    files_before = files_by_partition(table)
    expire_months(table, datetime(2026, 4, 30, 12, tzinfo=UTC))
    assert files_by_partition(table) == {202605: files_before[202605]}
    assert table.partitions() == [202605]


def test_view_is_swapped_only_after_successful_rebuild(spark, table):
    view = publish_as_view(table, "current")
    with pytest.raises(Exception, match="bad row"):
        rebuild_and_swap(
            table, "current", assert_true(col(KEY) != 7, "bad row").isNull()
        )
    assert spark.table(view).count() == 300
    rebuild_and_swap(table, "current", ~is_expired(TIME, CUTOFF))
    assert (spark.table(view).count(), table.read().count()) == (KEPT, 300)


def test_restore_deleted_rows_is_idempotent(table):
    rows_before = collect_rows(table.read())
    backup = backup_rows(table, is_expired(TIME, CUTOFF))
    expire_months(table, CUTOFF)
    assert (
        restore_deleted_rows(table, backup),
        restore_deleted_rows(table, backup),
    ) == (EXPIRED, 0)
    assert collect_rows(table.read()) == rows_before
