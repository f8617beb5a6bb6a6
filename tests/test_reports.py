"""Tests for reports on small inputs with hand-computed results, and for saved job outputs."""

from collections import Counter

import pytest

from tablewright.queries import backfills, monitoring, retention, validation
from tablewright.queries.ledger_sql import EXPIRED
from tablewright.queries.loading import reset_and_load_tables
from tablewright.queries.validation_sql import BACKFILL_STATS, RETENTION_STATS
from tablewright.reports.health import HealthLimits, throttle_by_health
from tablewright.reports.impact import execution_summary, run_lock_impact
from tablewright.reports.locks import blocking_pairs
from tablewright.reports.runs import overlapping_runs
from tablewright.sources import schemas
from tablewright.storage.folders import unique_name
from tests.support.expected import assert_same_rows, run_sql
from tests.support.tables import make_df, collect_rows, collect_values


def make_batch_log(spark, *runs: tuple):
    """Build a log with one batch per (run ID, parent ID, outcome, start, finish) tuple."""
    rows = [
        (run_id, 1, 1, "app.t", "delete", parent_id, 5, None, None, None, 5, *rest)
        for run_id, parent_id, *rest in runs
    ]
    return make_df(spark, schemas.RUN_LOG.schema, rows)


def make_sessions(spark, *snapshots: tuple):
    """Build session snapshots from (snapshot time, pid, wait type) tuples."""
    rows = [
        (
            ts,
            1,
            ts,
            pid,
            1,
            "ledger",
            None,
            f"app{pid}",
            None,
            "active",
            wait_type,
            None,
            None,
            0,
            None,
        )
        for ts, pid, wait_type in snapshots
    ]
    return make_df(spark, schemas.SESSION_SNAPSHOTS.schema, rows)


@pytest.fixture
def saved(spark, tmp_path, monkeypatch):
    """Redirect jobs to a temporary directory and return a reader for their outputs."""
    monkeypatch.setattr(
        "tablewright.storage.workspace.shared_folder", lambda _: str(tmp_path)
    )
    return lambda name: spark.read.parquet(f"{tmp_path}/*/run_*/{name}")


def test_summary_recommends_resume_only_for_stopped_runs_without_successor(spark):
    log_df = make_batch_log(
        spark,
        ("first", None, "failed", 0, 10),
        ("second", "first", "cancelled", 20, 30),
        ("selfish", "selfish", "failed", 40, 50),
        ("whole", None, "committed", 60, 70),
    )
    table_stats = [
        (ts, 1, ts, "app", "t", 9, ts, 0, 0, 0, 0, *[None] * 4) for ts in (55, 75)
    ]
    table_stats_df = make_df(spark, schemas.TABLE_STAT_SNAPSHOTS.schema, table_stats)
    summary_df = execution_summary(
        log_df, make_sessions(spark), table_stats_df, "ledger"
    )
    assert dict(collect_rows(summary_df, "run_id", "follow_up")) == {
        "first": "none",
        "second": "resume",
        "selfish": "resume",
        "whole": "vacuum",
    }


def test_lock_impact_counts_waits_between_run_start_and_finish(spark):
    intervals = {"a": (10, 20), "b": (15, 99), "between": (21, 29)}
    log_df = make_batch_log(
        spark,
        *(
            (run_id, None, "committed", *interval)
            for run_id, interval in intervals.items()
        ),
    )
    waits = [
        (9, 1, "Lock"),
        (10, 1, "Lock"),
        (20, 1, "Lock"),
        (20, 2, "Lock"),
        (30, 3, None),
    ]
    impact_df = run_lock_impact(log_df, make_sessions(spark, *waits), "ledger").drop(
        "first_wait_at"
    )
    assert collect_rows(impact_df) == [
        ("a", 2, 3, 2, 20),
        ("b", 2, 2, 2, 20),
        ("between", 0, 0, 0, None),
    ]
    assert overlapping_runs(log_df).count() == 2


def test_blocking_pairs_include_only_conflicting_lock_holders(spark):
    modes = [
        (1, "RowExclusiveLock", True),
        (2, "AccessShareLock", True),
        (3, "ShareLock", False),
    ]
    locks = [
        (5, 1, 5, pid, "relation", 1, "app.t", None, *lock_state)
        for pid, *lock_state in modes
    ]
    locks = make_df(spark, schemas.LOCK_SNAPSHOTS.schema, locks)
    pairs_df = blocking_pairs(locks, make_sessions(spark, (5, 1, None)))
    assert collect_rows(pairs_df) == [(5, 3, 1, "app1", "active")]


def test_throttle_starts_batch_when_healthy_and_reports_pause_causes(spark):
    values = [(10, 20), (11, 21), (None, 0), (0, 0)]
    metrics = [(reading_id, 1, 0, *pair) for reading_id, pair in enumerate(values)] * 2
    metrics = make_df(spark, schemas.SERVER_METRICS.schema, metrics)
    throttled_df = throttle_by_health(metrics, HealthLimits(10, 20))
    assert collect_rows(throttled_df, "reading_id", "batch_no", "causes") == [
        (0, 1, []),
        (1, 2, ["replication_lag", "app_latency"]),
        (2, 2, ["replication_lag_unknown"]),
        (3, 2, []),
    ]


def test_throttled_purge_saves_pauses(spark, folders, saved):
    retention.purge_paused_by_health(spark, folders["awkward"])
    assert collect_values(saved("pauses_*"), "batch_no") == [1, 2, 2, 2, 3]


def test_guarded_backfill_saves_quarantined_rows(spark, folders, saved):
    quarantined_df = backfills.guarded_backfill(spark, folders["awkward"]).filter(
        "quarantined"
    )
    assert (
        collect_values(saved("doubtful_sources"), "id")
        == collect_values(quarantined_df, "id")
        != []
    )


def test_repeated_purge_saves_records_on_indefinite_hold(spark, folders, saved):
    retention.purge_until_complete(spark, folders["awkward"])
    expected_sql = f"""
        SELECT created_at, audit_record_id FROM audit_record
        SEMI JOIN (FROM held_rows WHERE table_name = 'audit_record' AND released_at IS NULL)
        USING (audit_record_id) WHERE {EXPIRED}"""
    assert_same_rows(
        saved("expired_but_held").toArrow(), run_sql(folders["awkward"], expected_sql)
    )


def test_audit_saves_verdict_counts(spark, folders, saved):
    verdicts = collect_values(
        validation.audit_change(spark, folders["awkward"]), "verdict"
    )
    assert dict(collect_rows(saved("verdict_counts"))) == Counter(verdicts)


def test_monitor_report_saves_backfill_and_purge_progress(spark, folders, saved):
    monitoring.monitor_report(spark, folders["awkward"])
    for name, sql in [
        ("backfill_progress", BACKFILL_STATS),
        ("purge_progress", RETENTION_STATS),
    ]:
        assert_same_rows(saved(name).toArrow(), run_sql(folders["awkward"], sql))


def test_changed_flag_is_returned_but_not_written_to_table(spark, folders, saved):
    assert "changed" in backfills.update_where(spark, folders["awkward"]).columns
    assert "changed" not in saved("tables/*/*/part=*").columns


def test_reloading_namespace_replaces_tables(spark, folders):
    namespace = unique_name("again")
    reset_and_load_tables(spark, folders["awkward"], namespace)
    reset_and_load_tables(spark, folders["empty"], namespace)
    assert spark.table(f"{namespace}.audit_record").count() == 0
