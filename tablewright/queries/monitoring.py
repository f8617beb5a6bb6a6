"""Reports on the session, lock and table statistics snapshots collected from database servers."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.queries.ledger import AUDIT_TIME, CUTOFF, PAIRS, MONITORING_SCOPE
from tablewright.reports import locks, monitor, progress, sessions, table_stats
from tablewright.sources.schemas import (
    AUDIT_RECORD,
    LOCK_SNAPSHOTS,
    SESSION_SNAPSHOTS,
    TABLE_STAT_SNAPSHOTS,
    TRANSACTION_LOG,
)
from tablewright.storage.workspace import Workspace


def monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the monitoring reports and backfill and purge progress; return totals per snapshot."""
    workspace = Workspace(spark)
    txn_df = TRANSACTION_LOG.read(spark, data_dir)
    audit_df = AUDIT_RECORD.read(spark, data_dir)
    backfill_df = workspace.save(
        "backfill_progress", progress.backfill_stats(txn_df, PAIRS)
    )
    purge_df = workspace.save(
        "purge_progress", progress.retention_stats(audit_df, AUDIT_TIME, CUTOFF)
    )
    snapshots = *_read_locks_and_sessions(spark, data_dir), TABLE_STAT_SNAPSHOTS.read(
        spark, data_dir
    )
    totals_df = monitor.monitor_report(workspace, MONITORING_SCOPE, *snapshots)
    return totals_df.withColumns(
        {
            "backfillable_remaining": backfill_df.select(
                "backfillable_remaining"
            ).scalar(),
            "old_rows": purge_df.select("old_rows").scalar(),
        }
    )


def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger database's non-idle sessions per snapshot, ranked longest-running first."""
    return sessions.active_sessions(
        SESSION_SNAPSHOTS.read(spark, data_dir), MONITORING_SCOPE.database
    )


def table_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lock holders and waiters on the monitored tables per snapshot, ranking waiters first."""
    return locks.table_locks(
        *_read_locks_and_sessions(spark, data_dir), MONITORING_SCOPE.relations
    )


def database_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``table_locks``, but for all of the ledger's relations, to catch side effects."""
    return locks.database_locks(
        *_read_locks_and_sessions(spark, data_dir), MONITORING_SCOPE.database
    )


def blocking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each blocked session with every session that holds a conflicting lock."""
    return locks.blocking_pairs(*_read_locks_and_sessions(spark, data_dir))


def root_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root blocker of each row-lock wait chain, to identify which session to terminate.

    Returns each waiter's ``root_pid`` and ``depth`` in the chain, or flags it as ``deadlocked``.
    """
    return locks.root_blockers(LOCK_SNAPSHOTS.read(spark, data_dir))


def lock_wait_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lock wait durations by grouping samples up to 15 seconds apart into episodes."""
    return sessions.lock_wait_episodes(SESSION_SNAPSHOTS.read(spark, data_dir))


def long_open_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions open for at least a minute, which delay vacuum cleanup."""
    return sessions.long_open_transactions(SESSION_SNAPSHOTS.read(spark, data_dir))


def table_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, bloat and maintenance statistics for each application table."""
    stats_df = TABLE_STAT_SNAPSHOTS.read(spark, data_dir)
    return table_stats.table_stats_report(stats_df, MONITORING_SCOPE.schema)


def dead_row_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily dead row growth and vacuum counts per table, to show whether vacuum keeps up."""
    return table_stats.dead_row_growth(TABLE_STAT_SNAPSHOTS.read(spark, data_dir))


def vacuum_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each server's tables for vacuuming; ``priority`` 1 has the most dead rows."""
    return table_stats.vacuum_candidates(TABLE_STAT_SNAPSHOTS.read(spark, data_dir))


def _read_locks_and_sessions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return LOCK_SNAPSHOTS.read(spark, data_dir), SESSION_SNAPSHOTS.read(spark, data_dir)
