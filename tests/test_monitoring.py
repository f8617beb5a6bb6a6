"""Tests for saved monitoring listings and the lock conflict rules used by ``blocking_pairs``."""

from pathlib import Path

import pyarrow.parquet as pq

from tablewright import Workspace
from tablewright.queries import monitoring_sql
from tablewright.queries.ledger import MONITORING_SCOPE
from tablewright.reports.locks import LOCK_MODES, modes_conflict
from tablewright.reports.monitor import monitor_report
from tablewright.sources.schemas import (
    LOCK_SNAPSHOTS,
    SESSION_SNAPSHOTS,
    TABLE_STAT_SNAPSHOTS,
)
from tests.support.expected import assert_same_rows, run_sql

LISTINGS = {
    "active_sessions": monitoring_sql.ACTIVE_SESSIONS,
    "table_locks": monitoring_sql.TABLE_LOCKS,
    "database_locks": monitoring_sql.DATABASE_LOCKS,
    "app_tables": monitoring_sql.TABLE_STATS_REPORT,
}


def test_monitor_report_saves_every_listing_in_sorted_order(spark, folders, tmp_path):
    workspace = Workspace(spark, root=str(tmp_path))
    folder = folders["awkward"]
    sources = LOCK_SNAPSHOTS, SESSION_SNAPSHOTS, TABLE_STAT_SNAPSHOTS
    monitor_report(
        workspace, MONITORING_SCOPE, *(source.read(spark, folder) for source in sources)
    )
    for name, sql in LISTINGS.items():
        assert_same_rows(pq.read_table(workspace.path(name)), run_sql(folder, sql))
        for file in Path(workspace.path(name)).glob("*.parquet"):
            sort_keys = pq.read_table(file, columns=["snapshot_id", "place"])
            assert sort_keys == sort_keys.sort_by(
                [("snapshot_id", "ascending"), ("place", "ascending")]
            )


def test_lock_conflict_matrix_matches_postgres():
    matrix = [
        ["x" if modes_conflict(a, b) else "." for b in LOCK_MODES] for a in LOCK_MODES
    ]
    assert ["".join(row) for row in matrix] == [
        ".......x",
        "......xx",
        "....xxxx",
        "...xxxxx",
        "..xx.xxx",
        "..xxxxxx",
        ".xxxxxxx",
        "xxxxxxxx",
    ]
