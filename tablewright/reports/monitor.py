"""Full monitoring report: saves every listing and returns one summary row per snapshot."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tablewright.functions.basics import sum_or_zero
from tablewright.operators.joins import union_by_name
from tablewright.reports.locks import database_locks, table_locks
from tablewright.reports.sessions import active_sessions
from tablewright.reports.table_stats import table_stats_report
from tablewright.session import run_concurrently
from tablewright.storage.workspace import Workspace


@dataclass(frozen=True)
class MonitorTarget:
    """The database, schema and tables (as ``schema.table``) to monitor during maintenance."""

    database: str
    schema: str
    relations: Sequence[str]


def monitor_report(
    workspace: Workspace,
    target: MonitorTarget,
    locks: DataFrame,
    sessions: DataFrame,
    table_stats: DataFrame,
) -> DataFrame:
    """Save the session, lock and table listings, and count their rows by snapshot.

    Each output file is sorted by snapshot and ``place``, so waiters come first.
    """
    listings = {
        "active_sessions": partial(active_sessions, sessions, target.database),
        "table_locks": partial(table_locks, locks, sessions, target.relations),
        "database_locks": partial(database_locks, locks, sessions, target.database),
        "app_tables": partial(table_stats_report, table_stats, target.schema),
    }

    def save_listing(name: str) -> DataFrame:
        sorted_df = listings[name]().sortWithinPartitions("snapshot_id", "place")
        return workspace.save(name, sorted_df).withColumn("listing", lit(name))

    saved = run_concurrently(
        workspace.spark, *(partial(save_listing, name) for name in listings)
    )
    all_snapshots = [df.select("snapshot_id") for df in (locks, sessions, table_stats)]
    by_snapshot = union_by_name([*saved, *all_snapshots]).groupBy("snapshot_id")
    return by_snapshot.agg(
        *(count_if(col("listing") == name).alias(name) for name in listings),
        sum_or_zero("n_dead_tup").alias("dead_rows"),
    )
