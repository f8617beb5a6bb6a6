"""Streaming monitors for running jobs and their servers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.instants import epoch_minute
from tablewright.jobs.writes import upsert_rows
from tablewright.reports import health
from tablewright.reports.locks import extract_wait_facts, waiting_locks
from tablewright.reports.runs import extract_progress_facts, run_progress
from tablewright.reports.sessions import extract_alert_facts, lock_wait_alerts
from tablewright.storage.layouts import KeyRanges
from tablewright.storage.scratch import materialize
from tablewright.storage.tables import StoredTable, create_table, open_table
from tablewright.storage.workspace import Workspace
from tablewright.streaming.sinks import for_each_batch


@dataclass(frozen=True)
class SummaryTable:
    """A stored table that is incrementally recomputed, per group, from its upstream table.

    Attributes:
        group: the grouping columns. The first must be an integer and is the partition key.
        compute: maps all upstream rows of the affected groups, including duplicates, to this
            table's rows for those groups.
    """

    name: str
    group: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Monitor:
    """A report that is incrementally maintained in a stored table.

    State is kept in a narrow fact table. Duplicate or late rows can arrive at any time, so state is
    never evicted. As a partitioned table it needs no executor memory, and each micro-batch reads
    only the affected partitions and recomputes only the affected groups.

    Attributes:
        to_facts: extracts facts from one or more input DataFrames.
        summaries: the tables downstream of the facts, each derived from the previous one. The last
            is the report.
        place: optionally aligns new facts with their groups' existing rows in the first summary.
    """

    to_facts: Callable[..., DataFrame]
    summaries: Sequence[SummaryTable]
    place: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    def create_tables(
        self, workspace: Workspace, sample_dfs: Sequence[DataFrame]
    ) -> StoredTable:
        """Create empty tables with schemas derived from ``sample_dfs``; return the report table."""
        df = self.to_facts(*(sample_df.limit(0) for sample_df in sample_dfs))
        layouts = [KeyRanges.growing(s.group[0], unique=False) for s in self.summaries]
        table = create_table(workspace, self._facts_name, df.schema, layouts[0])
        for summary, layout in zip(self.summaries, layouts, strict=True):
            df = summary.compute(df)
            table = create_table(workspace, summary.name, df.schema, layout)
        return table

    def follow(
        self,
        workspace: Workspace,
        streams: Sequence[DataFrame],
        checkpoint_location: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that updates the fact and summary tables from ``streams``."""
        table_names = [self._facts_name, *(summary.name for summary in self.summaries)]
        tables = [open_table(workspace, name) for name in table_names]
        fact_table = tables[0]

        def process_batch(batch_df: DataFrame) -> None:
            if self.place is not None:
                batch_df = self.place(batch_df, tables[1].read())
            affected_groups = fact_table.freeze(
                batch_df.select(*self.summaries[0].group).distinct()
            )
            fact_table.append(affected_groups.partitions, batch_df.distinct())
            upstream_df = fact_table.read_partitions(affected_groups.partitions)
            for summary, table in zip(self.summaries, tables[1:], strict=True):
                group_keys = list(summary.group)
                upsert_rows(
                    table,
                    summary.compute(
                        upstream_df.join(affected_groups.rows, group_keys, "semi")
                    ),
                    group_keys,
                )
                upstream_df = table.read()

        return for_each_batch(
            self.to_facts(*streams), process_batch, tables, checkpoint_location, every
        )

    @property
    def _facts_name(self) -> str:
        return f"{self.summaries[-1].name}_facts"


def run_progress_monitor() -> Monitor:
    """Build a monitor that tracks each run's committed work and resume point from batch logs.

    Runs are partitioned by ``first_seen``, the minute of their first observed activity. This
    co-locates active runs and avoids rescanning the facts of finished runs.
    """

    def get_first_seen(df: DataFrame) -> DataFrame:
        return df.groupBy("run_id").agg(F.min("first_seen").alias("first_seen"))

    def extract_facts(log_df: DataFrame) -> DataFrame:
        minute = coalesce(epoch_minute("last_activity"), lit(0))
        return extract_progress_facts(log_df).withColumn("first_seen", minute)

    def align_first_seen(facts_df: DataFrame, report_df: DataFrame) -> DataFrame:
        incoming_df = materialize(get_first_seen(facts_df))
        existing_df = report_df.select("run_id", "first_seen").join(
            incoming_df, "run_id", "left_semi"
        )
        first_seen_df = materialize(
            existing_df.union(incoming_df.join(existing_df, "run_id", "left_anti"))
        )
        return facts_df.drop("first_seen").join(first_seen_df, "run_id")

    def compute_progress(facts_df: DataFrame) -> DataFrame:
        return run_progress(facts_df).join(get_first_seen(facts_df), "run_id")

    summary = SummaryTable("run_progress", ["first_seen", "run_id"], compute_progress)
    return Monitor(extract_facts, [summary], place=align_first_seen)


def lock_wait_monitor(database: str) -> Monitor:
    """Build a monitor that alerts on lock waits in session snapshots, per server and minute."""
    summary = SummaryTable(
        "lock_wait_alerts", ["minute", "server_id"], lock_wait_alerts
    )
    return Monitor(
        lambda sessions_df: extract_alert_facts(sessions_df, database), [summary]
    )


def waiting_locks_monitor(relations: Sequence[str]) -> Monitor:
    """Build a monitor that matches lock and session snapshots regardless of arrival order."""
    summary = SummaryTable("waiting_locks", ["snapshot_id"], waiting_locks)
    return Monitor(
        lambda locks_df, sessions_df: extract_wait_facts(
            locks_df, sessions_df, relations
        ),
        [summary],
    )


def health_monitor(limits: health.HealthLimits = health.DEFAULT_LIMITS) -> Monitor:
    """Build a monitor that alerts once per series of consecutive readings that breach a limit.

    A late reading triggers a rescan of its own hour only. Alerts are then rebuilt by merging that
    server's hourly intervals, which are far fewer than its readings.
    """
    summaries = [
        SummaryTable(
            "health_stretches", ["hour", "server_id"], health.hourly_stretches
        ),
        SummaryTable("health_alerts", ["server_id"], health.health_alerts),
    ]
    return Monitor(
        lambda readings_df: health.extract_health_facts(readings_df, limits), summaries
    )
