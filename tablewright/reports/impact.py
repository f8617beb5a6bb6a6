"""Reports on each run's server impact: lock waits during the run and dead rows after it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from tablewright.functions.batches import COMMITTED
from tablewright.operators.joins import union_by_name
from tablewright.operators.ordering import Ordering, following, previous
from tablewright.operators.ranges import (
    aggregate_points,
    compress_coordinates,
    count_distinct_values,
)
from tablewright.reports.runs import run_spans, run_summary, stop_signals
from tablewright.reports.sessions import query_age_us, is_waiting_for_lock
from tablewright.storage.scratch import materialize


def run_lock_impact(log: DataFrame, sessions: DataFrame, database: str) -> DataFrame:
    """Count the snapshots and lock waits on each run's server during the run.

    A busy server has many concurrent runs, so runs are never joined to individual session samples.
    """
    runs = run_spans(log).drop("table_name")
    server_key = ["server_id"]
    is_wait = (col("datname") == database) & is_waiting_for_lock()
    # Non-waiting sessions are deduplicated to one row per snapshot.
    samples = materialize(
        sessions.select(
            *server_key,
            unix_micros("snapshot_ts").alias("at"),
            col("snapshot_ts").alias("first_wait_at"),
            col("snapshot_id").alias("snapshots"),
            when(is_wait, col("pid")).alias("waiting_pids"),
            when(is_wait, query_age_us()).alias("longest_wait_us"),
        ).distinct()
    )
    runs, samples = compress_coordinates(runs, samples, server_key, "run_id")
    waits = samples.dropna(subset="waiting_pids").withColumn("lock_waits", lit(1))
    totals = aggregate_points(
        runs,
        waits,
        server_key,
        "run_id",
        lock_waits=F.sum,
        first_wait_at=F.min,
        longest_wait_us=F.max,
    )
    counts = count_distinct_values(
        runs, samples, server_key, "run_id", ["snapshots", "waiting_pids"]
    )
    impact = (
        runs.select("run_id")
        .join(counts, "run_id", "left")
        .join(totals, "run_id", "left")
    )
    return impact.fillna(0, ["snapshots", "lock_waits", "waiting_pids"]).select(
        "run_id",
        "snapshots",
        "lock_waits",
        "waiting_pids",
        "first_wait_at",
        "longest_wait_us",
    )


def run_dead_rows(log: DataFrame, table_stats: DataFrame) -> DataFrame:
    """Return the table statistics just before and after each run, and the next vacuum time.

    Statistics, vacuums and run boundaries are sorted into one timeline per table to avoid a join.
    """
    table_key = ["server_id", "table_name"]
    stats = table_stats.withColumn(
        "table_name", concat("schemaname", lit("."), "relname")
    )
    reading = struct("snapshot_id", "n_dead_tup", "n_live_tup").alias("reading")
    vacuum_time = explode(array_compact(array("last_vacuum", "last_autovacuum")))
    vacuums = stats.select(*table_key, vacuum_time.alias("vacuum")).distinct()
    run_bounds = run_spans(log).unpivot(
        ["run_id", *table_key], ["lo", "hi"], "end", "at"
    )
    events = [
        stats.select(*table_key, unix_micros("snapshot_ts").alias("at"), reading),
        vacuums.withColumn("at", unix_micros("vacuum")),
        run_bounds,
    ]
    # Nulls sort first, so an event with the same timestamp as a run boundary is ordered before it.
    timeline = Ordering.within(
        union_by_name([stats, run_bounds]), table_key, ["at", "run_id", "reading"]
    )
    with_adjacent = timeline.running(
        timeline.distinct(union_by_name(events)),
        before=previous(col("reading")),
        after=following(col("reading")),
        next_vacuum=following(col("vacuum")),
    )
    output_cols = {
        "dead_before": ("lo", "before.n_dead_tup"),
        "live_before": ("lo", "before.n_live_tup"),
        "dead_after": ("hi", "after.n_dead_tup"),
        "live_after": ("hi", "after.n_live_tup"),
        "vacuumed_at": ("hi", "next_vacuum"),
    }
    by_run = with_adjacent.dropna(subset="run_id").groupBy("run_id")
    return by_run.agg(
        *(
            F.max(when(col("end") == bound, col(src))).alias(name)
            for name, (bound, src) in output_cols.items()
        )
    )


def execution_summary(
    log: DataFrame, sessions: DataFrame, table_stats: DataFrame, database: str
) -> DataFrame:
    """Return each run's final report: its summary, warnings, impact and ``follow_up`` action.

    The action is ``resume`` if the run's last batch did not commit and no other run resumes it,
    else ``vacuum`` if its table gained dead rows and has not been vacuumed since, else ``none``.
    """
    waits = run_lock_impact(log, sessions, database)
    resumed_runs = log.filter(col("resumes_run_id") != col("run_id")).select(
        col("resumes_run_id").alias("run_id"), lit(True).alias("resumed")
    )
    runs = (
        run_summary(log)
        .join(stop_signals(log), "run_id")
        .join(waits.select("run_id", "lock_waits", "longest_wait_us"), "run_id")
        .join(
            run_dead_rows(log, table_stats).drop("live_before", "live_after"), "run_id"
        )
        .join(resumed_runs.distinct(), "run_id", "left")
    )
    needs_vacuum = (col("dead_after") > col("dead_before")) & col(
        "vacuumed_at"
    ).isNull()
    needs_resume = (col("last_outcome") != COMMITTED) & col("resumed").isNull()
    follow_up = when(needs_resume, "resume").when(needs_vacuum, "vacuum")
    return runs.withColumn("follow_up", follow_up.otherwise("none")).drop("resumed")
