"""Reports on collected snapshots of database sessions.

Collectors redeliver rows, so every report deduplicates its input. Ages are measured relative to
the snapshot timestamp.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    left,
    lit,
    max_by,
    struct,
    timestamp_micros,
    when,
)

from tablewright.functions.basics import is_true
from tablewright.functions.instants import (
    MICROS_PER_MINUTE,
    epoch_minute,
    to_micros,
    micros_between,
)
from tablewright.operators.ordering import Ordering, latest, nulls_last, previous

SESSION_KEY = ["snapshot_id", "pid"]
MAX_SESSION_QUERY_LENGTH = 160


def is_busy() -> Column:
    """True for sessions that are active or have an open transaction."""
    return col("state") != "idle"


def is_waiting_for_lock() -> Column:
    """True for sessions that are blocked on a lock."""
    return col("wait_event_type") == "Lock"


def query_age_us() -> Column:
    """Return the elapsed time of a session's query at the snapshot, in microseconds."""
    return micros_between("query_start", "snapshot_ts")


def active_sessions(sessions: DataFrame, database: str) -> DataFrame:
    """List a database's busy sessions per snapshot, ranked in ``place`` by oldest query first."""
    busy_df = sessions.filter((col("datname") == database) & is_busy())
    report_df = busy_df.select(
        *SESSION_KEY,
        "usename",
        "application_name",
        "client_addr",
        query_age_us().alias("duration_us"),
        "wait_event_type",
        "wait_event",
        "state",
        left("query_text", lit(MAX_SESSION_QUERY_LENGTH)).alias("query_text"),
        "query_start",
    )
    ordering = Ordering.within(busy_df, ["snapshot_id"], nulls_last("query_start"))
    return ordering.rank(ordering.distinct(report_df), "place").drop("query_start")


def lock_wait_episodes(
    sessions: DataFrame, max_gap: timedelta = timedelta(seconds=15)
) -> DataFrame:
    """Group each session's lock wait samples into episodes, split at gaps over ``max_gap``."""
    waiting_df = sessions.filter(is_waiting_for_lock())
    ordering = Ordering.within(
        waiting_df, ["server_id", "pid"], ["snapshot_ts", "snapshot_id"]
    )
    samples_df = ordering.distinct(
        waiting_df.select(*ordering.group, *ordering.by, "query_start")
    )
    snapshot_ts = col("snapshot_ts")
    same_episode = is_true(
        micros_between("seen_before", snapshot_ts) <= to_micros(max_gap)
    )
    lagged_df = ordering.running(samples_df, seen_before=previous(snapshot_ts))
    episodes_df = ordering.running(
        lagged_df, first_seen=latest(when(~same_episode, snapshot_ts))
    )
    return episodes_df.groupBy("server_id", "pid", "first_seen").agg(
        F.max(snapshot_ts).alias("last_seen"),
        count("*").alias("sightings"),
        count_distinct("query_start").alias("statements"),
    )


def long_open_transactions(
    sessions: DataFrame, min_age: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find transactions that were still open at least ``min_age`` after they started."""
    transaction_key = ["server_id", "pid", "xact_start"]
    is_idle = col("state").startswith("idle in transaction").alias("idle")
    samples_df = (
        sessions.filter(col("xact_start").isNotNull())
        .select(
            *transaction_key, "snapshot_id", "snapshot_ts", "application_name", is_idle
        )
        .distinct()
    )
    transactions_df = samples_df.groupBy(*transaction_key).agg(
        F.max("snapshot_ts").alias("last_seen"),
        micros_between("xact_start", F.max("snapshot_ts")).alias("age_us"),
        count("*").alias("sightings"),
        count_if("idle").alias("idle_sightings"),
        max_by("application_name", struct("snapshot_ts", "snapshot_id")).alias(
            "application_name"
        ),
    )
    return transactions_df.filter(col("age_us") >= to_micros(min_age))


def extract_alert_facts(sessions: DataFrame, database: str) -> DataFrame:
    """Select the rows and columns that ``lock_wait_alerts`` needs. Supports streaming input."""
    filtered_df = sessions.filter(
        (col("datname") == database) & (is_busy() | is_waiting_for_lock())
    )
    return filtered_df.select(
        *SESSION_KEY,
        "server_id",
        epoch_minute("snapshot_ts").alias("minute"),
        is_true(is_busy()).alias("busy"),
        is_true(is_waiting_for_lock()).alias("waiting"),
        query_age_us().alias("age_us"),
    )


def lock_wait_alerts(sightings: DataFrame) -> DataFrame:
    """Aggregate ``extract_alert_facts`` output for each server and minute with a lock wait."""
    is_waiting = col("waiting")
    by_minute = sightings.distinct().groupBy("server_id", "minute")
    summary_df = by_minute.agg(
        timestamp_micros(col("minute") * MICROS_PER_MINUTE).alias("minute_start"),
        count_if("busy").alias("busy_rows"),
        count_if(is_waiting).alias("lock_waits"),
        count_distinct(when(is_waiting, col("pid"))).alias("waiting_pids"),
        F.max(when(is_waiting, col("age_us"))).alias("longest_wait_us"),
    )
    return summary_df.filter(col("lock_waits") > 0)
