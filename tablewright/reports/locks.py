"""Reports on collected snapshots of granted and waiting locks. Duplicate rows are counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    left,
    lit,
    map_from_arrays,
    row_number,
    struct,
    try_element_at,
    when,
)

from tablewright.operators.chains import find_roots
from tablewright.operators.joins import tiled_join, enable_skew_join, union_by_name
from tablewright.operators.ordering import Ordering, nulls_last
from tablewright.reports.sessions import SESSION_KEY, query_age_us
from tablewright.storage.scratch import materialize

MAX_LOCK_QUERY_LENGTH = 120

# PostgreSQL table lock modes, from weakest to strongest.
LOCK_MODES = (
    "AccessShareLock",
    "RowShareLock",
    "RowExclusiveLock",
    "ShareUpdateExclusiveLock",
    "ShareLock",
    "ShareRowExclusiveLock",
    "ExclusiveLock",
    "AccessExclusiveLock",
)


def modes_conflict(mode_a: str, mode_b: str) -> bool:
    """Return whether two lock modes conflict.

    Modes conflict if their 1-based ranks sum to 9 or more, with three exceptions: ``ShareLock``
    is compatible with itself, ``ShareLock`` conflicts with ``RowExclusiveLock``, and
    ``ShareUpdateExclusiveLock`` (taken by vacuum) conflicts with itself.
    """
    ranks = sorted(LOCK_MODES.index(mode) + 1 for mode in (mode_a, mode_b))
    return ranks in ([3, 5], [4, 4]) or (sum(ranks) >= 9 and ranks != [5, 5])


def table_locks(
    locks: DataFrame, sessions: DataFrame, relations: Sequence[str]
) -> DataFrame:
    """List the locks on the given tables with their sessions, ranking waiters first."""
    return _build_lock_listing(
        locks.filter(col("relation").isin(*relations)), sessions, locks
    )


def database_locks(locks: DataFrame, sessions: DataFrame, database: str) -> DataFrame:
    """List the relation locks in a database with their sessions, ranking waiters first.

    A database's OID differs by server, so it is looked up from each snapshot's sessions.
    """
    join_keys = ["snapshot_id", "datid"]
    db_oids = sessions.filter(col("datname") == database).select(*join_keys).distinct()
    db_locks = locks.filter(col("relation").isNotNull()).join(
        enable_skew_join(db_oids), join_keys, "semi"
    )
    return _build_lock_listing(db_locks, sessions, locks, "relation").drop("locktype")


def blocking_pairs(locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Pair each waiting session with every session that holds a conflicting lock.

    The conflicting mode is part of the join key, so compatible holders are never paired.
    """
    eligible_locks = locks.filter(
        col("pid").isNotNull() & col("locktype").isin("relation", "transactionid")
    )
    # A struct makes the join key null-safe, since nulls inside it compare as equal.
    resource = struct("snapshot_id", "locktype", "datid", "relation", "xid").alias(
        "resource"
    )
    holders = (
        eligible_locks.filter("is_granted")
        .select(resource, "lock_mode", "pid")
        .distinct()
    )
    waiters = eligible_locks.filter("NOT is_granted").select(
        resource,
        explode(_conflicting_modes(col("lock_mode"))).alias("lock_mode"),
        col("pid").alias("waiter_pid"),
    )
    pairs = (
        tiled_join(waiters.distinct(), holders, ["resource", "lock_mode"])
        .filter(col("waiter_pid") != col("pid"))
        .select("resource.snapshot_id", "waiter_pid", "pid")
        .distinct()
    )
    blockers = sessions.select(*SESSION_KEY, "application_name", "state").distinct()
    return pairs.join(blockers, SESSION_KEY, "left").select(
        "snapshot_id",
        "waiter_pid",
        col("pid").alias("blocker_pid"),
        col("application_name").alias("blocker_application"),
        col("state").alias("blocker_state"),
    )


def root_blockers(locks: DataFrame) -> DataFrame:
    """Trace each row-lock waiter to its unblocked root blocker, or flag it as deadlocked."""
    edges = _find_min_pid_blockers(locks).withColumn("weight", lit(1))
    return find_roots(edges, ["snapshot_id"]).select(
        "snapshot_id",
        col("node").alias("pid"),
        col("parent").alias("blocker_pid"),
        col("root").alias("root_pid"),
        "depth",
        col("root").isNull().alias("deadlocked"),
    )


def extract_wait_facts(
    locks: DataFrame, sessions: DataFrame, relations: Sequence[str]
) -> DataFrame:
    """Union the waiting locks on the given tables with all sessions. Supports streaming."""
    ungranted = locks.filter(~col("is_granted") & col("relation").isin(*relations))
    session_info = struct(
        "server_id", "application_name", query_age_us().alias("wait_us")
    )
    requests = ungranted.select(*SESSION_KEY, "relation", "lock_mode")
    return union_by_name(
        [requests, sessions.select(*SESSION_KEY, session_info.alias("caller"))]
    )


def waiting_locks(facts: DataFrame) -> DataFrame:
    """Join the waiting locks from ``extract_wait_facts`` to their sessions."""
    # Materialize the requests so Spark knows their size and, if small, avoids shuffling sessions.
    requests = materialize(
        facts.filter(col("relation").isNotNull()).drop("caller").distinct()
    )
    sessions = facts.filter(col("relation").isNull()).select(*SESSION_KEY, "caller.*")
    return requests.join(sessions, SESSION_KEY).distinct()


def _build_lock_listing(
    selected_locks: DataFrame,
    sessions: DataFrame,
    all_locks: DataFrame,
    *tie_breakers: str
) -> DataFrame:
    session_info = sessions.select(
        *SESSION_KEY,
        "application_name",
        query_age_us().alias("duration_us"),
        "wait_event_type",
        "wait_event",
        left("query_text", lit(MAX_LOCK_QUERY_LENGTH)).alias("query_text"),
        "query_start",
    )
    lock_cols = ["locktype", "lock_mode", "is_granted", "relation"]
    session_cols = ["application_name", "duration_us", "wait_event_type", "wait_event"]
    waiters_first = Ordering.within(
        union_by_name([all_locks, sessions]),
        group=["snapshot_id"],
        by=["is_granted", *nulls_last("query_start"), *tie_breakers],
    )
    distinct_locks = waiters_first.distinct(selected_locks, "pid").select(
        *SESSION_KEY, *lock_cols
    )
    listing = distinct_locks.join(
        waiters_first.distinct(session_info, "pid"), SESSION_KEY
    )
    ranked = waiters_first.rank(listing, "place")
    return ranked.select(*SESSION_KEY, *session_cols, *lock_cols, "query_text", "place")


def _conflicting_modes(mode: Column) -> Column:
    conflicts = [
        [other for other in LOCK_MODES if modes_conflict(m, other)] for m in LOCK_MODES
    ]
    conflicts_by_mode = map_from_arrays(lit(list(LOCK_MODES)), lit(conflicts))
    return try_element_at(conflicts_by_mode, mode)


def _find_min_pid_blockers(locks: DataFrame) -> DataFrame:
    """Map each waiting ``node`` to the lowest other pid holding a transaction lock it waits for.

    That is always one of the two lowest holder pids, which avoids joining waiters to all holders.
    """
    txn_key = ["snapshot_id", "xid"]
    pid = col("pid")
    min_pid = col("lowest")
    row_locks = locks.filter(col("locktype") == "transactionid").dropna(
        subset=["pid", "xid"]
    )
    holders = row_locks.filter("is_granted").select(*txn_key, "pid").distinct()
    # Spark applies the row_number limit before the shuffle, so this stays cheap with many holders.
    holder_rank = row_number().over(Window.partitionBy(*txn_key).orderBy(pid))
    lowest_holders = (
        holders.withColumn("place", holder_rank)
        .filter("place <= 2")
        .groupBy(*txn_key)
        .agg(
            F.min(pid).alias("lowest"),
            F.min(when(col("place") == 2, pid)).alias("second"),
        )
    )
    waiters = row_locks.filter("NOT is_granted").select(*txn_key, "pid").distinct()
    blocker = when(pid == min_pid, col("second")).otherwise(min_pid)
    edges = (
        waiters.join(enable_skew_join(lowest_holders), txn_key)
        .groupBy("snapshot_id", pid.alias("node"))
        .agg(F.min(blocker).alias("parent"))
    )
    return edges.filter(col("parent").isNotNull())
