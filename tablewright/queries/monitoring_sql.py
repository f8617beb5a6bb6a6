"""DuckDB reference queries that produce the expected results for ``monitoring``."""

from tablewright.queries.ledger_sql import EXPIRED, PENDING, utc_date

SESSIONS = """(SELECT DISTINCT *, epoch_us(snapshot_ts) - epoch_us(query_start) AS duration_us
    FROM session_snapshots)"""
WATCHED_RELATIONS = "('app.transaction_log', 'app.audit_record')"

_LOCKS = "(SELECT DISTINCT * FROM lock_snapshots)"
_TABLE_STATS = "(SELECT DISTINCT * FROM table_stat_snapshots)"

ACTIVE_SESSIONS = f"""
SELECT snapshot_id, pid, usename, application_name, client_addr, duration_us, wait_event_type,
       wait_event, state, query_text[:160] AS query_text,
       rank() OVER (PARTITION BY snapshot_id ORDER BY query_start NULLS LAST) AS place
FROM {SESSIONS} WHERE datname = 'ledger' AND state <> 'idle'
"""

TABLE_LOCKS = f"""
SELECT snapshot_id, pid, application_name, duration_us, wait_event_type, wait_event, locktype,
       lock_mode, is_granted, relation, query_text[:120] AS query_text,
       rank() OVER (PARTITION BY snapshot_id ORDER BY is_granted, query_start NULLS LAST) AS place
FROM {_LOCKS} l JOIN {SESSIONS} s USING (snapshot_id, pid)
WHERE relation IN {WATCHED_RELATIONS}
"""

DATABASE_LOCKS = f"""
SELECT snapshot_id, pid, application_name, duration_us, wait_event_type, wait_event,
       lock_mode, is_granted, relation, query_text[:120] AS query_text,
       rank() OVER (PARTITION BY snapshot_id ORDER BY is_granted, query_start NULLS LAST, relation)
           AS place
FROM {_LOCKS} l JOIN {SESSIONS} s USING (snapshot_id, pid)
WHERE relation IS NOT NULL AND EXISTS (
    FROM session_snapshots o
    WHERE o.snapshot_id = l.snapshot_id AND o.datid = l.datid AND o.datname = 'ledger')
"""

TABLE_STATS_REPORT = f"""
SELECT snapshot_id, relname, * EXCLUDE (snapshot_id, relname, schemaname),
       row_number() OVER (PARTITION BY snapshot_id ORDER BY relname) AS place
FROM {_TABLE_STATS} WHERE schemaname = 'app'
"""

MONITOR_REPORT = f"""
WITH busy AS ({ACTIVE_SESSIONS}), on_tables AS ({TABLE_LOCKS}), in_database AS ({DATABASE_LOCKS}),
stats AS ({TABLE_STATS_REPORT}),
snapshots AS (
    SELECT snapshot_id AS id FROM session_snapshots
    UNION SELECT snapshot_id FROM lock_snapshots UNION SELECT snapshot_id FROM table_stat_snapshots)
SELECT id AS snapshot_id,
       (SELECT count(*) FROM busy WHERE snapshot_id = id) AS active_sessions,
       (SELECT count(*) FROM on_tables WHERE snapshot_id = id) AS table_locks,
       (SELECT count(*) FROM in_database WHERE snapshot_id = id) AS database_locks,
       (SELECT count(*) FROM stats WHERE snapshot_id = id) AS app_tables,
       (SELECT coalesce(sum(n_dead_tup), 0)::BIGINT FROM stats WHERE snapshot_id = id) AS dead_rows,
       (SELECT count(*) FROM transaction_log WHERE {PENDING}) AS backfillable_remaining,
       (SELECT count(*) FROM audit_record WHERE {EXPIRED}) AS old_rows
FROM snapshots
"""

BLOCKING_PAIRS = f"""
WITH locks AS (
    SELECT DISTINCT *, list_position(
        ['AccessShareLock', 'RowShareLock', 'RowExclusiveLock', 'ShareUpdateExclusiveLock',
         'ShareLock', 'ShareRowExclusiveLock', 'ExclusiveLock', 'AccessExclusiveLock'],
        lock_mode) AS m
    FROM lock_snapshots WHERE locktype IN ('relation', 'transactionid'))
SELECT DISTINCT w.snapshot_id, w.pid AS waiter_pid, h.pid AS blocker_pid,
       application_name AS blocker_application, state AS blocker_state
FROM locks w
JOIN locks h ON w.snapshot_id = h.snapshot_id AND w.locktype = h.locktype AND w.pid <> h.pid
  AND w.datid IS NOT DISTINCT FROM h.datid AND w.relation IS NOT DISTINCT FROM h.relation
  AND w.xid IS NOT DISTINCT FROM h.xid
LEFT JOIN {SESSIONS} s ON s.snapshot_id = h.snapshot_id AND s.pid = h.pid
WHERE NOT w.is_granted AND h.is_granted
  AND (w.m + h.m >= 9 AND w.m * h.m <> 25 OR w.m + h.m = 8 AND w.m BETWEEN 3 AND 5)
"""

ROOT_BLOCKERS = """
WITH RECURSIVE locks AS (SELECT * FROM lock_snapshots WHERE locktype = 'transactionid'),
waits AS (
    SELECT snapshot_id, w.pid, min(h.pid) AS blocker_pid
    FROM locks w JOIN locks h USING (snapshot_id, xid)
    WHERE NOT w.is_granted AND h.is_granted AND w.pid <> h.pid GROUP BY ALL),
chains AS (
    SELECT snapshot_id, pid, blocker_pid AS root_pid, 1::BIGINT AS depth
    FROM waits w ANTI JOIN waits b ON b.snapshot_id = w.snapshot_id AND b.pid = w.blocker_pid
    UNION ALL
    SELECT w.snapshot_id, w.pid, root_pid, depth + 1
    FROM waits w JOIN chains c ON c.snapshot_id = w.snapshot_id AND c.pid = w.blocker_pid)
SELECT *, root_pid IS NULL AS deadlocked FROM waits LEFT JOIN chains USING (snapshot_id, pid)
"""

LOCK_WAIT_EPISODES = f"""
WITH sightings AS (
    SELECT *, epoch_us(snapshot_ts) - lag(epoch_us(snapshot_ts)) OVER (
                  PARTITION BY server_id, pid ORDER BY snapshot_ts) AS gap_us
    FROM {SESSIONS} WHERE wait_event_type = 'Lock'),
numbered AS (
    SELECT *, count(*) FILTER (gap_us > 15000000) OVER (
                  PARTITION BY server_id, pid ORDER BY snapshot_ts) AS episode
    FROM sightings)
SELECT server_id, pid, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(*) AS sightings, count(DISTINCT query_start) AS statements
FROM numbered GROUP BY server_id, pid, episode
"""

LONG_OPEN_TRANSACTIONS = f"""
SELECT server_id, pid, xact_start, max(snapshot_ts) AS last_seen,
       epoch_us(last_seen) - epoch_us(xact_start) AS age_us, count(*) AS sightings,
       count(*) FILTER (state LIKE 'idle in transaction%') AS idle_sightings,
       last(application_name ORDER BY snapshot_ts, snapshot_id) AS application_name
FROM {SESSIONS} GROUP BY server_id, pid, xact_start HAVING age_us >= 60000000
"""

DEAD_ROW_GROWTH = f"""
WITH steps AS (
    SELECT *, vacuum_count + autovacuum_count AS total, total - lag(total) OVER in_time AS rise,
           n_dead_tup - lag(n_dead_tup) OVER in_time AS growth
    FROM {_TABLE_STATS}
    WINDOW in_time AS (
        PARTITION BY server_id, schemaname, relname ORDER BY snapshot_ts, snapshot_id))
SELECT server_id, schemaname, relname, {utc_date("snapshot_ts")} AS reading_day,
       count(*) AS readings, max(n_dead_tup) AS peak_dead_rows,
       sum(if(growth > 0, growth, 0))::BIGINT AS dead_rows_added,
       sum(if(rise < 0, total, coalesce(rise, 0)))::BIGINT AS vacuums
FROM steps GROUP BY ALL
"""

VACUUM_CANDIDATES = """
SELECT server_id, schemaname, relname, n_live_tup, n_dead_tup,
       n_dead_tup / nullif(n_live_tup + n_dead_tup, 0) AS dead_share,
       greatest(last_vacuum, last_autovacuum) AS last_vacuumed,
       row_number() OVER (PARTITION BY server_id ORDER BY n_dead_tup DESC, schemaname, relname)
           AS priority
FROM (SELECT * FROM table_stat_snapshots
      QUALIFY row_number() OVER (PARTITION BY server_id, schemaname, relname
                                 ORDER BY snapshot_ts DESC, snapshot_id DESC) = 1)
"""
