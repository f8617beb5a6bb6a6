"""DuckDB SQL that computes the expected results of the ``streams`` queries."""

from tablewright.queries.ledger_sql import (
    FILLED_COLUMNS,
    FILLED_TARGETS,
    LAST_VALID_LINES,
    utc_date,
)
from tablewright.queries.monitoring_sql import SESSIONS, WATCHED_RELATIONS
from tablewright.queries.runs_sql import BATCHES

DRAIN_QUEUE_STREAM = f"""
WITH wanted AS (SELECT id FROM queue_requests WHERE coalesce(status, 'pending') = 'pending')
SELECT id, {FILLED_TARGETS} FROM transaction_log SEMI JOIN wanted USING (id)
UNION ALL SELECT id, created_ts, processed_ts FROM transaction_log ANTI JOIN wanted USING (id)
"""

BACKFILL_ARRIVALS_STREAM = f"SELECT {FILLED_COLUMNS}, line_id FROM {LAST_VALID_LINES}"

BACKFILL_BESIDE_LIVE_WRITES = f"""
{BACKFILL_ARRIVALS_STREAM}
UNION ALL SELECT {FILLED_COLUMNS}, NULL FROM transaction_log ANTI JOIN {LAST_VALID_LINES} USING (id)
"""

ROLLING_RETENTION_STREAM = f"""
SELECT * FROM audit_record
WHERE {utc_date("created_at")} >= (SELECT {utc_date("max(created_at)")} - 60 FROM audit_record)
"""

RUN_PROGRESS_STREAM = f"""
WITH {BATCHES},
runs AS (
    SELECT run_id, count(*) FILTER (committed) AS committed_batches,
           coalesce(sum(changed_rows) FILTER (committed), 0)::BIGINT AS rows_changed,
           bool_or(NOT committed) AS stopped,
           greatest(max(started_at), max(finished_at)) AS last_activity
    FROM batches GROUP BY run_id),
missing AS (
    SELECT run_id, min(batch_no) AS next_batch_no
    FROM (SELECT run_id, unnest(generate_series(1, committed_batches + 1)) AS batch_no FROM runs)
    ANTI JOIN (FROM batches WHERE committed) USING (run_id, batch_no) GROUP BY run_id)
SELECT run_id, committed_batches, rows_changed, next_batch_no, stopped, last_activity
FROM runs JOIN missing USING (run_id)
"""

LOCK_WAIT_ALERTS_STREAM = f"""
SELECT server_id, date_trunc('minute', snapshot_ts) AS minute_start,
       count(*) FILTER (state <> 'idle') AS busy_rows,
       count(*) FILTER (wait_event_type = 'Lock') AS lock_waits,
       count(DISTINCT pid) FILTER (wait_event_type = 'Lock') AS waiting_pids,
       max(duration_us) FILTER (wait_event_type = 'Lock') AS longest_wait_us
FROM {SESSIONS} WHERE datname = 'ledger' GROUP BY 1, 2 HAVING lock_waits > 0
"""

WAITING_LOCKS_STREAM = f"""
SELECT DISTINCT snapshot_id, pid, relation, lock_mode, s.server_id, application_name,
       duration_us AS wait_us
FROM lock_snapshots JOIN {SESSIONS} s USING (snapshot_id, pid)
WHERE NOT is_granted AND relation IN {WATCHED_RELATIONS}
"""

HEALTH_ALERTS_STREAM = """
WITH measured AS (
    SELECT server_id, sampled_at, reading_id, 'replication_lag' AS criterion,
           replication_lag_ms AS ms, replication_lag_ms > 5000 AS breach FROM server_metrics
    UNION
    SELECT server_id, sampled_at, reading_id, 'app_latency', app_latency_ms, app_latency_ms > 250
    FROM server_metrics),
numbered AS (
    SELECT *, count(*) FILTER (NOT breach) OVER w AS healthy_so_far, row_number() OVER w AS place,
           lead(sampled_at) OVER w AS next_at
    FROM measured WHERE ms IS NOT NULL
    WINDOW w AS (PARTITION BY server_id, criterion ORDER BY sampled_at, reading_id))
SELECT server_id, criterion, arg_min(reading_id, place) AS first_reading_id,
       min(sampled_at) AS raised_at, count(*) AS readings, max(ms) AS peak_ms,
       last(next_at ORDER BY place) AS cleared_at
FROM numbered WHERE breach GROUP BY server_id, criterion, healthy_so_far
"""
