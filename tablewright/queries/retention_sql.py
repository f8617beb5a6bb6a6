"""DuckDB SQL that computes the expected results of the ``retention`` queries."""

from tablewright.queries.ledger_sql import CUTOFF, EXPIRED, JOB_CLOCK, utc_date

_ROW_NUMBER = "row_number() OVER (ORDER BY created_at, audit_record_id)"
_RANKED = (
    f"ranked AS (SELECT *, {_ROW_NUMBER} AS place FROM audit_record WHERE {EXPIRED})"
)
_LAST_RECORD = """arg_max(created_at, place) AS last_created_at,
    arg_max(audit_record_id, place) AS last_record_id"""
_ROW_LOCKS = "holds AS (SELECT * FROM held_rows WHERE table_name = 'audit_record')"
_DAY = utc_date("created_at")

GENERATED_PURGE_RUN = f"""
SELECT audit_record_id, created_at,
       CASE WHEN {EXPIRED} THEN ({_ROW_NUMBER} - 1) // 5000 + 1 END AS batch_no,
       CASE WHEN NOT {EXPIRED} THEN payload END AS payload
FROM audit_record
"""

PURGE_EXPIRED = f"""
WITH {_RANKED}
SELECT (place - 1) // 3000 + 1 AS batch_no, count(*) AS deleted, max(place) AS total_deleted,
       {_LAST_RECORD}
FROM ranked GROUP BY 1
"""

RESUME_PURGE = f"""
WITH {_RANKED},
stop AS (SELECT (count(*) + 4999) // 5000 // 2 * 5000 AS reached FROM ranked)
SELECT if(place <= reached, 1, 2) AS run_no,
       if(place <= reached, (place - 1) // 5000, (place - reached - 1) // 2500) + 1 AS batch_no,
       count(*) AS deleted, {_LAST_RECORD}
FROM ranked, stop GROUP BY 1, 2
UNION ALL SELECT 2, 1, 0, NULL, NULL WHERE NOT EXISTS (FROM ranked)
"""

RECOVER_KILLED_RUN = f"""
WITH {_RANKED},
stop AS (SELECT ((count(*) + 4999) // 5000 + 1) // 2 * 5000 AS reached FROM ranked)
SELECT {_DAY} AS record_day, count(*) AS rows_before,
       count(*) FILTER (place IS NULL OR place > reached) AS rows_reopened,
       count(*) FILTER (place IS NULL) AS rows_after,
       sum(if(place IS NULL, strlen(payload), 0))::BIGINT AS payload_bytes_after
FROM audit_record LEFT JOIN (SELECT audit_record_id, place FROM ranked) USING (audit_record_id),
     stop
GROUP BY 1
"""

PURGE_PAUSED_BY_HEALTH = f"""
WITH {_RANKED},
batches AS (
    SELECT (place - 1) // 3000 + 1 AS batch_no, count(*) AS n, {_LAST_RECORD}
    FROM ranked GROUP BY 1),
readings AS (
    SELECT *, row_number() OVER (ORDER BY sampled_at, reading_id) AS turn
    FROM (SELECT DISTINCT * FROM server_metrics QUALIFY server_id = min(server_id) OVER ())),
starts AS (
    SELECT row_number() OVER w AS batch_no, sampled_at AS started_at,
           turn - lag(turn, 1, 0) OVER w - 1 AS paused_readings
    FROM readings WHERE replication_lag_ms <= 5000 AND app_latency_ms <= 250
    WINDOW w AS (ORDER BY turn))
SELECT batch_no, last_record_id, started_at, paused_readings,
       if(started_at IS NULL, 0, n) AS deleted, n - deleted AS still_stored
FROM batches LEFT JOIN starts USING (batch_no)
"""

STORED_AND_PURGED_BY_MONTH = f"""
SELECT date_trunc('month', {_DAY})::DATE AS month_start,
       count(*) FILTER (NOT {EXPIRED}) AS live_rows, count(*) FILTER {EXPIRED} AS purged_rows,
       sum(if({EXPIRED}, 0, strlen(payload)))::BIGINT AS live_payload_bytes,
       sum(if({EXPIRED}, strlen(payload), 0))::BIGINT AS purged_payload_bytes
FROM audit_record GROUP BY 1
"""

PURGE_SKIPPING_HELD = f"""
WITH {_ROW_LOCKS}
SELECT audit_record_id, false AS skipped, ({_ROW_NUMBER} - 1) // 3000 + 1 AS batch_no
FROM audit_record ANTI JOIN holds USING (audit_record_id) WHERE {EXPIRED}
UNION ALL
SELECT audit_record_id, true, NULL
FROM audit_record SEMI JOIN holds USING (audit_record_id) WHERE {EXPIRED}
"""

PURGE_UNTIL_COMPLETE = f"""
WITH {_ROW_LOCKS},
waits AS (
    SELECT bool_or(pid IS NOT NULL AND released_at IS NULL) AS forever,
           greatest(epoch_us(max(released_at)) - epoch_us({JOB_CLOCK}), 0) AS wait_us
    FROM audit_record LEFT JOIN holds USING (audit_record_id)
    WHERE {EXPIRED} GROUP BY audit_record_id),
passes AS (
    SELECT (wait_us + 59999999) // 60000000 + 1 AS pass_no, count(*) AS deleted
    FROM waits WHERE NOT forever GROUP BY 1)
SELECT *, ((SELECT count(*) FROM waits) - sum(deleted) OVER (ORDER BY pass_no))::BIGINT
          AS old_rows_left
FROM passes
"""

OLDEST_EXPIRED = f"WITH {_RANKED} SELECT * FROM ranked WHERE place <= 5000"

DROP_EXPIRED_PARTITIONS = f"""
SELECT month_start,
       CASE WHEN month_start < '2026-04-01' THEN 'dropped'
            WHEN month_start = '2026-04-01' THEN 'rewritten' ELSE 'kept' END AS action,
       count(*) AS rows_before, count(*) FILTER (NOT {EXPIRED}) AS rows_after
FROM (SELECT *, date_trunc('month', {_DAY})::DATE AS month_start FROM audit_record)
GROUP BY month_start
"""

REBUILD_AND_SWAP = """
SELECT * FROM audit_record WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
"""

CLEAN_UP_AFTER_PURGE = f"""
SELECT {_DAY} AS record_day, count(*) AS stored_rows, sum(strlen(payload))::BIGINT AS payload_bytes
FROM audit_record WHERE NOT {EXPIRED} GROUP BY 1
"""

PURGE_AND_RESTORE = f"""
SELECT {_DAY} AS record_day, count(*) AS rows_before, count(*) FILTER ({EXPIRED}) AS backup_rows,
       count(*) FILTER (NOT {EXPIRED}) AS rows_after_purge,
       count(*) FILTER (created_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00') AS rows_after_restore
FROM audit_record GROUP BY 1
"""

DELETE_BY_KEYS = "SELECT * FROM transaction_log ANTI JOIN queue_requests USING (id)"

CASCADE_DELETE = f"""
SELECT * FROM transaction_update_queue
WHERE id NOT IN (SELECT id FROM transaction_log WHERE created_ts < {CUTOFF})
"""

PURGE_ORDERS_WITH_LINES = """
SELECT coalesce(o_orderkey, l_orderkey) AS order_key, o_orderkey IS NOT NULL AS has_order,
       count(l_orderkey) AS line_rows
FROM orders FULL JOIN lineitem ON o_orderkey = l_orderkey
WHERE (o_orderdate < TIMESTAMP '1997-08-15') IS NOT TRUE
GROUP BY 1, 2
"""
