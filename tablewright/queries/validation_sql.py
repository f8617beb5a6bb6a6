"""DuckDB SQL that computes the expected results of the ``validation`` queries."""

from tablewright.queries.ledger_sql import (
    EXPIRED,
    NEW_CREATED_TS,
    NEW_PROCESSED_TS,
    PENDING,
)

_PAIRS = """pairs AS (
    SELECT id, 'created' AS pair, created_at::HUGEINT AS source, epoch_us(created_ts) AS target
    FROM transaction_log
    UNION ALL SELECT id, 'processed', processed_at, epoch_us(processed_ts) FROM transaction_log)"""

BACKFILL_STATS = f"""
SELECT count(*) AS total_rows, count(*) FILTER ({PENDING}) AS backfillable_remaining,
       count(*) - count({NEW_CREATED_TS}) AS created_source_null_rows,
       count(*) - count({NEW_PROCESSED_TS}) AS processed_source_null_rows
FROM transaction_log
"""

RETENTION_STATS = f"""
SELECT count(*) AS total_rows, count(*) FILTER ({EXPIRED}) AS old_rows FROM audit_record
"""

PROGRESS_VIEWS = f"""
UNPIVOT (SELECT b.* RENAME (total_rows AS transaction_rows), r.total_rows AS audit_rows, old_rows
         FROM ({BACKFILL_STATS}) b, ({RETENTION_STATS}) r)
ON COLUMNS(*) INTO NAME metric VALUE value
"""

MAINTENANCE_CYCLE = f"""
SELECT metric, value AS value_before,
       CASE WHEN metric IN ('backfillable_remaining', 'old_rows') THEN 0
            WHEN metric = 'audit_rows' THEN (SELECT count(*) FROM audit_record WHERE NOT {EXPIRED})
            ELSE value END AS value_after
FROM ({PROGRESS_VIEWS})
"""

CHECK_CONSTRAINTS = """
SELECT 'export_null_key' AS rule, count(*) - count(id) AS violations FROM transaction_export
UNION ALL SELECT 'export_repeated_key', count(id) - count(DISTINCT id) FROM transaction_export
UNION ALL SELECT 'export_null_payload', count(*) - count(payload) FROM transaction_export
UNION ALL SELECT 'request_null_key', count(*) - count(id) FROM queue_requests
UNION ALL SELECT 'request_bad_status', count(*) FROM queue_requests
          WHERE status NOT IN ('pending', 'done')
UNION ALL SELECT 'request_orphan', count(id) FROM queue_requests
          ANTI JOIN transaction_log USING (id)
UNION ALL SELECT 'queue_orphan_in_export', count(*) FROM transaction_update_queue
          ANTI JOIN transaction_export USING (id)
"""

CHECK_EPOCH_UNITS = f"""
WITH {_PAIRS}
SELECT pair,
       CASE WHEN source IS NULL THEN 'missing'
            WHEN length(abs(source)::VARCHAR) <= 11 THEN 'seconds'
            WHEN length(abs(source)::VARCHAR) <= 14 THEN 'milliseconds'
            WHEN length(abs(source)::VARCHAR) <= 17 THEN 'microseconds'
            ELSE 'nanoseconds' END AS unit,
       count(*) AS row_count, count(target) AS filled_rows,
       count(*) FILTER (source <> target) AS disagreeing_rows
FROM pairs GROUP BY ALL
"""

CHECK_ZONE_OFFSETS = f"""
WITH {_PAIRS}
SELECT pair, minutes::INT AS offset_minutes, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id
FROM pairs JOIN generate_series(-840, 840, 15) zones(minutes)
  ON target - source = minutes * 60000000
WHERE minutes <> 0 GROUP BY ALL
"""

AUDIT_CHANGE = f"""
WITH a AS (
    SELECT * FROM transaction_export WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1),
b AS (
    SELECT *, {PENDING} AS pending, {NEW_CREATED_TS} AS created, {NEW_PROCESSED_TS} AS processed
    FROM transaction_log),
compared AS (
    SELECT coalesce(a.id, b.id) AS id, a.id IS NULL AS lost, b.id IS NULL AS added, pending,
           (a.created_at IS DISTINCT FROM b.created_at)::INT
               + (a.processed_at IS DISTINCT FROM b.processed_at)::INT
               + (a.payload IS DISTINCT FROM b.payload)::INT AS others,
           a.created_ts IS DISTINCT FROM b.created_ts AS created_moved,
           a.processed_ts IS DISTINCT FROM b.processed_ts AS processed_moved,
           a.created_ts IS NOT DISTINCT FROM created AS created_right,
           a.processed_ts IS NOT DISTINCT FROM processed AS processed_right,
           others + created_moved::INT + processed_moved::INT AS moved
    FROM a FULL JOIN b ON a.id = b.id)
SELECT id,
       CASE WHEN lost THEN 'deleted' WHEN added THEN 'inserted'
            WHEN NOT pending THEN if(moved = 0, 'unchanged', 'wrongly_touched')
            WHEN others = 0 AND created_right AND processed_right THEN 'filled'
            WHEN others = 0 AND (created_right OR NOT created_moved)
                 AND (processed_right OR NOT processed_moved) THEN 'still_pending'
            ELSE 'wrongly_valued' END AS verdict,
       if(lost OR added, NULL, moved) AS changed_columns
FROM compared
"""

CHECK_IDEMPOTENCE = f"""
SELECT count(*) AS matched, 0::BIGINT AS still_matching, 0::BIGINT AS unaltered,
       0::BIGINT AS overwritten
FROM transaction_log WHERE {PENDING}
"""

AUDIT_PURGE = f"""
SELECT CASE WHEN NOT {EXPIRED} THEN 'unchanged'
            WHEN audit_record_id IN (
                SELECT audit_record_id FROM held_rows WHERE table_name = 'audit_record')
            THEN 'left_behind' ELSE 'deleted' END AS verdict,
       count(*) AS row_count
FROM audit_record GROUP BY 1
"""
