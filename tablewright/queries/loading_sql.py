"""DuckDB reference queries that produce the expected results for ``loading``."""

from tablewright.queries.ledger_sql import (
    EXPIRED,
    LAST_VALID_LINES,
    PENDING,
    TRANSACTION_COLUMNS,
    VALID_LINES,
)

RESET_AND_LOAD_TABLES = f"""
SELECT 'transaction_log' AS table_name, count(*) AS total_rows, min(id) AS min_key,
       max(id) AS max_key, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER ({PENDING}) AS rows_to_change
FROM transaction_log
UNION ALL
SELECT 'audit_record', count(*), min(audit_record_id), max(audit_record_id),
       coalesce(sum(strlen(payload)), 0)::BIGINT, count(*) FILTER ({EXPIRED})
FROM audit_record
"""

SEED_TRANSACTION_TABLE = """
WITH times AS (
    SELECT id, TIMESTAMPTZ '2026-01-01 00:00:00+00' + to_seconds(id) AS created,
           created + INTERVAL 60 SECOND AS processed
    FROM (SELECT row_number() OVER () AS id FROM transaction_log))
SELECT id, if(id % 17 = 0, NULL, epoch_us(created)) AS created_at,
       if(id % 19 = 0, NULL, epoch_us(processed)) AS processed_at,
       if(id % 17 = 0 OR id % 2 = 0, NULL, created) AS created_ts,
       if(id % 19 = 0 OR id % 3 = 0, NULL, processed) AS processed_ts,
       repeat('x', 100) AS payload
FROM times
"""

SEED_AUDIT_TABLE = """
SELECT n AS audit_record_id,
       if(n <= old, '2026-03-01 00:00:00+00', '2026-04-15 00:00:00+00')::TIMESTAMPTZ + to_seconds(n)
           AS created_at,
       repeat('a', 120) AS payload
FROM (SELECT row_number() OVER () AS n, count(*) OVER () * 2 // 5 AS old FROM audit_record)
"""

LOAD_EXPORT_WITH_QUARANTINE = """
SELECT line_id, id,
       CASE WHEN id IS NULL THEN 'null_id' WHEN payload IS NULL THEN 'null_payload'
            WHEN count(payload) OVER (PARTITION BY id ORDER BY line_id) > 1 THEN 'repeated_id'
            ELSE 'loaded' END AS verdict
FROM transaction_export
"""

INSERT_MISSING = f"""
SELECT *, false AS inserted FROM transaction_log
UNION ALL
SELECT {TRANSACTION_COLUMNS}, true FROM {VALID_LINES} ANTI JOIN transaction_log USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1
"""

RESTORE_FROM_EXPORT = f"""
WITH different AS (
    SELECT {TRANSACTION_COLUMNS} FROM {LAST_VALID_LINES} EXCEPT SELECT * FROM transaction_log)
SELECT *, 'kept' AS action FROM transaction_log ANTI JOIN different USING (id)
UNION ALL
SELECT *, if(id IN (SELECT id FROM transaction_log), 'replaced', 'inserted') FROM different
"""
