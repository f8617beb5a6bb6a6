"""DuckDB SQL queries that define the expected results for ``backfills``."""

from tablewright.queries.ledger_sql import (
    FILLED_COLUMNS,
    FILLED_TARGETS,
    LAST_VALID_LINES,
    NEW_CREATED_TS,
    NEW_PROCESSED_TS,
    PENDING,
    PENDING_IDS,
    id_ranges_with_counts,
)

_BATCHES = id_ranges_with_counts(PENDING_IDS, 5000)
_FIRST_HALF = f"""
    planned AS {_BATCHES},
    first_half AS (SELECT * FROM planned WHERE batch_no <= (SELECT count(*) // 2 FROM planned)),
    left_over AS (SELECT id FROM {PENDING_IDS} ANTI JOIN first_half ON id BETWEEN from_id AND to_id)
"""

GENERATED_BACKFILL_RUN = f"""
SELECT {FILLED_COLUMNS},
       CASE WHEN {PENDING} THEN (id - (SELECT min(id) FROM {PENDING_IDS})) // 5000 + 1 END
           AS batch_no
FROM transaction_log
"""

BACKFILL_BY_RANGE = f"""
SELECT batch_no, from_id, to_id, n AS updated,
       (sum(n) OVER (ORDER BY batch_no))::BIGINT AS total_updated
FROM {_BATCHES}
"""

APPLY_EDITED_MANIFEST = f"""
WITH owners AS (
    SELECT id, min(batch_no) AS batch_no
    FROM {PENDING_IDS} JOIN edited_manifest ON id BETWEEN from_id AND to_id GROUP BY id)
SELECT batch_no, from_id, to_id, count(id) AS updated,
       (sum(count(id)) OVER (ORDER BY batch_no))::BIGINT AS total_updated
FROM edited_manifest LEFT JOIN owners USING (batch_no)
GROUP BY batch_no, from_id, to_id
"""

BACKFILL_STOP_ON_ERROR = f"""
WITH planned AS {_BATCHES},
failure AS (
    SELECT min(batch_no) AS failed_no
    FROM planned JOIN held_rows ON id BETWEEN from_id AND to_id
    WHERE table_name = 'transaction_log' AND id IN {PENDING_IDS})
SELECT batch_no, from_id, to_id,
       CASE WHEN batch_no = failed_no THEN 'failed' WHEN batch_no > failed_no THEN 'not_run'
            ELSE 'committed' END AS outcome,
       if(outcome = 'committed', n, 0) AS updated, n - updated AS still_pending
FROM planned, failure
"""

BACKFILL_STOP_ON_DRIFT = f"""
WITH {_FIRST_HALF},
after_merge AS (
    SELECT id FROM left_over ANTI JOIN {LAST_VALID_LINES} USING (id)
    UNION ALL SELECT id FROM {LAST_VALID_LINES} WHERE {PENDING}),
second_half AS (
    SELECT p.*, count(id) AS found
    FROM (FROM planned ANTI JOIN first_half USING (batch_no)) p
    LEFT JOIN after_merge ON id BETWEEN from_id AND to_id GROUP BY ALL),
reached AS (
    FROM second_half
    QUALIFY batch_no <= coalesce(min(batch_no) FILTER (found <> n) OVER (), batch_no)),
unfilled AS (
    FROM after_merge ANTI JOIN (FROM reached WHERE found = n) ON id BETWEEN from_id AND to_id)
SELECT 1 AS run_no, batch_no, from_id, to_id, n AS expected_rows, n AS found_rows,
       'committed' AS outcome FROM first_half
UNION ALL SELECT 1, *, if(found = n, 'committed', 'stopped') FROM reached
UNION ALL SELECT 2, *, n, 'committed' FROM {id_ranges_with_counts("unfilled", 5000)}
"""

RESUME_BACKFILL = f"""
WITH {_FIRST_HALF}
SELECT 1 AS run_no, batch_no, from_id, to_id, n AS updated FROM first_half
UNION ALL SELECT 2, * FROM {id_ranges_with_counts("left_over", 2500)}
"""

RESUME_FROM_TRIMMED_PLAN = f"""
SELECT if(batch_no <= count(*) OVER () // 2, 1, 2) AS run_no, batch_no, from_id, to_id, n AS updated
FROM {_BATCHES}
"""

BATCH_TIMEOUT_STOP = f"""
WITH planned AS {_BATCHES},
priced AS (SELECT id, row_us FROM {PENDING_IDS} ASOF JOIN range_costs ON id >= from_id),
overrunning AS (
    SELECT batch_no FROM planned JOIN priced ON id BETWEEN from_id AND to_id
    GROUP BY batch_no HAVING sum(greatest(row_us, 0)) > 600000000),
cancelled AS (FROM planned WHERE batch_no = (SELECT min(batch_no) FROM overrunning)),
left_over AS (SELECT id FROM {PENDING_IDS} JOIN cancelled ON id >= from_id)
SELECT 1 AS run_no, batch_no, from_id, to_id, 'committed' AS outcome, n AS updated
FROM planned p WHERE NOT EXISTS (FROM cancelled c WHERE c.batch_no <= p.batch_no)
UNION ALL SELECT 1, batch_no, from_id, to_id, 'cancelled', 0 FROM cancelled
UNION ALL
SELECT 2, batch_no, from_id, to_id, 'committed', n FROM {id_ranges_with_counts("left_over", 5000)}
"""

BACKFILL_TIMESTAMPS = f"SELECT {FILLED_COLUMNS} FROM transaction_log"

SCAN_PENDING = f"""
SELECT id, created_at, processed_at,
       created_ts IS NULL AND created_at IS NOT NULL AS needs_created,
       processed_ts IS NULL AND processed_at IS NOT NULL AS needs_processed
FROM transaction_log WHERE {PENDING}
"""

UPDATE_WHERE = """
SELECT *, false AS changed FROM transaction_log WHERE (processed_at < created_at) IS NOT TRUE
UNION ALL
SELECT id, processed_at, created_at, processed_ts, created_ts, payload, true
FROM transaction_log WHERE processed_at < created_at
"""

UPDATE_FROM_KEYS = f"""
SELECT id, {FILLED_TARGETS}
FROM transaction_log WHERE {PENDING} AND id IN (SELECT id FROM queue_requests)
"""

SNAPSHOT_KEYS = f"""
SELECT id, {FILLED_TARGETS} FROM transaction_log WHERE {PENDING} ORDER BY id LIMIT 10
"""

GUARDED_BACKFILL = f"""
SELECT id, created_ts, processed_ts, {PENDING} AS quarantined
FROM (SELECT id, created_at, processed_at,
             if(created_at BETWEEN 100000000000000 AND 99999999999999999,
                {NEW_CREATED_TS}, created_ts) AS created_ts,
             if(processed_at BETWEEN 100000000000000 AND 99999999999999999,
                {NEW_PROCESSED_TS}, processed_ts) AS processed_ts
      FROM transaction_log)
"""

BACKFILL_WALL_CLOCK = f"""
SELECT id, timezone('Europe/Berlin', {NEW_CREATED_TS}) AS created_local,
       timezone('Europe/Berlin', {NEW_PROCESSED_TS}) AS processed_local
FROM transaction_log
"""

BACKUP_AND_ROLL_BACK = f"""
SELECT id, {NEW_CREATED_TS} AS changed_created_ts, {NEW_PROCESSED_TS} AS changed_processed_ts,
       created_ts AS restored_created_ts, processed_ts AS restored_processed_ts
FROM transaction_log WHERE {PENDING}
"""
