"""DuckDB reference queries that produce the expected results for ``queues``."""

from tablewright.queries.ledger_sql import (
    FILLED_TARGETS,
    JOB_CLOCK,
    NEW_CREATED_TS,
    NEW_PROCESSED_TS,
    PENDING,
    PENDING_IDS,
)

QUEUE_BACKFILL_RUN = f"""
SELECT id, {FILLED_TARGETS},
       CASE WHEN {PENDING} THEN 'done' END AS status, CASE WHEN {PENDING} THEN 1 END AS attempts
FROM transaction_log
"""

DRAIN_QUEUE = f"""
WITH claims AS (
    SELECT (row_number() OVER (ORDER BY id) - 1) // 5000 + 1 AS batch_no, id IN {PENDING_IDS} AS hit
    FROM transaction_update_queue WHERE status = 'pending'),
batches AS (
    SELECT batch_no, count(*) AS grabbed, count(*) FILTER (hit) AS updated FROM claims GROUP BY 1)
SELECT *, (sum(grabbed) OVER (ORDER BY batch_no))::BIGINT AS total_grabbed,
       (sum(updated) OVER (ORDER BY batch_no))::BIGINT AS total_updated
FROM batches
"""

RESUME_QUEUE_DRAIN = f"""
WITH q AS (SELECT *, status = 'pending' AS claimed FROM transaction_update_queue),
t AS (SELECT *, {NEW_CREATED_TS} AS created, {NEW_PROCESSED_TS} AS processed FROM transaction_log)
SELECT id, if(claimed, 'done', status) AS status, attempts + claimed::INT AS attempts,
       if(claimed, {JOB_CLOCK}, updated_at) AS updated_at,
       if(claimed, created, created_ts) AS created_ts,
       if(claimed, processed, processed_ts) AS processed_ts
FROM q LEFT JOIN t USING (id)
"""

BUILD_QUEUE = f"""
SELECT id, 'pending' AS status, 0 AS attempts, {JOB_CLOCK} AS created_at, {JOB_CLOCK} AS updated_at
FROM {PENDING_IDS}
"""

REFILL_QUEUE = f"""
SELECT * FROM transaction_update_queue
UNION ALL {BUILD_QUEUE} WHERE id NOT IN (SELECT id FROM transaction_update_queue)
"""

ENQUEUE_REQUESTS = """
SELECT * FROM transaction_update_queue
UNION ALL
SELECT id, coalesce(status, 'pending'), 0, requested_at, requested_at
FROM queue_requests
WHERE coalesce(status, 'pending') IN ('pending', 'done')
  AND id IN (SELECT id FROM transaction_log EXCEPT SELECT id FROM transaction_update_queue)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at, request_id) = 1
"""

CLAIM_BATCH = """
SELECT * FROM transaction_update_queue WHERE status = 'pending' ORDER BY id LIMIT 5000
"""

CLAIM_SKIPPING = """
SELECT id, ((row_number() OVER (ORDER BY id) - 1) // 5000 + 1)::INT AS worker_no, attempts
FROM transaction_update_queue
ANTI JOIN (SELECT id FROM held_rows WHERE table_name = 'transaction_update_queue') USING (id)
WHERE status = 'pending'
QUALIFY worker_no <= 4
"""

MARK_DONE = f"""
SELECT id, if(closed, 'done', status) AS status, attempts + closed::INT AS attempts, created_at,
       if(closed, {JOB_CLOCK}, updated_at) AS updated_at
FROM (SELECT *, status = 'pending' AND id IN (SELECT id FROM transaction_log WHERE NOT {PENDING})
                AS closed
      FROM transaction_update_queue)
"""

QUEUE_STATS = """
SELECT count(*) AS total_entries, count(*) FILTER (status = 'pending') AS pending_entries,
       count(*) FILTER (status = 'done') AS done_entries
FROM transaction_update_queue
"""

RECONCILE_QUEUE = f"""
WITH q AS (SELECT id, status, attempts FROM transaction_update_queue)
SELECT id, 'not_queued' AS finding, NULL::INT AS attempts FROM {PENDING_IDS} ANTI JOIN q USING (id)
UNION ALL
SELECT id, 'done_but_pending', attempts FROM q WHERE status = 'done' AND id IN {PENDING_IDS}
UNION ALL
SELECT id, 'nothing_to_do', attempts
FROM q JOIN transaction_log USING (id) WHERE status = 'pending' AND NOT {PENDING}
UNION ALL
SELECT id, 'orphan', attempts FROM q ANTI JOIN transaction_log USING (id)
"""
