"""DuckDB reference queries that produce the expected results for ``planning``."""

from tablewright.queries.ledger_sql import (
    CUTOFF,
    EXPIRED,
    PENDING,
    PENDING_IDS,
    id_ranges_with_counts,
    id_ranges,
    utc_date,
)

RANGE_MANIFEST = f"""
SELECT batch_no, from_id, to_id, n AS expected_rows FROM {id_ranges_with_counts(PENDING_IDS, 5000)}
"""

BALANCED_RANGE_MANIFEST = f"""
WITH batches AS (
    SELECT batch_no, min(id) AS from_id, max(id) AS to_id, count(*) AS pending_rows
    FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 5000 + 1 AS batch_no
          FROM {PENDING_IDS})
    GROUP BY batch_no)
SELECT batches.*, count(*) AS rows_in_range
FROM batches JOIN transaction_log ON id BETWEEN from_id AND to_id GROUP BY ALL
"""

DELETE_MANIFEST = f"""
SELECT n + 1 AS batch_no, n * 5000 AS offset_no, 5000::BIGINT AS batch_size, {CUTOFF} AS cutoff
FROM (SELECT unnest(range(greatest((count(*) + 4999) // 5000, 1))) AS n
      FROM audit_record WHERE {EXPIRED})
"""

REVIEW_MANIFEST = f"""
WITH reaches AS (
    SELECT batch_no, max(to_id) OVER (
        ORDER BY from_id, batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM edited_manifest WHERE from_id <= to_id)
SELECT batch_no,
       CASE WHEN from_id IS NULL OR to_id IS NULL THEN 'null_bound'
            WHEN from_id > to_id THEN 'inverted'
            WHEN from_id <= reach THEN 'overlap'
            WHEN from_id::HUGEINT - reach > 1 THEN 'gap_before' ELSE 'ok' END AS verdict,
       count(id) AS pending_rows
FROM edited_manifest LEFT JOIN reaches USING (batch_no)
LEFT JOIN {PENDING_IDS} ON id BETWEEN from_id AND to_id
GROUP BY ALL
"""

MANIFEST_COVERAGE_HOLES = f"""
WITH missed AS (
    SELECT id, (SELECT count(*) FROM edited_manifest WHERE from_id <= to_id AND to_id < id) AS hole
    FROM {PENDING_IDS} ANTI JOIN edited_manifest ON id BETWEEN from_id AND to_id)
SELECT min(id) AS from_id, max(id) AS to_id, count(*) AS pending_rows FROM missed GROUP BY hole
"""

KEY_DISTRIBUTION = f"""
SELECT from_id, to_id, count(id) AS total_rows, count(*) FILTER ({PENDING}) AS pending_rows,
       min(id) AS min_id, max(id) AS max_id
FROM {id_ranges("transaction_log", 5000)} LEFT JOIN transaction_log ON id BETWEEN from_id AND to_id
GROUP BY ALL
"""

RETENTION_CUTOFF_PREVIEW = f"""
WITH days AS (
    SELECT {utc_date("created_at")} + 1 AS cutoff_day, count(*) AS n, sum(strlen(payload)) AS bytes
    FROM audit_record GROUP BY 1)
SELECT cutoff_day, (sum(n) OVER (ORDER BY cutoff_day))::BIGINT AS rows_deleted,
       (sum(bytes) OVER (ORDER BY cutoff_day))::BIGINT AS bytes_deleted,
       (sum(n) OVER ())::BIGINT - rows_deleted AS rows_kept,
       rows_deleted > rows_kept AS prefer_rebuild
FROM days
"""

DRY_RUN_UPDATE = f"""
SELECT min(id) AS from_id, min(id) + 4999 AS to_id, count(*) AS rows_in_range,
       count(*) FILTER ({PENDING}) AS rows_matched, count(*) FILTER (NOT {PENDING}) AS rows_filtered
FROM transaction_log WHERE id < (SELECT min(id) + 5000 FROM transaction_log)
"""

DRY_RUN_DELETE = f"""
SELECT 5000::BIGINT AS batch_size, count(*) AS rows_selected,
       epoch_us(min(created_at)) AS oldest_us, epoch_us(max(created_at)) AS newest_us
FROM (SELECT created_at FROM audit_record WHERE {EXPIRED} ORDER BY created_at LIMIT 5000)
"""
