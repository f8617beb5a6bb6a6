"""SQL fragments shared by the DuckDB reference queries."""

CUTOFF = "TIMESTAMPTZ '2026-04-07 00:00:00+00'"
JOB_CLOCK = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

PENDING = """(created_ts IS NULL AND created_at IS NOT NULL
    OR processed_ts IS NULL AND processed_at IS NOT NULL)"""
EXPIRED = f"(created_at < {CUTOFF})"

NEW_CREATED_TS = "coalesce(created_ts, make_timestamptz(created_at))"
NEW_PROCESSED_TS = "coalesce(processed_ts, make_timestamptz(processed_at))"
FILLED_TARGETS = f"{NEW_CREATED_TS} AS created_ts, {NEW_PROCESSED_TS} AS processed_ts"

TRANSACTION_COLUMNS = "id, created_at, processed_at, created_ts, processed_ts, payload"
FILLED_COLUMNS = f"id, created_at, processed_at, {FILLED_TARGETS}, payload"

PENDING_IDS = f"(SELECT id FROM transaction_log WHERE {PENDING})"
VALID_LINES = (
    "(SELECT * FROM transaction_export WHERE id IS NOT NULL AND payload IS NOT NULL)"
)
LAST_VALID_LINES = f"""(SELECT * FROM {VALID_LINES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1)"""


def id_ranges(relation: str, width: int) -> str:
    """Build a subquery of consecutive ranges starting at the min id and capped at the max id."""
    return f"""(
        SELECT (from_id - lo) // {width} + 1 AS batch_no, from_id,
               least(from_id::HUGEINT + {width - 1}, hi)::BIGINT AS to_id
        FROM (SELECT unnest(generate_series(lo, hi, {width})) AS from_id, lo, hi
              FROM (SELECT min(id) AS lo, max(id) AS hi FROM {relation})))"""


def id_ranges_with_counts(relation: str, width: int) -> str:
    """Build a subquery of ``id_ranges`` with the id count ``n`` for each range."""
    return f"""(
        SELECT batch_no, from_id, to_id, count(id) AS n
        FROM {id_ranges(relation, width)} r LEFT JOIN {relation} i ON id BETWEEN from_id AND to_id
        GROUP BY ALL)"""


def utc_date(timestamp_expr: str) -> str:
    """Build a SQL expression for a timestamp's UTC date, independent of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"
