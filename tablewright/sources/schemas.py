"""Explicit schemas for the library's source tables. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Source:
    """A Parquet table stored as ``<name>.parquet`` (a file or a folder) in a data folder."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


TRANSACTION_LOG = Source(
    "transaction_log",
    """id bigint, created_at bigint, processed_at bigint, created_ts timestamp_ltz,
    processed_ts timestamp_ltz, payload string""",
)
AUDIT_RECORD = Source(
    "audit_record", "audit_record_id bigint, created_at timestamp_ltz, payload string"
)
UPDATE_QUEUE = Source(
    "transaction_update_queue",
    "id bigint, status string, attempts int, created_at timestamp_ltz, updated_at timestamp_ltz",
)
TRANSACTION_EXPORT = Source(
    "transaction_export", f"line_id bigint, {TRANSACTION_LOG.schema}"
)
QUEUE_REQUESTS = Source(
    "queue_requests",
    "request_id bigint, id bigint, status string, requested_at timestamp_ltz",
)
HELD_ROWS = Source(
    "held_rows",
    "pid bigint, table_name string, id bigint, audit_record_id bigint, released_at timestamp_ltz",
)
EDITED_MANIFEST = Source(
    "edited_manifest", "batch_no bigint, from_id bigint, to_id bigint"
)
RANGE_COSTS = Source("range_costs", "from_id bigint, row_us bigint")
SERVER_METRICS = Source(
    "server_metrics",
    """reading_id bigint, server_id bigint, sampled_at timestamp_ltz, replication_lag_ms bigint,
    app_latency_ms bigint""",
)
RUN_LOG = Source(
    "run_log",
    """run_id string, batch_no bigint, server_id bigint, table_name string, operation string,
    resumes_run_id string, batch_size bigint, from_id bigint, to_id bigint, expected_rows bigint,
    changed_rows bigint, outcome string, started_at timestamp_ltz, finished_at timestamp_ltz""",
)
RUN_LOG_LINES = Source("run_log_lines", "log_id bigint, line_no bigint, line string")

_SNAPSHOT = "snapshot_id bigint, server_id bigint, snapshot_ts timestamp_ltz"

SESSION_SNAPSHOTS = Source(
    "session_snapshots",
    f"""{_SNAPSHOT}, pid bigint, datid bigint, datname string, usename string,
    application_name string, client_addr string, state string, wait_event_type string,
    wait_event string, xact_start timestamp_ltz, query_start timestamp_ltz, query_text string""",
)
LOCK_SNAPSHOTS = Source(
    "lock_snapshots",
    f"""{_SNAPSHOT}, pid bigint, locktype string, datid bigint, relation string, xid bigint,
    lock_mode string, is_granted boolean""",
)
TABLE_STAT_SNAPSHOTS = Source(
    "table_stat_snapshots",
    f"""{_SNAPSHOT}, schemaname string, relname string, n_live_tup bigint, n_dead_tup bigint,
    vacuum_count bigint, autovacuum_count bigint, analyze_count bigint, autoanalyze_count bigint,
    last_vacuum timestamp_ltz, last_autovacuum timestamp_ltz, last_analyze timestamp_ltz,
    last_autoanalyze timestamp_ltz""",
)

ORDERS = Source(
    "orders",
    """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
    o_orderdate timestamp_ntz, o_orderpriority string""",
)
LINEITEM = Source(
    "lineitem",
    """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
    l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
    l_linestatus string, l_shipdate timestamp_ntz""",
)
