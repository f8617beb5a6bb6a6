"""Helpers for creating and inspecting small test tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from tablewright import KeyRanges, RunOptions, StoredTable, Workspace, load_table
from tablewright.queries.ledger import AUDIT_LAYOUT
from tablewright.sources.schemas import AUDIT_RECORD
from tablewright.sources.seeds import generate_transactions
from tests.support.awkward import arrow_table

FOUR_RANGES = KeyRanges("id", shift=6, ranges=4, buckets=2)
NOW = datetime(2026, 7, 1, tzinfo=UTC)
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(arrow_table(schema, rows))


def collect_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = rows.select(*(columns or rows.columns))
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def collect_values(rows: DataFrame, column: str) -> list:
    """Collect a single column as a sorted list."""
    return [value for (value,) in collect_rows(rows, column)]


def new_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session with the given config on the same cluster and catalog."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def simulate_catalog_loss(workspace: Workspace) -> Workspace:
    """Simulate a process restart by dropping the namespace and reopening the workspace's files."""
    workspace.spark.sql(f"DROP DATABASE {workspace.namespace} CASCADE")
    return Workspace.at(workspace.spark.newSession(), workspace.home)


def no_pause_options(batch_size: int, **options) -> RunOptions:
    """Create run options with no pause between batches."""
    return RunOptions(batch_size, pause_seconds=0, **options)


def create_small_transactions_table(
    workspace: Workspace, rows: int = 250
) -> StoredTable:
    """Create a table of generated transactions with four partitions of 64 IDs each."""
    transactions_df = generate_transactions(workspace.spark, rows, payload_bytes=3)
    return load_table(workspace, "transactions", transactions_df, FOUR_RANGES)


def create_daily_audit_table(workspace: Workspace) -> StoredTable:
    """Create an audit table with two records per day for 2026's first 150 days, IDs descending."""
    rows = [(299 - n, NEW_YEAR + timedelta(days=n // 2), "x") for n in range(300)]
    records_df = make_df(workspace.spark, AUDIT_RECORD.schema, rows)
    return load_table(workspace, "records", records_df, AUDIT_LAYOUT)


def files_by_partition(table: StoredTable) -> dict[int, set[str]]:
    """Return the data file paths for each partition."""
    files_df = (
        table.spark.table(table.name)
        .groupBy("part")
        .agg(collect_set("_metadata.file_path"))
    )
    return {partition: set(paths) for partition, paths in files_df.collect()}


def executed_plan(rows: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    rows.collect()
    return physical_plan(rows)


def physical_plan(rows: DataFrame) -> str:
    """Return a query's current physical plan without executing it."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
