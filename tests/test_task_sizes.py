"""Test that the rows sorted, grouped or joined per task stay bounded as tables grow."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    lpad,
    nullif,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tablewright import StoredTable, Workspace, load_table
from tablewright.errors import ConstraintViolation
from tablewright.jobs import backups, bulk_retention, purge
from tablewright.queries.catalog import all_queries
from tablewright.queries.ledger import AUDIT_KEY, AUDIT_LAYOUT, AUDIT_TIME, CUTOFF
from tablewright.reports.constraints import enforce_constraints
from tablewright.settings import MAX_BROADCAST_KEYS, ROWS_PER_FILE
from tablewright.sources.seeds import generate_audit
from tablewright.storage import sizing, upkeep
from tablewright.storage.layouts import Periods
from tests.support.tables import (
    NOW,
    executed_plan,
    collect_rows,
    new_session,
    no_pause_options,
    collect_values,
)

FILE_ROWS = 500

# Range partition bounds are sampled, so task sizes are only roughly equal.
MAX_TASK_ROWS = 2 * FILE_ROWS

MONTH_PARTITIONED_QUERIES = [
    "seed_audit_table",
    "analyze_tables",
    "clean_up_after_purge",
    "drop_expired_partitions",
    "generated_purge_run",
    "leftover_storage_report",
    "maintenance_cycle",
    "progress_views",
    "purge_and_restore",
    "purge_expired",
    "purge_paused_by_health",
    "purge_skipping_held",
    "purge_until_complete",
    "rebuild_and_swap",
    "recover_killed_run",
    "reset_and_load_tables",
    "resume_purge",
    "table_size_profile",
]


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a session with a small target file size and too few shuffle and scan partitions."""
    low_parallelism_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.maxPartitionNum": "1",
    }
    return new_session(
        spark, low_parallelism_conf | {ROWS_PER_FILE.name: str(FILE_ROWS)}
    )


@pytest.fixture
def sorted_rows(monkeypatch) -> list[int]:
    """Record per-task row counts for sorts when writing a time-partitioned table."""
    row_counts, original_sort = [], Periods.sort

    def spy_sort(layout, df):
        row_counts.extend(task_sizes(df))
        return original_sort(layout, df)

    monkeypatch.setattr(Periods, "sort", spy_sort)
    return row_counts


@pytest.fixture
def grouped_rows(spark, monkeypatch) -> list[int]:
    """Record per-task input row counts when grouping by the audit key."""
    df_class = type(spark.range(0))
    row_counts = []
    original_group_by = df_class.groupBy

    def spy_group_by(df, *columns):
        if any(isinstance(column, str) and column == AUDIT_KEY for column in columns):
            row_counts.extend(task_sizes(df))
        return original_group_by(df, *columns)

    monkeypatch.setattr(df_class, "groupBy", spy_group_by)
    return row_counts


@pytest.fixture
def joined_rows(session, monkeypatch) -> list[int]:
    """Record per-task output row counts for joins with too many keys to broadcast."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_KEYS.name, "100")
    df_class = type(session.range(0))
    row_counts, original_join = [], df_class.join

    def spy_join(df, other, on=None, how=None):
        joined_df = original_join(df, other, on, how)
        if AUDIT_KEY in df.columns and AUDIT_KEY in other.columns:
            row_counts.extend(task_sizes(joined_df))
        return joined_df

    monkeypatch.setattr(df_class, "join", spy_join)
    return row_counts


def task_sizes(df: DataFrame) -> list[int]:
    return collect_values(df.groupBy(spark_partition_id()).count(), "count")


def create_april_audit_table(session: SparkSession) -> StoredTable:
    """Create a table of 6000 audit records one second apart; the first 3000 are expired."""
    timestamp_col = timestamp_seconds(col(AUDIT_KEY) - 3001 + int(CUTOFF.timestamp()))
    audit_df = generate_audit(session, 6000).withColumn(AUDIT_TIME, timestamp_col)
    return load_table(Workspace(session), "records", audit_df, AUDIT_LAYOUT)


def make_even_keys(session: SparkSession) -> DataFrame:
    """Return the April audit table's even keys, a null and some unmatched keys, each twice."""
    keys_df = session.range(0, 6100, 2).select(nullif("id", lit(0)).alias(AUDIT_KEY))
    return keys_df.union(keys_df)


@pytest.mark.parametrize("name", MONTH_PARTITIONED_QUERIES)
def test_month_partitioned_queries_bound_sort_task_size(
    session, folders, sorted_rows, name
):
    all_queries()[name](session, folders["awkward"])
    assert sum(sorted_rows) > 2 * MAX_TASK_ROWS
    assert max(sorted_rows) <= MAX_TASK_ROWS


@pytest.mark.parametrize("files_per_core", [2, 6])
def test_generated_task_size_matches_rows_per_file(session, files_per_core):
    num_files = files_per_core * session.sparkContext.defaultParallelism
    assert (
        task_sizes(generate_audit(session, num_files * FILE_ROWS))
        == [FILE_ROWS] * num_files
    )


def test_wide_records_are_generated_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TEXT_BYTES_PER_FILE", 10_000)
    assert task_sizes(generate_audit(spark, 300, payload_bytes=1000)) == [10] * 30


@pytest.mark.parametrize("rows", [3000, 12_000])
def test_identical_timestamps_do_not_cause_partition_skew(session, rows):
    audit_df = generate_audit(session, rows).withColumn(AUDIT_TIME, lit(CUTOFF))
    row_counts = task_sizes(AUDIT_LAYOUT.arrange(audit_df))
    assert sum(row_counts) == rows
    assert max(row_counts) <= MAX_TASK_ROWS


def test_wide_records_are_repartitioned_across_more_tasks(session, monkeypatch):
    audit_df = generate_audit(session, 300, payload_bytes=1000).withColumnRenamed(
        "payload", "a.b"
    )
    monkeypatch.setattr(sizing, "TEXT_BYTES_PER_FILE", 30_000)
    assert len(task_sizes(AUDIT_LAYOUT.arrange(audit_df))) == 10


def test_clustering_bounds_file_size(session):
    audit_df = generate_audit(session, 6000)
    clustered_df = upkeep.cluster_table(
        audit_df, [AUDIT_TIME, AUDIT_KEY], Workspace(session), "records"
    )
    row_counts = collect_values(
        clustered_df.groupBy("_metadata.file_name").count(), "count"
    )
    assert sum(row_counts) == 6000
    assert max(row_counts) <= MAX_TASK_ROWS


def test_cutoff_month_rewrite_bounds_task_size(session, sorted_rows):
    table = create_april_audit_table(session)
    bulk_retention.expire_months(table, CUTOFF)
    assert collect_values(table.read(), AUDIT_KEY) == list(range(3001, 6001))
    assert max(sorted_rows) <= MAX_TASK_ROWS


@pytest.mark.parametrize("rows", [0, 3000])
def test_small_partitions_are_not_reshuffled(session, rows):
    audit_df = generate_audit(session, rows)
    assert AUDIT_LAYOUT.arrange_if_crowded(audit_df) is audit_df


def test_purge_bounds_ranking_and_rewrite_task_size(session, sorted_rows):
    table = create_april_audit_table(session)
    run = purge.purge_expired(table, AUDIT_TIME, CUTOFF, no_pause_options(1100))
    assert collect_values(run.report(), "last_key") == [1100, 2200, 3000]
    assert collect_values(table.read(), AUDIT_KEY) == list(range(3001, 6001))
    assert (
        max(collect_values(run.doomed.blocks.groupBy("_block").count(), "count"))
        <= MAX_TASK_ROWS
    )
    assert max(sorted_rows) <= MAX_TASK_ROWS


def test_storage_report_bounds_aggregation_task_size(session, grouped_rows):
    table = create_april_audit_table(session)
    bulk_retention.expire_months(table, CUTOFF)
    report_df, _ = upkeep.storage_report(table, "payload", by=lit("all"))
    assert collect_rows(report_df, "live_rows", "purged_rows") == [(3000, 3000)]
    assert max(grouped_rows) <= MAX_TASK_ROWS


def test_table_rebuild_bounds_task_size(session, sorted_rows):
    keep_condition = col(AUDIT_KEY) > 1000
    rebuilt_table = bulk_retention.rebuild_and_swap(
        create_april_audit_table(session), "current", keep_condition
    )
    assert collect_values(rebuilt_table.read(), AUDIT_KEY) == list(range(1001, 6001))
    assert max(sorted_rows) <= MAX_TASK_ROWS


def test_duplicate_key_check_bounds_task_size(session, grouped_rows):
    keys_df = session.range(6000, numPartitions=1).select(
        (col("id") % 5997).alias(AUDIT_KEY)
    )
    with pytest.raises(ConstraintViolation, match=f"'repeated_{AUDIT_KEY}': 3}}"):
        enforce_constraints(keys_df, "records", AUDIT_KEY)
    assert max(grouped_rows) <= MAX_TASK_ROWS


def test_purge_skipping_held_records_bounds_task_size(session, joined_rows):
    table = create_april_audit_table(session)
    run = purge.purge_expired(
        table, AUDIT_TIME, CUTOFF, no_pause_options(1000), make_even_keys(session)
    )
    assert collect_values(run.report(), "last_key") == [1999, 2999]
    assert collect_values(table.read(), AUDIT_KEY) == [
        *range(2, 3001, 2),
        *range(3001, 6001),
    ]
    assert max(joined_rows) <= FILE_ROWS


@pytest.mark.parametrize(("key_bytes", "broadcast"), [(10, True), (200_000, False)])
def test_small_key_set_is_broadcast_unless_keys_are_wide(session, key_bytes, broadcast):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys_df = session.range(100).select(
        lpad(col("id").cast("string"), key_bytes, "0").alias("k")
    )
    df = session.range(3000).select(col("id").cast("string").alias("k"))
    plan = executed_plan(
        df.join(sizing.broadcast_or_repartition(keys_df, df, ["k"]), "k", "anti")
    )
    assert ("BroadcastHashJoin" in plan, "hashpartitioning" in plan) == (
        broadcast,
        not broadcast,
    )


def test_purge_pass_assignment_bounds_task_size(session, joined_rows):
    table = create_april_audit_table(session)
    released_at = when(
        col(AUDIT_KEY) > 1000, timestamp_seconds(lit(NOW.timestamp() + 90))
    )
    holds_df = make_even_keys(session).withColumn("released_at", released_at)
    run = purge.RepeatedPurge(
        table, AUDIT_TIME, CUTOFF, holds_df, NOW, no_pause_options(1000)
    ).execute()
    assert collect_rows(run.report()) == [(1, 1500, 1500), (3, 1000, 500)]
    assert collect_values(table.read(), AUDIT_KEY) == [
        *range(2, 1001, 2),
        *range(3001, 6001),
    ]
    assert max(joined_rows) <= FILE_ROWS


def test_remaining_row_count_after_partial_purge_bounds_task_size(session, joined_rows):
    run = purge.Purge(
        create_april_audit_table(session), AUDIT_TIME, CUTOFF, no_pause_options(1100)
    ).execute(up_to=1)
    batches = collect_rows(run.remaining(), "last_key", "still_stored")
    assert batches == [(1100, 0), (2200, 1100), (3000, 800)]
    assert max(joined_rows) <= FILE_ROWS


def test_restoring_deleted_rows_bounds_task_size(session, joined_rows):
    table = create_april_audit_table(session)
    original_rows = collect_rows(table.read())
    backup = backups.backup_rows(table, col(AUDIT_KEY) <= 4000)
    bulk_retention.expire_months(table, CUTOFF)
    assert [backups.restore_deleted_rows(table, backup) for _ in range(2)] == [3000, 0]
    assert collect_rows(table.read()) == original_rows
    assert max(joined_rows) <= FILE_ROWS
