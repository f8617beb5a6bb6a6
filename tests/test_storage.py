"""Tests for table storage: partition overwrites, rollback on failure and file cleanup."""

import os
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tablewright import KeyRanges, Months, Workspace, load_table, open_table
from tablewright.errors import ConcurrentWrite, ConstraintViolation, MaintenanceError
from tablewright.jobs.writes import update_listed
from tablewright.queries import ledger
from tablewright.settings import ROWS_PER_FILE
from tablewright.sources.schemas import AUDIT_RECORD
from tablewright.sources.seeds import generate_audit, generate_transactions
from tablewright.storage.folders import Folder, shared_folder, unique_name
from tablewright.storage.layouts import FILES_PER_RANGE, Layout
from tablewright.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    passing_scratch,
)
from tablewright.storage.upkeep import (
    StaleFileCleaner,
    clean_up,
    compact,
    read_all_data_files,
    storage_report,
    superseded_folders,
    table_size_profile,
)
from tests.support.tables import (
    FOUR_RANGES,
    files_by_partition,
    make_df,
    collect_rows,
    new_session,
    create_small_transactions_table,
    collect_values,
)


def local(path: str) -> Path:
    return Path(urlparse(path).path)


def fake_cluster(checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_replace_overwrites_only_specified_partitions(workspace):
    table = create_small_transactions_table(workspace)
    files_before = files_by_partition(table)
    table.replace([1, 2], table.read(col("id") == 70))
    files_after = files_by_partition(table)
    assert table.partitions() == [0, 1, 3]
    assert (files_after[0], files_after[3]) == (files_before[0], files_before[3])
    assert collect_values(table.read_partitions([1, 2]), "id") == [70]


def test_aborted_write_leaves_table_unchanged(workspace):
    table = create_small_transactions_table(workspace)
    files_before = files_by_partition(table)

    def raise_timeout():
        raise TimeoutError

    failing_expr = when(col("id") == 200, raise_error("bad row")).otherwise("new")
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            table.partitions(), table.read().withColumn("payload", failing_expr)
        )
    with pytest.raises(TimeoutError):
        table.replace([0], table.read(lit(False)), raise_timeout)
    with pytest.raises(MaintenanceError, match="other partitions"):
        table.replace([0], table.read_partitions([0]).withColumn("id", col("id") + 1))
    with pytest.raises(ValueError, match="payload"):
        table.replace([0], table.read_partitions([0]).drop("payload"))
    assert files_by_partition(table) == files_before
    assert [
        t.name for t in workspace.spark.catalog.listTables(workspace.namespace)
    ] == ["transactions"]


def test_interrupt_between_partition_swaps_rolls_back_earlier_swaps(
    spark, tmp_path, monkeypatch
):
    table = create_small_transactions_table(
        Workspace(spark, root=str(tmp_path / "100% odd"))
    )
    files_before = files_by_partition(table)
    original_sql = spark.sql
    interrupts = [KeyboardInterrupt()]

    def interrupt_once(statement):
        if "(part = 2) SET LOCATION" in statement and interrupts:
            raise interrupts.pop()
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", interrupt_once)
    with pytest.raises(KeyboardInterrupt):
        table.replace([0, 1, 2], table.read(col("id").isin(70, 140)))
    assert files_by_partition(table) == files_before


def test_concurrent_insert_between_staging_and_commit_is_preserved(spark, workspace):
    table = create_small_transactions_table(workspace)

    def insert_row():
        spark.newSession().sql(
            f"INSERT INTO {table.name} VALUES (0, 1, 1, NULL, NULL, 'live', 0)"
        )

    with pytest.raises(ConcurrentWrite):
        table.replace([0], table.read(col("id") == 1), gate=insert_row)
    assert collect_values(table.read(), "id") == list(range(251))


def test_load_preserves_existing_table_when_rename_fails(spark, workspace, monkeypatch):
    table = create_small_transactions_table(workspace)
    original_sql = spark.sql

    def fail_on_rename(statement):
        if "files_" in statement and "RENAME" in statement:
            raise OSError("the catalog went away")
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_on_rename)
    with pytest.raises(OSError):
        load_table(workspace, "transactions", spark.range(3), KeyRanges("id"))
    assert (table.read().count(), table.layout) == (250, FOUR_RANGES)


def test_storage_report_includes_stale_files_from_all_runs(spark, workspace):
    create_small_transactions_table(workspace)
    second_handle = open_table(Workspace.at(spark, workspace.home), "transactions")
    second_handle.replace([0, 1], second_handle.read(col("id") < 20))
    second_handle.replace([0], second_handle.read(col("id") < 10))
    third_handle = open_table(Workspace.at(spark, workspace.home), "transactions")
    report_df, stale_files_df = storage_report(third_handle, "payload", by=lit("all"))
    file_sizes = {
        f: f.stat().st_size for f in local(workspace.home).glob("*/tables/**/*.parquet")
    }
    live_files = {
        local(path)
        for paths in files_by_partition(third_handle).values()
        for path in paths
    }
    file_bytes = [
        sum(file_sizes[path] for path in paths)
        for paths in (live_files, set(file_sizes) - live_files)
    ]
    assert collect_rows(report_df) == [("all", 132, 118, 396, 354, *file_bytes)]
    assert {local(path) for path in collect_values(stale_files_df, "file_path")} == set(
        file_sizes
    ) - live_files
    assert (
        sum(collect_values(stale_files_df, "row_count"))
        == 127 + 19
        == read_all_data_files(third_handle).count() - 132
    )


def test_append_to_dropped_partition_does_not_restore_old_rows(workspace):
    table = create_small_transactions_table(workspace)
    snapshot = table.freeze(table.read(col("id") == 70))
    table.drop_partitions([1])
    table.append(snapshot.partitions, snapshot.rows)
    assert collect_values(table.read_partitions([1]), "id") == [70]


def test_compact_merges_small_files(workspace):
    table = create_small_transactions_table(workspace, rows=100)
    table.append([1], generate_transactions(workspace.spark, 120).filter("id > 100"))
    rows_before = collect_rows(table.read())
    compact(table)
    files = files_by_partition(table)
    assert collect_rows(table.read()) == rows_before
    expected_sizes = [
        (n, 1, sum(os.path.getsize(local(path)) for path in files[n])) for n in (0, 1)
    ]
    profile_df = table_size_profile(table, "payload")
    assert (
        collect_rows(profile_df, "partition", "file_count", "file_bytes")
        == expected_sizes
    )


def test_clean_up_removes_exactly_the_stale_files(workspace):
    table = create_small_transactions_table(workspace)
    table.replace([0, 1], table.read(col("id") < 20))
    table.replace([0], table.read(col("id") < 10))
    assert read_all_data_files(table).count() == 250 + 19 + 9
    assert (clean_up(table), clean_up(table)) == (3, 0)
    assert collect_rows(read_all_data_files(table)) == collect_rows(table.read())


def test_append_succeeds_after_all_original_files_are_removed(spark, workspace):
    table = create_small_transactions_table(workspace, rows=9)
    table.drop_partitions([0])
    clean_up(table)
    table.append([0], generate_transactions(spark, 2))
    assert collect_values(table.read(), "id") == [1, 2]


def test_cleaner_retains_stale_files_for_one_more_interval(workspace):
    table = create_small_transactions_table(workspace, rows=9)
    table.replace([0], table.read(col("id") == 1))
    no_delay_cleaner = StaleFileCleaner(table, timedelta(0))
    default_cleaner = StaleFileCleaner(table)
    rows_on_disk = []
    for cleaner in (
        default_cleaner,
        default_cleaner,
        no_delay_cleaner,
        no_delay_cleaner,
    ):
        cleaner.tick()
        rows_on_disk.append(read_all_data_files(table).count())
    assert rows_on_disk == [10, 10, 10, 1]


def test_scratch_context_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(1, numPartitions=1))
    with passing_scratch(spark):
        [temp_file] = materialize(outer_df).inputFiles()
    assert (local(temp_file).exists(), outer_df.count()) == (False, 1)


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = materialize(spark.range(4, numPartitions=1))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 1")

    assert collect_values(materialize_with_cleanup(spark, build_result), "id") == [2, 3]
    assert [local(file).exists() for file in intermediate_files] == [False]


def test_later_run_reuses_table_without_deleting_files_from_earlier_run(spark):
    workspace = Workspace(spark, unique_name("lasting"))
    original_table = create_small_transactions_table(workspace)
    original_files = {local(path) for path in original_table.read().inputFiles()}
    new_workspace = Workspace(spark.newSession(), workspace.namespace)
    table = open_table(new_workspace, "transactions")
    assert table.layout == FOUR_RANGES
    table.replace(table.partitions(), table.read(col("id") < 10))
    assert table.read().count() == 9
    clean_up(table)
    stale_dirs = [local(path) for path in superseded_folders(table)]
    assert stale_dirs == sorted(local(original_table.folder.path).glob("*/part=*"))
    new_workspace.reset()
    assert spark.catalog.listTables(workspace.namespace) == []
    assert set(local(original_table.folder.path).rglob("*.parquet")) == original_files


def test_managed_table_is_never_dropped(spark, workspace):
    spark.range(3).write.saveAsTable(workspace.qualified("precious"))
    with pytest.raises(MaintenanceError, match="precious"):
        workspace.reset()
    with pytest.raises(MaintenanceError, match="precious"):
        load_table(workspace, "precious", spark.range(1), FOUR_RANGES)
    with pytest.raises(MaintenanceError, match="no recorded layout"):
        open_table(workspace, "precious")
    assert spark.table(workspace.qualified("precious")).count() == 3


def test_set_up_replaces_existing_tables_unless_constraints_are_violated(
    spark, workspace
):
    audit_df = generate_audit(spark, 30, 12)
    ledger.set_up(workspace, generate_transactions(spark, 80), audit_df)
    table, _ = ledger.set_up(workspace, generate_transactions(spark, 50), audit_df)
    with pytest.raises(ConstraintViolation, match="repeated_audit_record_id"):
        ledger.set_up(workspace, table.read(), audit_df.union(audit_df))
    with pytest.raises(ConstraintViolation, match="null_payload"):
        ledger.set_up(workspace, table.read().replace("x" * 100, None), audit_df)
    progress_df = spark.table(workspace.qualified("transaction_log_backfill_progress"))
    assert collect_values(progress_df, "total_rows") == [50]


def test_null_timestamp_partition_sorts_after_all_months(spark, workspace):
    audit_df = make_df(
        spark, AUDIT_RECORD.schema, [(1, None, ""), (2, -1, ""), (3, 0, "")]
    )
    table = load_table(workspace, "records", audit_df, ledger.AUDIT_LAYOUT)
    assert table.partitions() == [196912, 197001, Months.UNDATED]


def test_workspace_path_supports_quotes_and_spaces(spark, tmp_path):
    table = create_small_transactions_table(
        Workspace(spark, root=str(tmp_path / "it's here")), rows=70
    )
    table.replace([1], table.read(col("id") == 70))
    assert (clean_up(table), table.read().count()) == (1, 64)


@pytest.mark.parametrize("rows", [0, 1000, 10**7, 10**12])
@pytest.mark.parametrize("keys_per_row", [1, 10**6])
def test_partition_and_file_sizes_are_bounded_at_any_table_size(
    spark, rows, keys_per_row
):
    layout = KeyRanges.sized(spark, "id", rows, rows * keys_per_row)
    assert layout.buckets <= FILES_PER_RANGE
    assert min(rows, (1 << layout.shift) / keys_per_row) <= layout.buckets * 1_000_000
    assert layout.ranges <= 1 + rows / 4_000_000
    assert layout.ranges << layout.shift >= rows * keys_per_row
    assert Layout.from_json(layout.to_json()) == layout


@pytest.mark.parametrize(("rows", "tasks"), [(600, 2), (2400, 2), (2400, 2000)])
def test_single_key_write_amplification_is_independent_of_table_and_cluster_size(
    spark, rows, tasks
):
    settings = {ROWS_PER_FILE.name: "50", "spark.sql.shuffle.partitions": str(tasks)}
    session = new_session(spark, settings)
    transactions_df = generate_transactions(session, rows)
    table = load_table(
        Workspace(session),
        "sized",
        transactions_df,
        KeyRanges.fit(transactions_df, "id"),
    )
    update_listed(table, session.range(300, 301), ledger.backfill())
    assert read_all_data_files(table).count() - rows == 256


def test_compact_repartitions_table_that_exceeds_its_key_ranges(spark):
    session = new_session(spark, {ROWS_PER_FILE.name: "20"})
    table = load_table(Workspace(session), "grown", session.range(500), KeyRanges("id"))
    other_handle = open_table(table.workspace, "grown")
    compact(table)
    assert table.partitions() == [0, 1, 2, 3]
    assert collect_values(other_handle.read_around(session.range(1)), "id") == list(
        range(128)
    )


def test_large_key_gap_does_not_cause_partition_skew(spark):
    session = new_session(spark, {ROWS_PER_FILE.name: "125"})
    keys_df = session.range(5000).union(session.range(2**50, 2**50 + 3000))
    partition_sizes = collect_values(
        keys_df.groupBy(KeyRanges.fit(keys_df, "id").partition()).count(), "count"
    )
    assert max(partition_sizes) <= 2 * 1024


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert shared_folder(fake_cluster("hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster(None))


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b"])
def test_rejects_invalid_names_to_prevent_path_traversal(spark, workspace, name):
    with pytest.raises(ValueError):
        Folder.fresh(spark, "test") / name
    with pytest.raises(ValueError):
        workspace.qualified(name)
