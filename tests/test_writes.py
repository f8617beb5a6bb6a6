"""Test individual updates, deletes and merges on stored tables and as DataFrame transforms."""

import pytest
from pyspark.sql.functions import col

from tablewright import Change, KeyRanges, load_table
from tablewright.jobs.loading import insert_missing_lines, load_with_quarantine
from tablewright.jobs.writes import (
    delete_cascading,
    delete_listed,
    update_listed,
    update_rows,
    upsert_rows,
)
from tablewright.operators.merges import insert_missing, restore_rows
from tablewright.operators.updates import keys_to_change, scan_pending, update_where
from tablewright.queries.ledger import PAIRS, backfill
from tablewright.sources.schemas import AUDIT_RECORD
from tablewright.sources.seeds import generate_transactions
from tests.support.tables import (
    NOW,
    create_daily_audit_table,
    files_by_partition,
    make_df,
    collect_rows,
    create_small_transactions_table,
    collect_values,
)

ID_VALUE_SCHEMA = "id bigint, value string"


def test_keyed_writes_rewrite_only_affected_partitions(spark, workspace):
    table = create_small_transactions_table(workspace)
    files_before = files_by_partition(table)
    keys_df = make_df(spark, "id bigint", [(1,), (70,), (70,), (None,), (999,)])
    assert collect_values(
        keys_to_change(table.read(), keys_df, "id", backfill()), "id"
    ) == [70]
    assert collect_values(update_listed(table, keys_df, backfill()).rows, "id") == [70]
    assert update_listed(table, keys_df, backfill()).count == 0
    assert update_rows(table, backfill().limited_to(col("id") > 245)) == 4
    files_after = files_by_partition(table)
    assert [files_after[n] == files_before[n] for n in range(4)] == [
        True,
        False,
        True,
        False,
    ]
    assert (
        delete_listed(table, keys_df).partitions,
        delete_listed(table, keys_df).count,
    ) == ([0, 1], 0)


def test_upsert_moves_row_to_new_month_partition_when_timestamp_changes(
    spark, workspace
):
    table = create_daily_audit_table(workspace)
    upsert_rows(table, make_df(spark, AUDIT_RECORD.schema, [(299, NOW, "moved")]))
    assert collect_values(table.read(), "audit_record_id") == list(range(300))
    assert collect_values(table.read_partitions([202607]), "payload") == ["moved"]


def test_interrupted_cascading_delete_leaves_no_orphans(spark, workspace, monkeypatch):
    parent = create_small_transactions_table(workspace, rows=9)
    notes_df = make_df(
        spark, "note bigint, owner bigint", [(1, 1), (2, 1), (3, 9), (4, None), (5, 77)]
    )
    child = load_table(
        workspace, "notes", notes_df, KeyRanges("note", shift=1, ranges=3)
    )

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(parent, "replace", raise_storage_error)
        delete_cascading(parent, col("id") < 5, {child: "owner"})
    assert (parent.read().count(), collect_values(child.read(), "note")) == (
        9,
        [3, 4, 5],
    )
    delete_cascading(parent, col("id") < 5, {child: "owner"})
    assert (parent.read().count(), collect_values(child.read(), "note")) == (
        5,
        [3, 4, 5],
    )


def test_load_quarantines_invalid_rows_and_supports_incremental_inserts(
    spark, workspace
):
    rows = [
        (1, 7, None),
        (2, 7, ""),
        (3, 7, "again"),
        (4, None, None),
        (5, 8, "b"),
        (6, 8, "a"),
    ]
    dump_df = make_df(spark, f"line bigint, {ID_VALUE_SCHEMA}", rows)
    initial_df = dump_df.filter("line < 5")
    load_result = load_with_quarantine(
        workspace, "t", initial_df, KeyRanges("id"), ["value"], "line"
    )
    assert collect_rows(load_result.quarantine) == [
        (1, 7, None, "null_value"),
        (3, 7, "again", "repeated_id"),
        (4, None, None, "null_id"),
    ]
    inserted_counts = [
        insert_missing_lines(load_result.table, dump_df.dropna(), "line").count
        for _ in range(2)
    ]
    assert (inserted_counts, collect_rows(load_result.table.read())) == (
        [1, 0],
        [(7, ""), (8, "b")],
    )


def test_update_uses_original_values_and_preserves_column_types(spark):
    df = make_df(spark, "a int, b bigint", [(1, 2), (4, 3), (None, 5)])
    a, b = col("a"), col("b")
    swapped_df = update_where(df, Change(a > b, {"a": b, "b": a}))
    assert swapped_df.dtypes == df.dtypes
    assert collect_rows(swapped_df) == [(1, 2), (3, 4), (None, 5)]


def test_insert_preserves_existing_rows_and_restore_overwrites_them(spark):
    target_df = make_df(spark, ID_VALUE_SCHEMA, [(1, "old"), (2, "old")])
    source_df = make_df(
        spark, ID_VALUE_SCHEMA, [(2, None), (3, "b"), (3, "a"), (None, "no key")]
    )
    assert collect_rows(insert_missing(target_df, source_df, ["id"])) == [
        (1, "old"),
        (2, "old"),
        (3, "a"),
    ]
    backup_df = make_df(spark, ID_VALUE_SCHEMA, [(2, None), (3, "b")])
    assert collect_rows(restore_rows(target_df, backup_df, ["id"])) == [
        (1, "old"),
        (2, None),
        (3, "b"),
    ]


def test_scan_pending_filters_by_inclusive_key_range(spark):
    pending_df = scan_pending(generate_transactions(spark, 50), "id", PAIRS, lo=3, hi=6)
    flags = collect_rows(pending_df, "id", "needs_created", "needs_processed")
    assert flags == [(3, False, True), (4, True, False), (6, True, True)]
