"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re

import pytest
from pyspark.sql.functions import col, md5, spark_partition_id, when

from tablewright import Workspace
from tablewright.jobs.backfill import backfill_by_range
from tablewright.jobs.purge import (
    apply_delete_manifest,
    read_expired_rows,
    save_delete_manifest,
)
from tablewright.jobs.writes import delete_listed, update_listed
from tablewright.operators import ranges as range_joins
from tablewright.operators.deletes import cascade_delete, get_oldest_expired_keys
from tablewright.operators.joins import tiled_join
from tablewright.queries import backfills
from tablewright.queries.ledger import CUTOFF, backfill
from tablewright.settings import MAX_BROADCAST_KEYS
from tablewright.sources.schemas import AUDIT_RECORD
from tests.support.tables import (
    create_daily_audit_table,
    executed_plan,
    make_df,
    collect_rows,
    new_session,
    create_small_transactions_table,
    collect_values,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def capture_rewrite_plans(table, monkeypatch) -> list[str]:
    """Patch ``table.replace`` to capture each rewrite's executed plan instead of writing data."""
    plans = []
    monkeypatch.setattr(
        table, "replace", lambda *args: plans.append(executed_plan(args[1]))
    )
    return plans


def test_scan_pending_pushes_down_predicate_and_prunes_payload(spark, folders, capsys):
    backfills.scan_pending(spark, folders["realistic"]).explain("formatted")
    plan = capsys.readouterr().out
    assert "Or(And(IsNull(created_ts),IsNotNull(created_at))" in plan
    assert "payload" not in plan


def test_range_wave_prunes_partitions_and_avoids_shuffle(workspace, monkeypatch):
    table = create_small_transactions_table(workspace)
    plans = capture_rewrite_plans(table, monkeypatch)
    backfill_by_range(table, backfill().limited_to(col("id").between(70, 80)))
    [plan] = plans
    assert re.search(r"PartitionFilters: \[.*part#\d+ = 1", plan)
    assert "Exchange" not in plan


@pytest.mark.parametrize(("broadcast_keys", "shuffles"), [(200, 0), (100, 2)])
def test_keyed_writes_shuffle_each_side_once_only_above_broadcast_limit(
    spark, monkeypatch, broadcast_keys, shuffles
):
    session = new_session(
        spark, NO_BROADCAST | {MAX_BROADCAST_KEYS.name: str(broadcast_keys)}
    )
    table = create_small_transactions_table(Workspace(session))
    plans = capture_rewrite_plans(table, monkeypatch)
    update_listed(table, session.range(200), backfill())
    delete_listed(table, session.range(200))
    assert [len(re.findall(r"\bExchange", plan)) for plan in plans] == [shuffles] * 2


def test_deleted_rows_are_assigned_batch_numbers_without_join(workspace):
    table = create_daily_audit_table(workspace)
    manifest_path = save_delete_manifest(table, "created_at", CUTOFF, 50)
    deleted_df = apply_delete_manifest(
        table, manifest_path, "created_at"
    ).deleted_rows()
    assert "Join" not in executed_plan(deleted_df)


def test_oldest_expired_keys_plan_avoids_coalesce_and_prunes_payload(spark, folders):
    audit_df = AUDIT_RECORD.read(spark, folders["realistic"])
    plan = executed_plan(
        get_oldest_expired_keys(audit_df, "created_at", "audit_record_id", CUTOFF, 50)
    )
    assert not re.search("Coalesce |payload", plan)


def test_tiled_join_spreads_many_to_many_hot_key_across_tasks(spark):
    left_df = spark.range(600).selectExpr("if(id < 500, 0, id) AS key", "id AS a")
    joined_df = tiled_join(left_df, left_df.toDF("key", "b"), ["key"], tile_rows=50)
    rows_per_task = collect_values(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_task) == joined_df.distinct().count() == 500 * 500 + 100
    assert max(rows_per_task) < sum(rows_per_task) / 4


def test_wide_range_does_not_replicate_points_in_other_groups(spark):
    points_df = spark.range(1200).selectExpr("id % 2 AS server", "id * 10000000 AS at")
    range_rows = [(0, 1, 0, 2**60), (1, 2, 0, 10**8)]
    ranges_df = make_df(
        spark, "server bigint, run bigint, lo bigint, hi bigint", range_rows
    )
    ranges_df, points_df = range_joins.compress_coordinates(
        ranges_df, points_df, ["server"], "run"
    )
    assert collect_rows(ranges_df) == [(0, 1, 1, 600), (1, 2, 1, 5)]
    counts_df = (
        range_joins._explode_point_tiles(points_df, ranges_df, ["server"])
        .groupBy("server")
        .count()
    )
    assert collect_rows(counts_df) == [(0, 4 * 600), (1, 600)]


def test_purge_prunes_month_partitions_after_cutoff(workspace):
    plan = executed_plan(
        read_expired_rows(create_daily_audit_table(workspace), "created_at", CUTOFF)
    )
    assert re.search(r"PartitionFilters: \[.*part#\d+ <= 202604", plan)


def test_cascade_delete_uses_skew_join_for_hot_parent_key(spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    session = new_session(spark, NO_BROADCAST | skew_conf)
    parent_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("parent")
    children_df = session.range(30_000).select(
        parent_key, md5(col("id").cast("string")).alias("text")
    )
    assert "skew=true" in executed_plan(
        cascade_delete(children_df, session.range(5000), "parent")
    )
