"""Tests for queries whose results depend on storage, timing, sampling or estimation."""

from bisect import bisect_left, bisect_right
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from tablewright.queries import (
    backfills,
    loading,
    planning,
    retention,
    runs,
    validation,
)
from tablewright.queries.ledger_sql import (
    FILLED_TARGETS,
    PENDING,
    PENDING_IDS,
    utc_date,
)
from tablewright.queries.planning_sql import DELETE_MANIFEST, RANGE_MANIFEST
from tablewright.queries.retention_sql import STORED_AND_PURGED_BY_MONTH
from tablewright.queries.runs_sql import BATCHES
from tablewright.sources.schemas import TRANSACTION_LOG
from tests.support.expected import assert_same_rows, run_sql
from tests.support.tables import collect_rows, new_session


@pytest.fixture(params=["realistic", "awkward", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]


def pending_ids(folder: str) -> list[int]:
    return sorted(run_sql(folder, f"FROM {PENDING_IDS}")["id"].to_pylist())


def count_between(ids: list[int], lo: int, hi: int) -> int:
    return bisect_right(ids, hi) - bisect_left(ids, lo)


def test_update_script_has_header_and_one_block_per_range(spark, folder):
    expected_sql = f"""
        SELECT batch_no AS ord, from_id, to_id,
               'batch ' || batch_no || ': id ' || from_id || '..' || to_id AS label
        FROM ({RANGE_MANIFEST}) UNION ALL SELECT 0, NULL, NULL, NULL"""
    script_df = planning.export_update_script(spark, folder).drop("statement")
    assert_same_rows(script_df.toArrow(), run_sql(folder, expected_sql))


def test_delete_script_has_header_and_one_block_per_batch(spark, folder):
    expected_sql = f"""
        SELECT * RENAME (batch_no AS ord), 'delete batch ' || batch_no || ': limit 5000' AS label
        FROM ({DELETE_MANIFEST}) UNION ALL SELECT 0, NULL, NULL, NULL, NULL"""
    script_df = planning.export_delete_script(spark, folder).drop("statement")
    assert_same_rows(script_df.toArrow(), run_sql(folder, expected_sql))


def test_trimmed_script_keeps_later_blocks_with_pending_rows(spark, folder):
    expected_sql = f"""
        SELECT row_number() OVER (ORDER BY batch_no) AS position,
               * RENAME (expected_rows AS pending_rows)
        FROM (FROM ({RANGE_MANIFEST}) QUALIFY batch_no > count(*) OVER () // 2)
        WHERE expected_rows > 0"""
    blocks_df = backfills.trim_update_script(spark, folder).drop("statement")
    assert_same_rows(blocks_df.toArrow(), run_sql(folder, expected_sql))


def test_leftover_storage_report_matches_purged_records(spark, folder):
    report = retention.leftover_storage_report(spark, folder).toArrow()
    size_to_count = {
        "live_file_bytes": "live_rows",
        "leftover_file_bytes": "purged_rows",
    }
    assert_same_rows(
        report.drop(list(size_to_count)), run_sql(folder, STORED_AND_PURGED_BY_MONTH)
    )
    for row in report.to_pylist():
        assert all(
            (row[size_col] > 0) == (row[count_col] > 0)
            for size_col, count_col in size_to_count.items()
        )


def test_approximate_ranges_are_balanced_with_exact_counts(spark, folder):
    ids = pending_ids(folder)
    ranges = collect_rows(planning.approx_range_manifest(spark, folder))
    assert [row[0] for row in ranges] == list(range(1, min(32, len(ids)) + 1))
    covered = 0
    for batch_no, lo, hi, row_count in ranges:
        assert (lo, hi) == (ids[covered], ids[covered + row_count - 1])
        covered += row_count
        assert abs(covered - batch_no * len(ids) / 32) <= 0.002 * len(ids) + 1
    assert covered == len(ids)


def test_adaptive_batches_cover_every_pending_id_once(spark, folder):
    ids = pending_ids(folder)
    batches = backfills.adaptive_batch_size(spark, folder).orderBy("batch_no").collect()
    assert [batch.batch_no for batch in batches] == list(range(1, len(batches) + 1))
    assert all(curr.from_id == prev.to_id + 1 for prev, curr in pairwise(batches))
    assert all(
        batch.updated == count_between(ids, batch.from_id, batch.to_id)
        for batch in batches
    )
    assert sum(batch.updated for batch in batches) == len(ids)


def test_clustered_files_have_non_overlapping_key_ranges(spark, folder):
    no_coalesce_session = new_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    clustered_df = loading.cluster_table(no_coalesce_session, folder)
    assert_same_rows(
        clustered_df.drop("file_name").toArrow(), run_sql(folder, "FROM audit_record")
    )
    sort_key = struct(unix_micros("created_at"), "audit_record_id")
    bounds_df = clustered_df.groupBy("file_name").agg(
        F.min(sort_key).alias("lo"), F.max(sort_key).alias("hi")
    )
    key_ranges = collect_rows(bounds_df, "lo", "hi")
    assert len(key_ranges) in (0, 8)
    assert all(prev[1] < curr[0] for prev, curr in pairwise(key_ranges))


def test_size_profile_aggregates_by_month(spark, folder):
    expected_sql = f"""
        SELECT date_trunc('month', {utc_date("created_at")})::DATE AS month_start,
               count(*) AS row_count, sum(strlen(payload))::BIGINT AS payload_bytes,
               max(strlen(payload)) AS max_payload_bytes, true AS file_count, true AS file_bytes
        FROM audit_record GROUP BY 1"""
    positive_checks = {name: col(name) > 0 for name in ("file_count", "file_bytes")}
    profile_df = loading.table_size_profile(spark, folder).withColumns(positive_checks)
    assert_same_rows(profile_df.toArrow(), run_sql(folder, expected_sql))


def test_statistics_are_exact_except_distinct_count(spark, folder):
    non_utc_session = new_session(
        spark, {"spark.sql.session.timeZone": "Africa/Monrovia"}
    )
    report = loading.analyze_tables(non_utc_session, folder).collect()
    assert (
        len({(row.table_name, row.column_name) for row in report}) == len(report) == 9
    )
    for table, column, *exact_stats, approx_distinct in report:
        is_timestamp = column.endswith("_ts") or (table, column) == (
            "audit_record",
            "created_at",
        )
        numeric_expr = (
            "NULL"
            if column == "payload"
            else f"epoch_us({column})" if is_timestamp else column
        )
        expected_sql = f"""
            SELECT count(*) AS n, count(*) - count({column}) AS nulls, min({numeric_expr}) AS lo,
                   max({numeric_expr}) AS hi, count(DISTINCT {column}) AS different FROM {table}"""
        *expected_stats, distinct_count = (
            run_sql(folder, expected_sql).to_pylist()[0].values()
        )
        assert exact_stats == expected_stats
        assert abs(approx_distinct - distinct_count) <= max(2, 0.2 * distinct_count)


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, folder):
    expected_sql = f"""
        WITH {BATCHES}
        SELECT table_name, operation, batch_size, list(duration_us ORDER BY duration_us) AS times
        FROM batches WHERE duration_us IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    expected = [
        tuple(group.values()) for group in run_sql(folder, expected_sql).to_pylist()
    ]
    actual = collect_rows(runs.batch_duration_percentiles(spark, folder))
    for row, (*group_key, durations) in zip(actual, expected, strict=True):
        assert (*row[:4], row[7]) == (*group_key, len(durations), durations[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:7], strict=True):
            ranks = range(
                bisect_left(durations, estimate) + 1,
                bisect_right(durations, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * len(durations)) <= 0.01 * len(durations) + 1
                for rank in ranks
            )


def test_sample_has_up_to_ten_backfilled_rows_per_batch(spark, folder):
    sample = validation.sample_backfilled_rows(spark, folder).toArrow()
    expected_sql = f"""
        SELECT id, batch_no, created_at, processed_at, {FILLED_TARGETS}
        FROM transaction_log JOIN ({RANGE_MANIFEST}) ON id BETWEEN from_id AND to_id
        WHERE {PENDING} AND id IN (SELECT id FROM drawn)"""
    assert_same_rows(sample, run_sql(folder, expected_sql, drawn=sample))
    size_mismatch_sql = f"""
        SELECT batch_no FROM ({RANGE_MANIFEST}) LEFT JOIN drawn USING (batch_no)
        GROUP BY batch_no, expected_rows HAVING count(id) <> least(10, expected_rows)"""
    assert run_sql(folder, size_mismatch_sql, drawn=sample).num_rows == 0


def test_sample_is_unbiased_and_ignores_row_order(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    sample = validation.sample_backfilled_rows(spark, folder).toArrow()
    fraction_below_median_sql = f"""
        WITH medians AS (
            SELECT batch_no, median(id) AS middle
            FROM ({RANGE_MANIFEST}) JOIN {PENDING_IDS} ON id BETWEEN from_id AND to_id GROUP BY 1)
        SELECT avg((id < middle)::INT) FROM drawn JOIN medians USING (batch_no)"""
    assert (
        0.4
        <= run_sql(folder, fraction_below_median_sql, drawn=sample)[0][0].as_py()
        <= 0.6
    )

    reversed_table = pq.read_table(TRANSACTION_LOG.path(folder)).sort_by(
        [("id", "descending")]
    )
    pq.write_table(reversed_table, TRANSACTION_LOG.path(str(tmp_path)))
    assert_same_rows(
        validation.sample_backfilled_rows(spark, str(tmp_path)).toArrow(), sample
    )
