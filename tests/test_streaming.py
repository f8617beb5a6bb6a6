"""Test streaming jobs with late, duplicate and out-of-order data, failures and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tablewright import Days, KeyRanges, Workspace, open_table
from tablewright.jobs.backfill import backfill_with_concurrent_writers
from tablewright.queries.ledger import backfill, pending
from tablewright.settings import ROWS_PER_FILE
from tablewright.sources import schemas
from tablewright.storage.tables import StoredTable, create_table
from tablewright.streaming import monitors, tables
from tablewright.streaming.feeds import Feed, replay
from tablewright.streaming.sinks import for_each_batch
from tests.support.awkward import DAY, arrow_table
from tests.support.tables import (
    FOUR_RANGES,
    files_by_partition,
    make_df,
    collect_rows,
    new_session,
    no_pause_options,
    collect_values,
)


class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, tmp_path, source: schemas.Source):
        self.schema = source.schema
        self.folder = tmp_path / source.name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(source.schema).parquet(str(self.folder))
        self.no_rows = make_df(spark, source.schema, [])

    def send(self, *rows: tuple) -> None:
        staging_path = self.folder / "_unfinished"
        pq.write_table(arrow_table(self.schema, list(rows)), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


class IngestHarness:
    """A target table, a quarantine table and the streaming job that writes to them."""

    def __init__(self, workspace, tmp_path):
        self.inbox = FileStreamSource(
            workspace.spark, tmp_path, schemas.TRANSACTION_EXPORT
        )
        self.table = create_table(
            workspace, "merged", self.inbox.stream.schema, FOUR_RANGES
        )
        quarantine_schema = StructType.fromDDL(f"{self.inbox.schema}, verdict string")
        self.quarantine = create_table(
            workspace, "rejected", quarantine_schema, KeyRanges("line_id")
        )
        self.checkpoint = workspace.path("checkpoint")

    def send(self, *rows: tuple) -> None:
        self.inbox.send(
            *(
                (line_id, key, 5, None, None, None, payload)
                for line_id, key, payload in rows
            )
        )

    def start(self, **options):
        stream_args = self.inbox.stream, self.table, self.quarantine, self.checkpoint
        return tables.merge_arrivals_stream(
            *stream_args, version="line_id", required=["payload"], **options
        )


def crash(*_):
    raise OSError("storage went away")


def test_feed_delivers_each_row_exactly_once_across_micro_batches(spark, workspace):
    feed = Feed(workspace, "numbers", spark.range(90), in_order_of="id")
    batches = []

    def collect_batch(batch_df):
        batches.append(collect_values(batch_df, "id"))

    replay(
        [feed],
        lambda: for_each_batch(
            feed.stream, collect_batch, [], workspace.path("checkpoint")
        ),
    )
    assert len(batches) == 3
    assert [row_id for batch in batches for row_id in batch] == list(range(90))


def test_retried_micro_batch_quarantines_once_and_stale_versions_are_ignored(
    workspace, tmp_path, monkeypatch
):
    harness = IngestHarness(workspace, tmp_path)
    harness.send((5, 1, "new"), (6, None, "no key"), (7, 1, None))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "upsert_rows", crash)
        harness.start(change=backfill()).awaitTermination()
    harness.send((4, 1, "old"), (3, 200, "other"), (6, None, "no key"))
    harness.start(change=backfill()).awaitTermination()
    assert collect_rows(harness.table.read(~pending()), "id", "payload") == [
        (1, "new"),
        (200, "other"),
    ]
    verdicts = collect_rows(harness.quarantine.read(), "line_id", "verdict")
    assert verdicts == [(6, "null_id"), (7, "null_payload")]


def test_concurrent_write_to_backfilled_row_is_preserved_and_backfilled(
    workspace, tmp_path
):
    harness = IngestHarness(workspace, tmp_path)
    harness.send((1, 1, "first"), (2, 100, "first"))
    query = harness.start(every="200 milliseconds")

    def update_backfilled_row():
        harness.send((3, 1, "revised"))
        query.processAllAvailable()

    try:
        query.processAllAvailable()
        runs = backfill_with_concurrent_writers(
            harness.table, backfill(), update_backfilled_row, no_pause_options(500)
        )
    finally:
        query.stop()
    assert [collect_values(run.report(), "updated") for run in runs] == [[2], [1]]
    assert collect_values(harness.table.read(~pending()), "payload") == [
        "first",
        "revised",
    ]


def test_retention_cutoff_advances_with_latest_record(spark, workspace, tmp_path):
    source = FileStreamSource(spark, tmp_path, schemas.AUDIT_RECORD)
    daily_layout = Days("audit_record_id", "created_at")
    table = create_table(workspace, "records", source.stream.schema, daily_layout)

    def ingest_and_get_retained_days(*days: int) -> list[int]:
        source.send(*((day, day * DAY, "") for day in days))
        checkpoint = workspace.path("checkpoint")
        tables.rolling_retention_stream(
            source.stream, table, 60, checkpoint
        ).awaitTermination()
        return collect_values(table.read(), "audit_record_id")

    assert ingest_and_get_retained_days(0, 39, 41, 41) == [0, 39, 41]
    assert ingest_and_get_retained_days(100) == [41, 100]
    assert ingest_and_get_retained_days(39, 40, 41) == [40, 41, 100]
    files_before = files_by_partition(table)
    assert ingest_and_get_retained_days(101) == [41, 100, 101]
    assert all(files_by_partition(table)[day] == files_before[day] for day in (41, 100))
    assert ingest_and_get_retained_days(10**7) == [10**7]


def test_monitor_splits_growing_partitions_and_skips_reading_finished_runs(
    spark, tmp_path, monkeypatch
):
    workspace = Workspace(new_session(spark, {ROWS_PER_FILE.name: "10"}))
    source = FileStreamSource(workspace.spark, tmp_path, schemas.RUN_LOG)
    monitor = monitors.run_progress_monitor()
    report = monitor.create_tables(workspace, [source.no_rows])

    def ingest_run_logs(runs: range, batches: range, delay_days: int = 0) -> None:
        common_fields = 1, "t", "delete", None, 10, None, None, None, 10, "committed"
        source.send(
            *(
                (f"r{n}", b, *common_fields, (n + delay_days) * DAY, None)
                for n in runs
                for b in batches
            )
        )
        monitor.follow(
            workspace, [source.stream], workspace.path("checkpoint")
        ).awaitTermination()

    ingest_run_logs(runs=range(40), batches=range(1, 9))
    facts_table = open_table(workspace, "run_progress_facts")
    scanned_run_ids = set()
    assert len(facts_table.partitions()) >= 4

    def spy_read_partitions(
        table, partitions, original_read=StoredTable.read_partitions
    ):
        if table.name == facts_table.name:
            scanned_run_ids.update(
                collect_values(original_read(table, partitions), "run_id")
            )
        return original_read(table, partitions)

    monkeypatch.setattr(StoredTable, "read_partitions", spy_read_partitions)
    ingest_run_logs(runs=range(36, 40), batches=range(9, 10), delay_days=15)
    assert "r36" in scanned_run_ids and len(scanned_run_ids) <= 14
    assert collect_values(report.read(), "next_batch_no") == [9] * 36 + [10] * 4


def test_late_readings_extend_split_and_clear_alerts_across_hours(
    spark, workspace, tmp_path
):
    source = FileStreamSource(spark, tmp_path, schemas.SERVER_METRICS)
    monitor = monitors.health_monitor()
    report = monitor.create_tables(workspace, [source.no_rows])

    def ingest_and_get_alerts(lag_by_day: dict[int, int | None]) -> list[tuple]:
        source.send(
            *((day, 1, day * DAY, lag, None) for day, lag in lag_by_day.items())
        )
        monitor.follow(
            workspace, [source.stream], workspace.path("checkpoint")
        ).awaitTermination()
        columns = (
            "first_reading_id",
            "readings",
            "peak_ms",
            "unix_seconds(cleared_at) div 86400 d",
        )
        return collect_rows(report.read().selectExpr(*columns))

    assert ingest_and_get_alerts({2: 6000, 3: None, 5: 7000}) == [(2, 2, 7000, None)]
    assert ingest_and_get_alerts({1: 5001, 2: 6000, 4: 5000, 9: 0}) == [
        (1, 2, 6000, 4),
        (5, 1, 7000, 9),
    ]


def test_late_batch_fills_gap_and_advances_progress(
    spark, workspace, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, schemas.RUN_LOG)
    monitor = monitors.run_progress_monitor()
    report = monitor.create_tables(workspace, [source.no_rows])

    def ingest_and_get_progress(*batches: int) -> list[tuple]:
        common_fields = (
            1,
            "t",
            "delete",
            None,
            10,
            None,
            None,
            None,
            10,
            "committed",
            0,
            1,
        )
        source.send(*(("run", batch, *common_fields) for batch in batches))
        monitor.follow(
            workspace, [source.stream], workspace.path("checkpoint")
        ).awaitTermination()
        return collect_rows(report.read(), "rows_changed", "next_batch_no")

    assert ingest_and_get_progress(1, 3, 4) == [(30, 2)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(monitors, "upsert_rows", crash)
        ingest_and_get_progress(2, 3)
    assert ingest_and_get_progress() == [(40, 5)]


def test_locks_join_sessions_regardless_of_arrival_order(spark, workspace, tmp_path):
    lock_source = FileStreamSource(spark, tmp_path, schemas.LOCK_SNAPSHOTS)
    session_source = FileStreamSource(spark, tmp_path, schemas.SESSION_SNAPSHOTS)
    monitor = monitors.waiting_locks_monitor(["app.t"])
    report = monitor.create_tables(
        workspace, [lock_source.no_rows, session_source.no_rows]
    )

    def ingest_and_get_matched_pids(
        lock_pids: list[int], session_pids: list[int]
    ) -> list[int]:
        waiting_lock_fields = "relation", 1, "app.t", None, "ShareLock", False
        lock_source.send(*((1, 1, 0, pid, *waiting_lock_fields) for pid in lock_pids))
        session_source.send(*((1, 1, 0, pid, *[None] * 11) for pid in session_pids))
        streams = [lock_source.stream, session_source.stream]
        monitor.follow(
            workspace, streams, workspace.path("checkpoint")
        ).awaitTermination()
        return collect_values(report.read(), "pid")

    assert ingest_and_get_matched_pids(lock_pids=[1, 3, 4], session_pids=[2, 3]) == [3]
    assert ingest_and_get_matched_pids(lock_pids=[2, 3], session_pids=[1, 3]) == [
        1,
        2,
        3,
    ]
