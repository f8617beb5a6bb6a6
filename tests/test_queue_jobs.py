"""Tests for draining stored queues, with a focus on interrupted runs."""

import pytest
from pyspark.sql.functions import col

from tablewright.errors import ValidationFailed
from tablewright.jobs.confirmations import validate_update, validate_queue_drained
from tablewright.jobs.queues import (
    QueueDrain,
    create_queue,
    drain_queue,
    enqueue_requests,
    refill_queue,
)
from tablewright.queries.ledger import backfill, pending
from tablewright.reports.progress import queue_stats
from tablewright.sources.schemas import QUEUE_REQUESTS
from tests.support.tables import (
    NOW,
    make_df,
    collect_rows,
    create_small_transactions_table,
    no_pause_options,
    collect_values,
)


@pytest.fixture
def table(workspace):
    return create_small_transactions_table(workspace)


@pytest.fixture
def queue(table):
    return create_queue(table, "queue", backfill(), NOW)


def test_updates_apply_exactly_once_after_crash_between_write_and_ack(table, queue):
    class FailingQueueDrain(QueueDrain):
        def mark_entries(self, wave):
            if wave.first == 2:
                raise OSError("storage went away")
            super().mark_entries(wave)

    with pytest.raises(OSError):
        FailingQueueDrain(
            table, queue, backfill(), no_pause_options(60, batches_per_wave=1), NOW
        ).execute()
    assert collect_rows(queue_stats(queue.read())) == [(160, 100, 60)]
    assert table.read(pending()).count() == 40

    resumed_run = drain_queue(table, queue, backfill(), no_pause_options(60), NOW)
    assert collect_rows(resumed_run.report()) == [
        (1, 60, 0, 60, 0),
        (2, 40, 40, 100, 40),
    ]
    assert set(collect_rows(queue.read(), "status", "attempts")) == {("done", 1)}
    validate_update(table, backfill(), 250)
    assert drain_queue(table, queue, backfill()).report().count() == 0


def test_drain_leaves_held_entries_pending(spark, table, queue):
    held_df = make_df(spark, "id bigint", [(2,), (2,), (None,), (250,)])
    run = drain_queue(table, queue, backfill(), no_pause_options(100), NOW, held_df)
    assert collect_rows(run.report(), "batch_no", "grabbed") == [(1, 100), (2, 58)]
    assert collect_values(table.read(pending()), "id") == [2, 250]
    with pytest.raises(ValidationFailed, match="2 rows"):
        validate_queue_drained(queue, 160)
    assert refill_queue(queue, table.read(), backfill()).count == 0


def test_invalid_requests_are_deduplicated_and_quarantined_with_reason(
    spark, table, queue
):
    requests = [
        (1, None, None),
        (2, 1, "Done"),
        (2, 1, "Done"),
        (3, 999, None),
        (4, 1, "done"),
    ]
    requests_df = make_df(
        spark, QUEUE_REQUESTS.schema, [(*request, NOW) for request in requests]
    )
    quarantined_df = enqueue_requests(queue, requests_df, table.read())
    assert collect_rows(quarantined_df, "request_id", "reason") == [
        (1, "null_id"),
        (2, "bad_status"),
        (3, "unknown_id"),
    ]
    assert collect_rows(queue.read(col("id") == 1), "status", "attempts") == [
        ("done", 0)
    ]
