"""Tests for range updates on stored tables: waves, failures, timeouts, resuming and throttling."""

import time

import pytest
from pyspark.sql.functions import col, java_method, lit, raise_error, upper, when

from tablewright import Change, KeyRanges, RunOptions, load_table, open_table
from tablewright.errors import (
    BatchTimeout,
    PlanError,
    RowCountMismatch,
    RowHeld,
    ValidationFailed,
)
from tablewright.jobs.adaptive import AdaptiveUpdate, Throttle
from tablewright.jobs.backfill import (
    GridUpdate,
    ListedUpdate,
    apply_update_manifest,
    backfill_by_range,
    prepare_update_from_manifest,
    resume_backfill,
    save_update_manifest,
)
from tablewright.jobs.batch_log import read_logs
from tablewright.jobs.confirmations import validate_update, validate_table_equals
from tablewright.jobs.recorded_costs import CostedAdaptiveUpdate
from tablewright.jobs.time_limits import time_limit
from tablewright.jobs.writes import delete_rows
from tablewright.operators.updates import backfill_timestamps
from tablewright.queries.ledger import PAIRS, backfill, pending
from tablewright.reports.runs import resume_chains, run_summary
from tablewright.sources.schemas import EDITED_MANIFEST, RANGE_COSTS, TRANSACTION_LOG
from tablewright.sources.seeds import generate_transactions
from tests.support.tables import (
    files_by_partition,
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
def complete(spark):
    return backfill_timestamps(
        generate_transactions(spark, 250, payload_bytes=3), PAIRS
    )


def create_pending_table(workspace, ids: list[int]):
    rows = [(key, 0, None, None, None, "") for key in ids]
    df = make_df(workspace.spark, TRANSACTION_LOG.schema, rows)
    stamped_df = df.withColumn("stamp", lit(None).cast("long"))
    return load_table(workspace, "sparse", stamped_df, KeyRanges.fit(df, "id"))


def test_backfill_in_waves_is_correct_and_idempotent(table, complete):
    run = backfill_by_range(table, backfill(), no_pause_options(30, batches_per_wave=4))
    validate_table_equals(table, complete)
    assert collect_values(run.log.read(), "wave_no") == [1, 1, 1, 1, 2, 2, 2, 2, 3]
    assert collect_rows(run.report())[-1] == (9, 242, 250, 7, 160)
    files = files_by_partition(table)
    assert backfill_by_range(table, backfill()).report().count() == 0
    assert files_by_partition(table) == files


def test_range_without_pending_rows_is_reported_as_batch(workspace):
    run = backfill_by_range(
        create_pending_table(workspace, [5, 25]), backfill(), no_pause_options(10)
    )
    assert collect_rows(run.report()) == [
        (1, 5, 14, 1, 1),
        (2, 15, 24, 0, 1),
        (3, 25, 25, 1, 2),
    ]


def test_failed_run_keeps_committed_waves_and_can_resume(workspace, table, complete):
    files_before = files_by_partition(table)
    failing_expr = when(col("id") == 100, raise_error("bad row")).otherwise(
        col("payload")
    )
    change = backfill().also_setting(payload=failing_expr)
    failed_run = GridUpdate(table, change, no_pause_options(60, batches_per_wave=1))
    with pytest.raises(Exception, match="bad row"):
        failed_run.execute()
    files_after = files_by_partition(table)
    assert [files_after[n] == files_before[n] for n in range(4)] == [
        False,
        True,
        True,
        True,
    ]
    assert collect_values(table.read(pending()), "id")[0] == 62
    with pytest.raises(ValidationFailed, match="still to be changed"):
        validate_update(table, change, 250)

    resumed_run = resume_backfill(
        open_table(workspace, "transactions"), backfill(), failed_run.run_id
    )
    validate_table_equals(table, complete)
    logs = read_logs(workspace)
    summaries = collect_rows(run_summary(logs), "batches", "last_outcome")
    assert summaries == [(1, "committed"), (2, "failed")]
    assert (resumed_run.run_id, failed_run.run_id, 2, 160) in collect_rows(
        resume_chains(logs)
    )


@pytest.mark.parametrize("batches_per_wave", [None, 3])
def test_bad_row_fails_only_its_batch_regardless_of_wave_size(table, batches_per_wave):
    failing_expr = when(col("id") == 130, raise_error("bad row")).otherwise(
        col("payload")
    )
    options = no_pause_options(30, batches_per_wave=batches_per_wave)
    run = GridUpdate(table, backfill().also_setting(payload=failing_expr), options)
    with pytest.raises(Exception, match="bad row"):
        run.execute()
    outcomes = [
        outcome for _, outcome in collect_rows(run.log.read(), "batch_no", "outcome")
    ]
    assert outcomes == ["committed"] * 4 + ["failed"]
    expected_df = generate_transactions(table.spark, 250).filter(
        pending() & (col("id") >= 122)
    )
    assert collect_values(table.read(pending()), "id") == collect_values(
        expected_df, "id"
    )


def test_concurrent_insert_is_preserved_and_backfilled(spark, table):
    inserts = [f"INSERT INTO {table.name} VALUES (70, 5, NULL, NULL, NULL, 'live', 1)"]

    class UpdateWithConcurrentInsert(GridUpdate):
        def apply(self, wave, guard):
            guard_calls = []

            def insert_before_commit():
                guard_calls.append(guard())
                if len(guard_calls) == 2 and inserts:
                    spark.sql(inserts.pop())

            return super().apply(wave, insert_before_commit)

    delete_rows(table, col("id") == 70)
    run = UpdateWithConcurrentInsert(table, backfill(), no_pause_options(100)).execute()
    assert collect_values(table.read(col("id") == 70), "payload") == ["live"]
    assert collect_values(run.log.read(), "outcome") == ["committed"] * 3
    validate_update(table, backfill(), 250)


@pytest.mark.parametrize(
    "kept", ["batch_no > 0", "batch_no != 2"], ids=["regular", "edited"]
)
def test_run_stops_before_first_batch_that_drifts_from_manifest(spark, table, kept):
    manifest = spark.read.parquet(save_update_manifest(table, backfill(), 60)).filter(
        kept
    )
    path = table.workspace.save_dated("reviewed", manifest)
    run = prepare_update_from_manifest(
        table, path, backfill(), no_pause_options(60, stop_on_drift=True)
    )
    delete_rows(table, col("id").isin(130, 200))
    with pytest.raises(RowCountMismatch, match="found 36 rows to change where 37"):
        run.execute()
    log_rows = collect_rows(
        run.log.read(), "batch_no", "outcome", "expected_rows", "found_rows"
    )
    assert (log_rows[0][1], log_rows[-1]) == ("committed", (3, "stopped", 37, 36))
    assert table.read(pending() & col("id").between(122, 181)).count() == 36
    with pytest.raises(ValueError, match="saved plan"):
        backfill_by_range(table, backfill(), no_pause_options(60, stop_on_drift=True))


def test_locked_row_fails_its_batch_mid_wave(spark, table):
    locked_keys_df = make_df(
        spark, "id bigint", [(5,), (None,), (100,), (100,), (200,)]
    )
    run = GridUpdate(table, backfill(), no_pause_options(40), held=locked_keys_df)
    with pytest.raises(RowHeld):
        run.execute()
    assert collect_rows(run.log.read(), "batch_no", "outcome", "error") == [
        (1, "committed", None),
        (2, "committed", None),
        (3, "failed", "RowHeld: another session holds id 100"),
    ]
    assert collect_values(table.read(pending()), "id")[0] == 82


def test_timeout_cancels_running_batch_mid_wave(table):
    delay_ms = when(col("id").between(102, 201), 5000).otherwise(0).cast("long")
    sleep_expr = java_method(lit("java.lang.Thread"), lit("sleep"), delay_ms)
    run = GridUpdate(
        table,
        backfill().also_setting(payload=sleep_expr),
        no_pause_options(100, timeout_seconds=8),
    )
    start_time = time.monotonic()
    with pytest.raises(BatchTimeout):
        run.execute()
    assert time.monotonic() - start_time < 60
    log_rows = collect_rows(run.log.read(), "batch_no", "outcome", "changed_rows")
    assert log_rows == [(1, "committed", 64), (2, "cancelled", None)]
    assert table.read(pending()).count() == 160 - 64


def test_time_limit_clears_job_tags_on_exception(spark):
    with pytest.raises(KeyError), time_limit(spark, 60):
        raise KeyError
    assert list(spark.sparkContext.getJobTags()) == []


def test_run_pauses_after_each_commit_and_stops_at_max_batches(table, monkeypatch):
    options = RunOptions(50, pause_seconds=0.25, max_batches=3, batches_per_wave=2)
    run = GridUpdate(table, backfill(), options)
    pauses = []
    monkeypatch.setattr(
        "tablewright.jobs.runs.sleep",
        lambda pause: pauses.append((pause, run.log.read().count())),
    )
    run.execute()
    assert pauses == [(0.25, 2), (0.25, 3)]
    assert (
        collect_values(run.outcomes(), "outcome") == ["committed"] * 3 + ["not_run"] * 2
    )


def test_manifest_without_first_batch_runs_as_grid_and_keeps_batch_numbers(
    spark, workspace, table
):
    manifest = spark.read.parquet(save_update_manifest(table, backfill(), 100))
    workspace.save("trimmed", manifest.filter("batch_no > 1"))
    run = apply_update_manifest(table, workspace.path("trimmed"), backfill())
    assert isinstance(run, GridUpdate)
    log_rows = collect_rows(
        run.log.read(), "batch_no", "batch_size", "expected_rows", "changed_rows"
    )
    assert log_rows == [(2, 100, 64, 64), (3, 100, 32, 32)]
    assert collect_values(table.read(pending()), "id")[-1] == 100


def test_edited_manifest_runs_in_batch_number_order(workspace, tmp_path):
    table = create_pending_table(workspace, list(range(10)))
    manifest_path = tmp_path / "edited.csv"
    manifest_path.write_text("batch_no,from_id,to_id\n30,0,7\n5,4,5\n9,8,2\n12,,9\n")
    options = no_pause_options(10, batches_per_wave=3)
    run = apply_update_manifest(
        table, str(manifest_path), backfill(), options, stamp="stamp"
    )
    assert isinstance(run, ListedUpdate)
    assert collect_rows(run.report(), "batch_no", "updated") == [
        (5, 2),
        (9, 0),
        (12, 0),
        (30, 6),
    ]
    stamps = [stamp for _, stamp in collect_rows(table.read(), "id", "stamp")]
    assert stamps == [30, 30, 30, 30, 5, 5, 30, 30, None, None]


def test_skip_empty_manifest_handles_full_int64_key_range(workspace):
    table = create_pending_table(workspace, [-(2**63), 0, 2**63 - 1])
    manifest_path = save_update_manifest(table, backfill(), skip_empty=True)
    apply_update_manifest(table, manifest_path, backfill(), stamp="stamp")
    assert collect_values(table.read(), "stamp") == [
        1,
        2**63 // 5000 + 1,
        (2**64 - 1) // 5000 + 1,
    ]


def test_rejects_malformed_missing_or_ambiguous_manifest(
    spark, workspace, table, tmp_path
):
    (tmp_path / "typo.csv").write_text("to_id,batch_no,from_id\n1o,1,5\n")
    with pytest.raises(Exception, match="invalid to_id: 1o"):
        apply_update_manifest(table, str(tmp_path / "typo.csv"), backfill())
    (tmp_path / "other.csv").write_text("batch_no,from_id,until\n1,1,5\n")
    with pytest.raises(PlanError, match="to_id"):
        apply_update_manifest(table, str(tmp_path / "other.csv"), backfill())
    with pytest.raises(PlanError, match="no plan"):
        apply_update_manifest(table, workspace.path("nowhere"), backfill())
    workspace.save(
        "twice", make_df(spark, EDITED_MANIFEST.schema, [(1, 1, 5), (1, 6, 9)])
    )
    with pytest.raises(PlanError, match="batch_no"):
        apply_update_manifest(table, workspace.path("twice"), backfill())


def test_backfill_by_range_supports_custom_idempotent_change(table):
    uppercase_change = Change(
        col("payload") != upper("payload"), {"payload": upper("payload")}
    )
    backfill_by_range(table, uppercase_change)
    assert collect_values(table.read(), "payload") == ["XXX"] * 250
    with pytest.raises(ValidationFailed, match="instead of 251"):
        validate_update(table, uppercase_change, 251)
    with pytest.raises(ValidationFailed, match="250 keys"):
        validate_table_equals(
            table, generate_transactions(table.spark, 250, payload_bytes=3)
        )


@pytest.mark.parametrize(
    "options",
    [
        {"batch_size": 0},
        {"batch_size": -1},
        {"pause_seconds": -0.01},
        {"pause_seconds": float("nan")},
        {"timeout_seconds": 0},
        {"max_batches": -1},
        {"batches_per_wave": 0},
    ],
)
def test_rejects_invalid_run_options(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        RunOptions(**options)


def test_throttle_backs_off_during_sustained_slowdown_and_recovers():
    throttle = Throttle(max_steps=2, memory=4, calm_waves=2)
    history = []
    base_options = RunOptions(batch_size=100, pause_seconds=1)
    for seconds_per_row in [1] * 3 + [3] * 12 + [1] * 5:
        options = throttle.pace(base_options)
        history.append((options.batch_size, options.pause_seconds))
        throttle.observe(1 + seconds_per_row * options.batch_size, options.batch_size)
        throttle.observe(1, rows=0)
    assert history == [(100, 1)] * 4 + [(50, 2)] + [(25, 4)] * 12 + [(50, 2)] * 2 + [
        (100, 1)
    ]


def test_slow_wave_reduces_subsequent_batch_size(spark, table, complete):
    costs_df = make_df(spark, RANGE_COSTS.schema, [(0, 100), (102, 500)])
    options = no_pause_options(50, batches_per_wave=2)
    run = CostedAdaptiveUpdate(table, backfill(), costs_df, options).execute()
    validate_table_equals(table, complete)
    assert collect_rows(
        run.log.read(), "from_id", "to_id", "batch_size", "pause_seconds"
    )[3:] == [
        (152, 201, 50, 0),
        (202, 226, 25, 0.1),
        (227, 250, 25, 0.1),
    ]
    assert collect_values(run.outcomes(), "outcome") == ["committed"] * 6


def test_throttle_observes_row_count_of_each_wave(table):
    class RecordingThrottle(Throttle):
        rows = []

        def observe(self, seconds, rows):
            self.rows.append(rows)

    AdaptiveUpdate(
        table,
        backfill(),
        no_pause_options(100, batches_per_wave=2),
        RecordingThrottle(),
    ).execute()
    assert RecordingThrottle.rows == [128, 32]
