"""Backfills and updates of the transaction table."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tablewright.errors import BatchTimeout, RowCountMismatch, RowHeld
from tablewright.jobs import backfill as jobs
from tablewright.jobs import backups
from tablewright.jobs.adaptive import Throttle
from tablewright.jobs.confirmations import validate_update, validate_table_equals
from tablewright.jobs.recorded_costs import CostedAdaptiveUpdate, CostedUpdate
from tablewright.jobs.recovery import trim_update_plan
from tablewright.jobs.runs import RunOptions
from tablewright.jobs.writes import update_listed, update_rows, upsert_rows
from tablewright.operators import updates
from tablewright.operators.merges import last_per_key
from tablewright.operators.ordering import Ordering
from tablewright.plans import scripts
from tablewright.queries import ledger
from tablewright.queries.ledger import KEY, LINE, PAIRS, TARGETS, NO_PAUSE_OPTIONS
from tablewright.sources.schemas import (
    EDITED_MANIFEST,
    QUEUE_REQUESTS,
    RANGE_COSTS,
    TRANSACTION_LOG,
)
from tablewright.storage.layouts import KeyRanges
from tablewright.storage.scratch import materialize
from tablewright.storage.tables import load_table, open_table
from tablewright.storage.workspace import Workspace

WORK_SET_SIZE = 10
WALL_CLOCK_ZONE = "Europe/Berlin"
ADAPTIVE_WAVES = 6
ADAPTIVE_STEPS = 2


def generated_backfill_run(
    spark: SparkSession, data_dir: str, options: RunOptions = NO_PAUSE_OPTIONS
) -> DataFrame:
    """Backfill missing timestamps from a saved plan, so that the work can be approved in advance.

    Fails if any rows are still pending or were lost. Returns the stored table with the
    ``batch_no`` that updated each row, which is null for rows that needed no update.
    """
    table = ledger.create_transactions_table(spark, data_dir)
    change = ledger.backfill()
    initial_row_count = table.read().count()
    pending_keys = table.freeze(table.read(change.predicate).select(KEY))
    manifest_path = jobs.save_update_manifest(table, change, options.batch_size)
    run = jobs.apply_update_manifest(table, manifest_path, change, options)
    validate_update(table, change, initial_row_count)
    batch_no = run.grid.batch_of(KEY) if pending_keys.count else lit(None)
    return ledger.read_with_annotation(
        table, pending_keys, "batch_no", batch_no.cast("long")
    )


def backfill_by_range(
    spark: SparkSession, data_dir: str, options: RunOptions = NO_PAUSE_OPTIONS
) -> DataFrame:
    """Backfill missing timestamps without a saved plan, for runs that need no approval.

    Returns the committed id ranges, including empty ones, with ``updated`` and ``total_updated``.
    """
    table = ledger.create_transactions_table(spark, data_dir)
    return jobs.backfill_by_range(table, ledger.backfill(), options).report()


def apply_edited_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the id ranges in a manually edited manifest, in batch number order.

    An invalid range is a no-op, and rows in overlapping ranges go to the first batch. Returns every
    batch in the manifest with ``updated`` and ``total_updated``.
    """
    table = ledger.create_transactions_table(spark, data_dir)
    manifest_path = EDITED_MANIFEST.path(data_dir)
    return jobs.apply_update_manifest(
        table, manifest_path, ledger.backfill(), NO_PAUSE_OPTIONS
    ).report()


def backfill_stop_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and abort at the first batch that would block on another session's row lock.

    Returns each range as ``committed``, ``failed`` or ``not_run``, with its pending row count.
    """
    table = ledger.create_transactions_table(spark, data_dir)
    row_locks = ledger.read_row_locks(spark, data_dir, TRANSACTION_LOG)
    run = jobs.GridUpdate(table, ledger.backfill(), NO_PAUSE_OPTIONS, held=row_locks)
    with suppress(RowHeld):
        run.execute()
    batches_df = run.remaining().withColumnRenamed("changed_rows", "updated")
    return batches_df.select(
        "batch_no", "from_id", "to_id", "outcome", "updated", "still_pending"
    )


def backfill_stop_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill when the table drifts from its reviewed plan, then replan and finish.

    The dump is upserted into the table halfway through the first run. Returns the batches that each
    run reached, as ``committed`` or ``stopped``, with their expected and actual row counts.
    """
    table = ledger.create_transactions_table(spark, data_dir)
    change = ledger.backfill()
    options = replace(NO_PAUSE_OPTIONS, stop_on_drift=True)
    first_run = jobs.prepare_update_from_manifest(
        table, jobs.save_update_manifest(table, change), change, options
    )
    first_run.execute(up_to=first_run.plan.count // 2)
    upsert_rows(
        table, last_per_key(ledger.read_valid_lines(spark, data_dir), [KEY], [LINE])
    )
    expected_row_count = table.read().count()
    with suppress(RowCountMismatch):
        first_run.execute()
    manifest_path = jobs.save_update_manifest(table, change)
    resumed_run = jobs.apply_update_manifest(
        table, manifest_path, change, options.resuming(first_run.run_id)
    )
    validate_update(table, change, expected_row_count)
    columns = ["batch_no", "from_id", "to_id", "expected_rows", "found_rows", "outcome"]
    return ledger.union_run_reports(
        [run.log.read().select(*columns) for run in (first_run, resumed_run)]
    )


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill halfway, then replan from the table and resume with smaller batches."""
    table = ledger.create_transactions_table(spark, data_dir)
    change = ledger.backfill()
    initial_row_count = table.read().count()
    first_run = jobs.GridUpdate(table, change, NO_PAUSE_OPTIONS)
    first_run.execute(up_to=first_run.plan.count // 2)
    resume_options = replace(NO_PAUSE_OPTIONS, batch_size=ledger.RESUMED_BATCH_SIZE)
    resumed_run = jobs.resume_backfill(table, change, first_run.run_id, resume_options)
    validate_update(table, change, initial_row_count)
    return ledger.union_run_reports([first_run.report(), resumed_run.report()]).drop(
        "total_updated"
    )


def resume_from_trimmed_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill halfway, then resume its saved plan, skipping batches logged as committed."""
    table = ledger.create_transactions_table(spark, data_dir)
    change = ledger.backfill()
    first_run = jobs.prepare_update_from_manifest(
        table, jobs.save_update_manifest(table, change), change, NO_PAUSE_OPTIONS
    )
    first_run.execute(up_to=first_run.plan.count // 2)

    table = open_table(Workspace.at(spark, table.workspace.home), TRANSACTION_LOG.name)
    resume_options = NO_PAUSE_OPTIONS.resuming(first_run.run_id)
    resumed_run = jobs.apply_update_manifest(
        table, trim_update_plan(table), change, resume_options
    )
    return ledger.union_run_reports([first_run.report(), resumed_run.report()]).drop(
        "total_updated"
    )


def trim_update_script(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Stop a backfill halfway, then trim its script to the blocks that still have pending rows.

    The script is written to ``path``, by default in the run's workspace. Returns the blocks read
    back from the trimmed script.
    """
    table = ledger.create_transactions_table(spark, data_dir)
    change = ledger.backfill()
    path = path or table.workspace.path("backfill.sql")
    run = jobs.GridUpdate(table, change, NO_PAUSE_OPTIONS)
    source_table = f"{ledger.MONITORING_SCOPE.schema}.{TRANSACTION_LOG.name}"
    script_df = scripts.render_updates(run.plan.batches, source_table, KEY, PAIRS)
    scripts.export_statements(script_df, path)
    run.execute(up_to=run.plan.count // 2)

    pending_blocks_df = scripts.trim_update_script(
        path, table.read(), KEY, change.predicate
    )
    ranked_df = Ordering.counted(spark, run.plan.count, ["ord"]).rank(
        pending_blocks_df, "position"
    )
    blocks_df = scripts.read_update_script(spark, path).join(ranked_df, "ord")
    return blocks_df.select(
        "position",
        col("ord").alias("batch_no"),
        "from_id",
        "to_id",
        "pending_rows",
        "statement",
    )


def batch_timeout_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel the first batch to exceed the ten-minute timeout, keep earlier commits, and resume.

    Batch durations come from ``range_costs``. The second run simulates a retry after the slowdown
    has cleared. Returns the logs of both runs.
    """
    table = ledger.create_transactions_table(spark, data_dir)
    change = ledger.backfill()
    initial_row_count = table.read().count()
    first_run = CostedUpdate(
        table, change, RANGE_COSTS.read(spark, data_dir), NO_PAUSE_OPTIONS
    )
    with suppress(BatchTimeout):
        first_run.execute()
    resumed_run = jobs.resume_backfill(
        table, change, first_run.run_id, NO_PAUSE_OPTIONS
    )
    validate_update(table, change, initial_row_count)
    updated_count = coalesce("changed_rows", lit(0)).alias("updated")
    logs_df = ledger.union_run_reports([first_run.log.read(), resumed_run.log.read()])
    return logs_df.select(
        "run_no", "batch_no", "from_id", "to_id", "outcome", updated_count
    )


def adaptive_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle a backfill with smaller batches and longer pauses while ``range_costs`` are high."""
    table = ledger.create_transactions_table(spark, data_dir)
    change = ledger.backfill()
    costs_df = RANGE_COSTS.read(spark, data_dir)
    options = replace(NO_PAUSE_OPTIONS, min_waves=ADAPTIVE_WAVES)
    throttle = Throttle(max_steps=ADAPTIVE_STEPS, commit_seconds=0)
    run = CostedAdaptiveUpdate(table, change, costs_df, options, throttle).execute()
    return run.totals(total_updated="changed_rows").select(
        "batch_no",
        "wave_no",
        "from_id",
        "to_id",
        "batch_size",
        "pause_seconds",
        col("changed_rows").alias("updated"),
        "total_updated",
    )


def backfill_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the backfilled table without writing anything."""
    return updates.backfill_timestamps(TRANSACTION_LOG.read(spark, data_dir), PAIRS)


def scan_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that need a backfill, with a flag for each missing timestamp."""
    return updates.scan_pending(TRANSACTION_LOG.read(spark, data_dir), KEY, PAIRS)


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the created and processed values where ``processed_at`` is before ``created_at``."""
    table = ledger.create_transactions_table(spark, data_dir)
    swap = updates.Change(
        predicate=col("processed_at") < col("created_at"),
        assignments={
            "created_at": col("processed_at"),
            "processed_at": col("created_at"),
            "created_ts": col("processed_ts"),
            "processed_ts": col("created_ts"),
        },
    )
    swapped_keys = table.freeze(table.read(swap.predicate).select(KEY))
    update_rows(table, swap)
    return ledger.read_with_annotation(
        table, swapped_keys, "changed", lit(True)
    ).fillna({"changed": False})


def update_from_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the requested transactions, and return those that were actually updated."""
    table = ledger.create_transactions_table(spark, data_dir)
    updated_keys = update_listed(
        table, QUEUE_REQUESTS.read(spark, data_dir), ledger.backfill()
    )
    return table.read().join(updated_keys.rows, KEY, "left_semi").select(KEY, *TARGETS)


def snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the ten lowest pending ids, backfill the table, and return the rows for those ids."""
    table = ledger.create_transactions_table(spark, data_dir)
    change = ledger.backfill()
    snapshot_df = backups.snapshot_keys(table, change.predicate, limit=WORK_SET_SIZE)
    update_rows(table, change)
    return table.read().join(snapshot_df, KEY, "left_semi").select(KEY, *TARGETS)


def guarded_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only from source values that are plausible epoch microseconds.

    A value in seconds or milliseconds would produce a date in 1970. Rows with such values keep
    their null timestamp, are saved for review, and are flagged as ``quarantined`` in the result.
    """
    table = ledger.create_transactions_table(spark, data_dir)
    update_rows(table, updates.guarded_timestamp_backfill(PAIRS))
    table.workspace.save(
        "doubtful_sources", updates.scan_pending(table.read(), KEY, PAIRS)
    )
    return table.read().select(KEY, *TARGETS, ledger.pending().alias("quarantined"))


def backfill_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with timezone-naive timestamps in Berlin local time and store the table."""
    transactions_df = TRANSACTION_LOG.read(spark, data_dir)
    rename_map = {pair.target: f"{pair.name}_local" for pair in PAIRS}
    local_time_df = updates.backfill_wall_clock(
        transactions_df, PAIRS, WALL_CLOCK_ZONE
    ).withColumnsRenamed(rename_map)
    table = load_table(
        Workspace(spark),
        TRANSACTION_LOG.name,
        local_time_df,
        KeyRanges.fit(transactions_df, KEY),
    )
    return table.read().select(KEY, *rename_map.values())


def backup_and_roll_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up pending rows, backfill and roll back; return the updated and restored timestamps."""
    table = ledger.create_transactions_table(spark, data_dir)
    change = ledger.backfill()
    backup = backups.backup_rows(table, change.predicate)

    def read_timestamps(stage: str) -> DataFrame:
        return table.read().select(
            KEY, *(col(t).alias(f"{stage}_{t}") for t in TARGETS)
        )

    update_rows(table, change)
    backup_df = backups.read_backup(table, backup)
    changed_df = materialize(
        read_timestamps("changed").join(backup_df, KEY, "left_semi")
    )
    backups.roll_back(table, backup)
    validate_table_equals(table, TRANSACTION_LOG.read(spark, data_dir))
    return changed_df.join(read_timestamps("restored"), KEY)
