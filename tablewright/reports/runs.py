"""Reports on batch logs, whether collected from databases or written by this library's jobs.

A log has one row per ``run_id`` and ``batch_no``. Duplicate rows are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    size,
    struct,
    try_add,
    unix_micros,
    when,
)

from tablewright.functions.basics import is_true, sum_or_zero
from tablewright.functions.batches import (
    committed_rows,
    duration_us,
    is_committed,
    last_activity,
)
from tablewright.operators.chains import find_roots
from tablewright.operators.joins import union_by_name
from tablewright.operators.ordering import Ordering
from tablewright.operators.ranges import join_points
from tablewright.storage.scratch import materialize

BATCH_KEY = ["run_id", "batch_no"]

_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
_QUANTILE_ACCURACY = 2000


def run_summary(log: DataFrame) -> DataFrame:
    """Summarize each run's target, outcome, batch and row counts, and start and finish times."""
    run_cols = ["server_id", "table_name", "operation", "batch_size"]
    batches = log.select(
        *BATCH_KEY, *run_cols, "outcome", "changed_rows", "started_at", "finished_at"
    ).distinct()
    return batches.groupBy("run_id").agg(
        *(_first_batch_value(name) for name in run_cols),
        max_by("outcome", "batch_no").alias("last_outcome"),
        count("*").alias("batches"),
        count_if(is_committed()).alias("committed_batches"),
        sum_or_zero(committed_rows()).alias("rows_changed"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
    )


def run_spans(log: DataFrame) -> DataFrame:
    """Materialize each run's server and table, with start ``lo`` and end ``hi`` in microseconds."""
    return materialize(
        log.groupBy("run_id").agg(
            _first_batch_value("server_id"),
            _first_batch_value("table_name"),
            unix_micros(F.min("started_at")).alias("lo"),
            unix_micros(F.max(last_activity())).alias("hi"),
        )
    )


def flag_batches(
    log: DataFrame, slow_factor: float = 2, window_size: int = 10, min_samples: int = 3
) -> DataFrame:
    """Flag batches that indicate a run should stop.

    A batch is ``slow`` if it took over ``slow_factor`` times ``baseline_us``, the mean of the
    run's last ``window_size`` timed batches. It has ``unexpected_rows`` if its committed row
    count differs from the planned count.
    """
    unexpected = is_true(committed_rows() != col("expected_rows")).alias(
        "unexpected_rows"
    )
    ordering = batch_ordering(log)
    batches = ordering.distinct(
        log.select(*BATCH_KEY, duration_us().alias("duration_us"), unexpected)
    )
    duration = col("duration_us")
    num_samples = size("recent")
    with_history = ordering.recent(batches, "recent", duration, window_size)
    total = when(
        num_samples >= min_samples,
        aggregate("recent", lit(0.0), lambda acc, x: acc + x),
    )
    return with_history.withColumn("total", total).select(
        *BATCH_KEY,
        duration,
        (col("total") / num_samples).alias("baseline_us"),
        is_true(
            duration.cast("double") * num_samples > col("total") * slow_factor
        ).alias("slow"),
        "unexpected_rows",
    )


def stop_signals(log: DataFrame) -> DataFrame:
    """Count each run's flagged batches and find the first batch at which it should have paused."""
    slow = col("slow")
    unexpected = col("unexpected_rows")
    by_run = flag_batches(log).groupBy("run_id")
    return by_run.agg(
        count_if(slow).alias("slow_batches"),
        count_if(unexpected).alias("unexpected_batches"),
        F.min(when(slow | unexpected, col("batch_no"))).alias("first_flagged_batch"),
    )


def resume_chains(log: DataFrame) -> DataFrame:
    """Trace each run back to its root run, accumulating committed rows across attempts.

    A run whose parent is not in the log is a root. Runs in a parent cycle get nulls.
    """
    batches = log.select(
        *BATCH_KEY, "resumes_run_id", committed_rows().alias("rows")
    ).distinct()
    parent = min_by("resumes_run_id", "batch_no").alias("parent")
    runs = materialize(
        batches.groupBy("run_id").agg(parent, sum_or_zero("rows").alias("rows"))
    )
    parents = runs.select(col("run_id").alias("parent"), col("rows").alias("weight"))
    edges = runs.select(col("run_id").alias("node"), "parent").join(parents, "parent")
    with_roots = runs.join(
        find_roots(edges).drop("parent"), col("run_id") == col("node"), "left"
    )
    is_root = col("node").isNull()
    row_count = col("rows")
    return with_roots.select(
        "run_id",
        when(is_root, col("run_id")).otherwise(col("root")).alias("root_run_id"),
        when(is_root, 1).otherwise(col("depth") + 1).alias("attempt_no"),
        when(is_root, row_count)
        .otherwise(row_count + col("path_weight"))
        .alias("rows_so_far"),
    )


def overlapping_runs(log: DataFrame) -> DataFrame:
    """Find pairs of runs that were active on the same server and table at the same time.

    Two runs overlap if one starts within the other's interval, so only true overlaps are joined.
    """
    table_key = ["server_id", "table_name"]
    runs = run_spans(log).filter(col("lo") < col("hi"))
    run = struct("lo", "run_id", "hi")
    intervals = runs.select(
        *table_key, "lo", (col("hi") - 1).alias("hi"), run.alias("first")
    )
    start_points = runs.select(*table_key, col("lo").alias("at"), run.alias("second"))
    pairs = join_points(intervals, start_points, table_key).filter(
        col("first") < col("second")
    )
    return pairs.select(
        col("first.run_id").alias("first_run_id"),
        col("second.run_id").alias("second_run_id"),
        *table_key,
        (least("first.hi", "second.hi") - col("second.lo")).alias("overlap_us"),
    )


def batch_duration_percentiles(log: DataFrame) -> DataFrame:
    """Compute approximate percentile and max batch durations by table, operation and batch size."""
    group_keys = ["table_name", "operation", "batch_size"]
    durations = log.select(
        *BATCH_KEY, *group_keys, duration_us().alias("duration")
    ).dropna(subset="duration")
    quantiles = percentile_approx(
        "duration", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    grouped = durations.distinct().groupBy(*group_keys)
    return grouped.agg(
        count("*").alias("batches"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("duration").alias("max_us"),
    )


def extract_progress_facts(log: DataFrame) -> DataFrame:
    """Project log rows to the columns that ``run_progress`` needs. Supports streaming."""
    return log.select(
        *BATCH_KEY,
        is_committed().alias("committed"),
        committed_rows().alias("rows"),
        last_activity().alias("last_activity"),
    )


def run_progress(facts: DataFrame) -> DataFrame:
    """Compute each run's progress from the output of ``extract_progress_facts``.

    ``next_batch_no`` is the first batch not known to be committed, so it stops at a missing row.
    """
    batch_no = col("batch_no")
    committed = col("committed")
    # The next batch is either batch 1 or follows a committed batch. Each row emits a candidate;
    # grouping by batch number both deduplicates rows and rules out already committed candidates.
    candidate = when(committed & (batch_no > 0), try_add(batch_no, lit(1))).otherwise(1)
    candidates = facts.select("run_id", candidate.alias("batch_no"))
    by_batch = union_by_name([facts, candidates]).groupBy(*BATCH_KEY)
    batches = by_batch.agg(
        *(F.max(name).alias(name) for name in facts.drop(*BATCH_KEY).columns)
    )
    first_gap = F.min(when(~is_true(committed) & (batch_no > 0), batch_no))
    is_first_committed = bool_or(committed & (batch_no == 1))
    return batches.groupBy("run_id").agg(
        count_if(committed).alias("committed_batches"),
        sum_or_zero("rows").alias("rows_changed"),
        when(is_first_committed, first_gap).otherwise(1).alias("next_batch_no"),
        bool_or(~committed).alias("stopped"),
        F.max("last_activity").alias("last_activity"),
    )


def batch_ordering(log: DataFrame) -> Ordering:
    """Return an ordering by batch number within each run."""
    return Ordering.within(log, ["run_id"], ["batch_no"])


def _first_batch_value(column: str) -> Column:
    return min_by(column, "batch_no").alias(column)
