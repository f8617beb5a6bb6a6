"""Point-in-time batch features and a chronological train/test split."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    lit,
    ln,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tablewright.functions.batches import duration_us
from tablewright.operators.numbering import POSITION, number_rows
from tablewright.reports.runs import BATCH_KEY, batch_ordering
from tablewright.storage.scratch import materialize

RECENT_BATCHES = 10
TRAINING_PERCENT = 70
SURGE_COLUMNS = ("surge_1", "surge_2", "surge_3", "surge_4")

# A batch's fixed cost, expressed in rows, so that nearly empty batches do not look slow.
_OVERHEAD_ROWS = 100


@dataclass(frozen=True)
class TrainTestSplit:
    """Earlier batches for training and later batches held out for prediction."""

    training: DataFrame
    training_rows: int
    held_out: DataFrame


def build_batch_features(log: DataFrame) -> DataFrame:
    """Build features from each batch's plan and its run's recent batches with a known duration.

    *Work* is the log of a row count, and *pace* is the log of microseconds per row.
    Besides the prediction targets ``outcome`` and ``duration_us``, the columns are:

    - ``work``: from the expected rows, falling back to the recent median, then the batch size;
    - ``usual_pace``: the median of the recent paces, null for a run's first batch;
    - ``surge_1`` to ``surge_4``: each of the last four paces minus that median, or 0 if missing.
    """
    base_cols = ["batch_size", "expected_rows", "started_at", "outcome"]
    batches = log.select(
        *BATCH_KEY, *base_cols, "changed_rows", duration_us().alias("duration_us")
    )
    log_rows = _log_row_count(coalesce("changed_rows", "expected_rows", "batch_size"))
    timing = struct(
        (ln("duration_us") - log_rows).alias("pace"), log_rows.alias("work")
    )
    valid_timing = when(col("duration_us").isNotNull(), timing)
    ordering = batch_ordering(log)
    with_recent = ordering.recent(
        ordering.distinct(batches), "recent", valid_timing, RECENT_BATCHES
    )

    paces = col("recent.pace")
    log_expected_rows = _log_row_count(col("expected_rows"))
    log_batch_size = _log_row_count(col("batch_size"))
    surge_features = {
        name: coalesce(try_element_at(paces, lit(-lag)) - col("usual_pace"), lit(0.0))
        for lag, name in enumerate(SURGE_COLUMNS, start=1)
    }
    return (
        with_recent.withColumn("usual_pace", _median(paces))
        .withColumn(
            "work",
            coalesce(log_expected_rows, _median(col("recent.work")), log_batch_size),
        )
        .withColumns(surge_features)
        .drop("recent", "changed_rows", "expected_rows", "batch_size")
    )


def split_by_time(batches: DataFrame) -> TrainTestSplit:
    """Split batches chronologically, using the earliest ``TRAINING_PERCENT`` for training."""
    # Materialize first: sorting reads its input twice (once to sample), and features are expensive.
    ordered = number_rows(materialize(batches), ["started_at", *BATCH_KEY])
    cutoff = ordered.count * TRAINING_PERCENT // 100
    train_df = ordered.between(1, cutoff)
    test_df = ordered.between(cutoff + 1, ordered.count)
    return TrainTestSplit(train_df.drop(POSITION), cutoff, test_df.drop(POSITION))


def _log_row_count(row_count: Column) -> Column:
    return when(
        row_count.isNotNull(), ln(greatest(row_count, lit(0.0)) + _OVERHEAD_ROWS)
    )


def _median(values: Column) -> Column:
    return get(sort_array(values), shiftright(size(values) - 1, 1))
