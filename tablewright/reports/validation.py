"""Pre-run validation of a change and its source data, and post-run audits of its results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    try_subtract,
    unix_micros,
    when,
    xxhash64,
)

from tablewright.functions.basics import all_of, any_of, count_true, is_true, int_div
from tablewright.functions.epochs import Pair, infer_epoch_unit
from tablewright.functions.instants import MICROS_PER_HOUR, MICROS_PER_MINUTE
from tablewright.operators.updates import Change, update_where
from tablewright.plans.key_grid import KeyGrid

# UTC offsets are multiples of 15 minutes and at most 14 hours.
ZONE_STEP_MICROS = 15 * MICROS_PER_MINUTE
MAX_ZONE_OFFSET_MICROS = 14 * MICROS_PER_HOUR


def check_change(df: DataFrame, change: Change) -> DataFrame:
    """Count the rows that a change matches, and those for which it is unsafe or redundant.

    ``still_matching`` rows would be updated again by a resumed run. ``unaltered`` rows would get
    a no-op update. ``overwritten`` rows would lose an existing non-null value.
    """
    columns = list(change.assignments)
    old = col("_before")
    matched_df = df.filter(change.predicate).withColumn("_before", struct(*columns))
    is_changed = {name: ~col(name).eqNullSafe(old[name]) for name in columns}
    is_overwritten = any_of(
        old[name].isNotNull() & is_changed[name] for name in columns
    )
    return update_where(matched_df, change).agg(
        count("*").alias("matched"),
        count_if(change.predicate).alias("still_matching"),
        count_if(~any_of(is_changed.values())).alias("unaltered"),
        count_if(is_overwritten).alias("overwritten"),
    )


def check_epoch_units(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Count rows, non-null targets and mismatched targets per pair and inferred source unit."""
    unpivoted_df = _unpivot_pairs(df, pairs)
    return unpivoted_df.groupBy(
        "pair", infer_epoch_unit(col("source")).alias("unit")
    ).agg(
        count("*").alias("row_count"),
        count("target").alias("filled_rows"),
        count_if(col("target") != col("source")).alias("disagreeing_rows"),
    )


def check_zone_offsets(df: DataFrame, key: str, pairs: Sequence[Pair]) -> DataFrame:
    """Summarize targets that differ from their source by a plausible time zone offset."""
    offset = try_subtract("target", "source")
    is_zone_shift = (
        (offset != 0)
        & offset.between(-MAX_ZONE_OFFSET_MICROS, MAX_ZONE_OFFSET_MICROS)
        & (offset % ZONE_STEP_MICROS == 0)
    )
    shifted_df = _unpivot_pairs(df, pairs, key).filter(is_zone_shift)
    offset_minutes = (
        int_div(offset, MICROS_PER_MINUTE).cast("int").alias("offset_minutes")
    )
    return shifted_df.groupBy("pair", offset_minutes).agg(
        count("*").alias("row_count"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
    )


def audit_change(
    before_df: DataFrame, after_df: DataFrame, key: str, change: Change
) -> DataFrame:
    """Compare table snapshots from before and after ``change`` and return a verdict per key.

    A correct, complete change produces only ``unchanged`` and ``filled``. The other verdicts are
    ``deleted``, ``inserted``, ``wrongly_touched`` (updated without matching the predicate),
    ``still_pending`` (updated partially or not at all) and ``wrongly_valued``.
    ``changed_columns`` counts the columns that differ between the snapshots.
    """
    columns = [name for name in before_df.columns if name != key]
    row = struct(*columns)
    joined_df = before_df.withColumn("_existed", lit(True)).join(
        after_df.select(key, row.alias("_after")), key, "full"
    )
    # Compute the expected values after the join to shuffle fewer columns.
    baseline_df = joined_df.withColumns(
        {"_before": row, "_matched": is_true(change.predicate)}
    )
    comparison_df = update_where(baseline_df, change).withColumn("_due", row)

    old = col("_before")
    new = col("_after")
    expected = col("_due")
    is_pending = all_of(
        new[c].eqNullSafe(old[c]) | new[c].eqNullSafe(expected[c]) for c in columns
    )
    verdict = (
        when(new.isNull(), "deleted")
        .when(col("_existed").isNull(), "inserted")
        .when(
            ~col("_matched"), when(new == old, "unchanged").otherwise("wrongly_touched")
        )
        .when(new == expected, "filled")
        .when(is_pending, "still_pending")
        .otherwise("wrongly_valued")
    )
    changed_count = count_true(~new[c].eqNullSafe(old[c]) for c in columns)
    in_both = col("_existed") & new.isNotNull()
    return comparison_df.select(
        key,
        verdict.alias("verdict"),
        when(in_both, changed_count).alias("changed_columns"),
    )


def audit_delete(
    before_df: DataFrame, after_df: DataFrame, key: str, predicate: Column
) -> DataFrame:
    """Compare table snapshots from before and after a delete and return a verdict per key.

    A correct, complete delete produces only ``deleted`` and ``unchanged``. The other verdicts are
    ``inserted``, ``wrongly_deleted``, ``wrongly_touched`` and ``left_behind``.
    """
    row = struct(*before_df.columns)
    should_delete = col("doomed")
    baseline_df = before_df.select(
        key, row.alias("old"), is_true(predicate).alias("doomed")
    )
    old, new = col("old"), col("new")
    verdict = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), when(should_delete, "deleted").otherwise("wrongly_deleted"))
        .when(new != old, "wrongly_touched")
        .when(should_delete, "left_behind")
        .otherwise("unchanged")
    )
    joined_df = baseline_df.join(after_df.select(key, row.alias("new")), key, "full")
    return joined_df.select(key, verdict.alias("verdict"))


def verdict_counts(verdicts_df: DataFrame) -> DataFrame:
    """Count rows by ``verdict``."""
    return verdicts_df.groupBy("verdict").agg(count("*").alias("row_count"))


def sample_changed_rows(
    df: DataFrame,
    key: str,
    change: Change,
    batch_size: int = 5000,
    per_batch: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``per_batch`` matching rows from each key range, with the change applied.

    Keys are ordered by a seeded hash, so the sample does not depend on row order or retries.
    """
    matched_df = df.filter(change.predicate)
    grid = KeyGrid.over(matched_df, key, batch_size)
    batched_df = matched_df.withColumn("batch_no", grid.batch_of(key))
    # A range holds at most batch_size unique keys, which bounds window partition skew.
    sample_window = Window.partitionBy("batch_no").orderBy(
        xxhash64(key, lit(seed)), key
    )
    ranked_df = batched_df.withColumn("_draw", row_number().over(sample_window))
    return update_where(
        ranked_df.filter(col("_draw") <= per_batch).drop("_draw"), change
    )


def _unpivot_pairs(df: DataFrame, pairs: Sequence[Pair], *id_cols: str) -> DataFrame:
    """Return one row per input row and pair, with source and target in epoch microseconds."""
    pair_structs = [
        struct(
            lit(pair.name).alias("pair"),
            col(pair.source).cast("long").alias("source"),
            unix_micros(pair.target).alias("target"),
        )
        for pair in pairs
    ]
    return df.select(*id_cols, inline(array(*pair_structs)))
