"""Check a manually edited manifest of key ranges for coverage, overlaps and gaps.

A sweep-line algorithm sorts the keys and range bounds together and scans them once, so the cost
does not depend on how wide the ranges are or how often they overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    try_add,
    when,
)

from tablewright.functions.basics import is_true
from tablewright.operators.numbering import POSITION
from tablewright.operators.ordering import Ordering, latest, running_max, running_sum
from tablewright.operators.ranges import min_over_covering_ranges

# Tie-break order for events at the same coordinate.
_START, _KEY, _END = 0, 1, 2


def validate_manifest(
    manifest_df: DataFrame, df: DataFrame, key: str, predicate: Column
) -> DataFrame:
    """Return each batch's ``verdict`` and the count of ``pending_rows`` in its range.

    Invalid ranges are labeled ``null_bound`` or ``inverted``. Valid ranges are compared with the
    maximum upper bound of the preceding ranges and labeled ``overlap``, ``gap_before`` or ``ok``.
    """
    valid_df = manifest_df.filter(_is_valid_range())
    bound_events_df = _to_events(
        valid_df, "from_id", _START, "batch_no", "to_id"
    ).unionByName(
        _to_events(valid_df, "to_id", _END, "batch_no"), allowMissingColumns=True
    )
    coordinate = col("at")
    kind = col("kind")
    max_previous_end = col("reach")
    sweep_df = Ordering.overall(["at", "kind", "batch_no"]).running(
        _union_key_events(bound_events_df, df.filter(predicate), key),
        keys_so_far=running_sum((kind == _KEY).cast("long")),
        reach=running_max(col("to_id"), inclusive=False),
    )
    verdict = (
        when(max_previous_end.isNull(), "ok")
        .when(coordinate <= max_previous_end, "overlap")
        .when(coordinate - 1 > max_previous_end, "gap_before")
        .otherwise("ok")
    )
    bounds_by_batch = sweep_df.filter(kind != _KEY).groupBy("batch_no")
    valid_results_df = bounds_by_batch.agg(
        F.max(when(kind == _START, verdict)).alias("verdict"),
        (F.max("keys_so_far") - F.min("keys_so_far")).alias("pending_rows"),
    )
    invalid_results_df = manifest_df.filter(~_is_valid_range()).select(
        "batch_no",
        when(col("from_id") > col("to_id"), "inverted")
        .otherwise("null_bound")
        .alias("verdict"),
        lit(0).alias("pending_rows"),
    )
    return valid_results_df.unionByName(invalid_results_df)


def find_coverage_gaps(
    manifest_df: DataFrame, df: DataFrame, key: str, predicate: Column
) -> DataFrame:
    """Return the minimum, maximum and count of the matching keys in each coverage gap."""
    start_events_df = _to_events(
        manifest_df.filter(_is_valid_range()), "from_id", _START, "to_id"
    )
    longest_ranges_df = start_events_df.groupBy("at", "kind").agg(
        F.max("to_id").alias("to_id")
    )
    sweep_df = Ordering.overall(["at", "kind"]).running(
        _union_key_events(longest_ranges_df, df.filter(predicate), key),
        reach=running_max(col("to_id")),
    )
    uncovered_df = sweep_df.filter(
        (col("kind") == _KEY) & ~is_true(col("at") <= col("reach"))
    )
    # The running maximum of to_id ("reach") uniquely identifies the gap that follows it.
    gaps_df = uncovered_df.groupBy("reach").agg(
        F.min("at").alias("from_id"),
        F.max("at").alias("to_id"),
        count("*").alias("pending_rows"),
    )
    return gaps_df.drop("reach")


def assign_keys_to_batches(
    batches_df: DataFrame, df: DataFrame, key: str, predicate: Column
) -> DataFrame:
    """Assign each covered, matching key the ``POSITION`` of the first batch that contains it."""
    ranges_df = batches_df.filter(_is_valid_range()).select(
        col("from_id").alias("lo"), col("to_id").alias("hi"), POSITION
    )
    # The first covering batch can only change at the start of a range or just after its end.
    boundaries = array_compact(array("lo", try_add("hi", lit(1))))
    first_batches_df = min_over_covering_ranges(
        ranges_df, ranges_df.select(explode(boundaries).alias("at")), POSITION
    )
    start_events_df = _to_events(
        first_batches_df.fillna({POSITION: 0}), "at", _START, POSITION
    )
    sweep_df = Ordering.overall(["at", "kind"]).running(
        _union_key_events(start_events_df, df.filter(predicate), key),
        owner=latest(col(POSITION)),
    )
    covered_df = sweep_df.filter((col("kind") == _KEY) & (col("owner") > 0))
    return covered_df.select(col("at").alias(key), col("owner").alias(POSITION))


def _is_valid_range() -> Column:
    return is_true(col("from_id") <= col("to_id"))


def _to_events(
    df: DataFrame, coordinate_col: str, kind: int, *extra_cols: str
) -> DataFrame:
    return df.select(
        col(coordinate_col).cast("long").alias("at"),
        lit(kind).alias("kind"),
        *extra_cols
    )


def _union_key_events(events_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    return events_df.unionByName(_to_events(df, key, _KEY), allowMissingColumns=True)
