"""Integer range joins implemented as equi-joins, for ranges of any width or overlap.

Each range is decomposed exactly into a few aligned tiles (bins) whose widths are powers of 8, and
each point falls in one tile of each width. A point is in a range if and only if they share a tile,
in which case they share exactly one. The join therefore has no false positives, and aggregates
can be computed per tile without enumerating the range-point pairs.

Ranges have inclusive bounds in the columns ``lo`` and ``hi``; points are in ``at``. A range with
a null bound, or with ``lo`` greater than ``hi``, is empty.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    try_add,
    try_subtract,
    when,
)

from tablewright.functions.basics import int_div
from tablewright.operators.joins import enable_skew_join, union_by_name
from tablewright.operators.ordering import Ordering, previous, running_sum
from tablewright.storage.scratch import materialize

_BITS_PER_LEVEL = 3
_SIBLINGS = 2**_BITS_PER_LEVEL - 1
_TILE = ["_level", "_tile"]

# Tie-break order for events at the same coordinate.
_LO, _POINT, _HI = range(3)

MergeableAggregate = Callable[[str], Column]
"""An aggregate that can be reapplied to merge its own partial results: sum, min or max."""


def compress_coordinates(
    ranges_df: DataFrame, points_df: DataFrame, group_cols: Sequence[str], key: str
) -> tuple[DataFrame, DataFrame]:
    """Replace each group's point coordinates with dense ranks and remap the range bounds to match.

    Each range contains the same points as before, but its width shrinks to the number of distinct
    points in it, so far fewer tile levels are needed than for microsecond timestamps. The returned
    ranges keep only ``group_cols``, ``key`` and the bounds.
    """
    point_events_df = (
        points_df.select(*group_cols, "at").distinct().withColumn("_kind", lit(_POINT))
    )
    bound_event_dfs = [
        ranges_df.select(
            *group_cols, key, col(bound).alias("at"), lit(kind).alias("_kind")
        )
        for bound, kind in (("lo", _LO), ("hi", _HI))
    ]
    kind, ordinal = col("_kind"), col("_ordinal")
    events_df = materialize(
        union_by_name([point_events_df, *bound_event_dfs]).dropna(subset="at")
    )
    ordering = Ordering.within(events_df, group_cols, ["at", "_kind", key])
    numbered_df = ordering.running(
        events_df, _ordinal=running_sum((kind == _POINT).cast("long"))
    )
    compressed_ranges = numbered_df.filter(kind != _POINT).groupBy(*group_cols, key)
    compressed_ranges = compressed_ranges.agg(
        F.max(when(kind == _LO, ordinal + 1)).alias("lo"),
        F.max(when(kind == _HI, ordinal)).alias("hi"),
    )
    ordinals_df = numbered_df.filter(kind == _POINT).select(*group_cols, "at", ordinal)
    compressed_points = (
        points_df.join(ordinals_df, [*group_cols, "at"])
        .withColumn("at", ordinal)
        .drop("_ordinal")
    )
    return materialize(compressed_ranges), materialize(compressed_points)


def join_points(
    ranges_df: DataFrame, points_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each range to the points it contains within the same group."""
    return (
        _explode_range_tiles(ranges_df)
        .join(
            _explode_point_tiles(points_df, ranges_df, group_cols),
            [*group_cols, *_TILE],
        )
        .drop(*_TILE)
    )


def min_over_covering_ranges(
    ranges_df: DataFrame, points_df: DataFrame, value_col: str
) -> DataFrame:
    """Return each distinct point's minimum ``value_col`` over the ranges containing it, or null."""
    tile_min_df = (
        _explode_range_tiles(ranges_df)
        .groupBy(*_TILE)
        .agg(F.min(value_col).alias(value_col))
    )
    joined_df = _explode_point_tiles(points_df, ranges_df, []).join(
        enable_skew_join(tile_min_df), _TILE, "left"
    )
    return joined_df.groupBy("at").agg(F.min(value_col).alias(value_col))


def aggregate_points(
    ranges_df: DataFrame,
    points_df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    **columns: MergeableAggregate
) -> DataFrame:
    """Aggregate columns of the points in each range, grouped by the range's ``key``.

    Ranges with no points are omitted.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in columns.items()]
    tile_aggs_df = (
        _explode_point_tiles(points_df, ranges_df, group_cols)
        .groupBy(*group_cols, *_TILE)
        .agg(*agg_exprs)
    )
    partial_df = _explode_range_tiles(ranges_df).join(
        enable_skew_join(tile_aggs_df), [*group_cols, *_TILE]
    )
    return partial_df.groupBy(key).agg(*agg_exprs)


def count_distinct_values(
    ranges_df: DataFrame,
    points_df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Count distinct non-null values in each of the points' ``value_cols``, per range ``key``.

    A point is the first occurrence of its value in a range if the previous occurrence is before
    the range. Within a tile, points are sorted by previous occurrence and ranges by lower bound,
    so a single running count yields the result for every range in the tile.
    """
    occurrences_df = points_df.unpivot(
        [*group_cols, "at"], list(value_cols), "_column", "_value"
    )
    occurrences_df = occurrences_df.filter(col("_value").isNotNull()).distinct()
    value_ordering = Ordering.within(
        occurrences_df, [*group_cols, "_column", "_value"], ["at"]
    )
    lagged_df = materialize(
        value_ordering.running(occurrences_df, _mark=previous(col("at")))
    )

    point_events_df = _explode_point_tiles(lagged_df, ranges_df, group_cols).select(
        *group_cols, *_TILE, "_mark", "_column"
    )
    range_events_df = _explode_range_tiles(ranges_df).select(
        *group_cols, *_TILE, col("lo").alias("_mark"), key
    )
    events_df = point_events_df.unionByName(range_events_df, allowMissingColumns=True)
    running_counts = {
        name: running_sum((col("_column") == name).cast("long")) for name in value_cols
    }
    tile_ordering = Ordering.within(
        events_df, [*group_cols, *_TILE], ["_mark", "_column", key]
    )
    tile_counts_df = tile_ordering.running(events_df, **running_counts).filter(
        col("_column").isNull()
    )
    return tile_counts_df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def _explode_range_tiles(ranges_df: DataFrame) -> DataFrame:
    """Explode each range into one row per tile of its minimal exact cover."""
    lo = col("lo")
    hi = col("hi")
    tile = col("_tile")
    first_tile = col("_first")
    last_tile = col("_last")
    offset_mask = bitwise_not(
        call_function("shiftleft", lit(-1).cast("long"), _level_shift_bits())
    )
    full_tile_bounds = {
        "_first": _tile_index(lo) + (lo.bitwiseAND(offset_mask) != 0).cast("long"),
        "_last": _tile_index(hi)
        - (hi.bitwiseAND(offset_mask) != offset_mask).cast("long"),
    }
    # Only siblings of the first and last tiles can have a parent that is not fully covered.
    boundary_tiles = array_union(
        sequence(first_tile, least(last_tile, first_tile.bitwiseOR(_SIBLINGS))),
        sequence(greatest(first_tile, last_tile.bitwiseAND(~_SIBLINGS)), last_tile),
    )
    is_parent_covered = (tile.bitwiseAND(~_SIBLINGS) >= first_tile) & (
        tile.bitwiseOR(_SIBLINGS) <= last_tile
    )
    return (
        ranges_df.filter(lo <= hi)
        .withColumn("_level", explode(sequence(lit(0), _top_level())))
        .withColumns(full_tile_bounds)
        .filter(first_tile <= last_tile)
        .withColumn("_tile", explode(boundary_tiles))
        .filter(~is_parent_covered)
        .drop("_first", "_last")
    )


def _explode_point_tiles(
    points_df: DataFrame, ranges_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Explode each point into its enclosing tiles, up to the top level its group's ranges use."""
    valid_ranges_df = ranges_df.filter(col("lo") <= col("hi"))
    max_level_df = valid_ranges_df.groupBy(*group_cols).agg(
        F.max(_top_level()).alias("_widest")
    )
    if group_cols:
        points_df = points_df.join(enable_skew_join(max_level_df), list(group_cols))
    else:
        points_df = points_df.withColumn(
            "_widest", coalesce(max_level_df.scalar(), lit(0))
        )
    exploded_df = points_df.withColumn(
        "_level", explode(sequence(lit(0), "_widest"))
    ).drop("_widest")
    return exploded_df.withColumn("_tile", _tile_index(col("at")))


def _top_level() -> Column:
    width = try_add(try_subtract("hi", "lo"), lit(1))
    highest_bit = coalesce(length(F.bin(width)) - 1, lit(63))
    return int_div(highest_bit, _BITS_PER_LEVEL).cast("int")


def _level_shift_bits() -> Column:
    return col("_level") * _BITS_PER_LEVEL


def _tile_index(value: Column) -> Column:
    return call_function("shiftright", value.cast("long"), _level_shift_bits())
