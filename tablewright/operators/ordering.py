"""Window functions that scale to heavily skewed groups.

Spark evaluates a window partition in a single task. An ``Ordering`` uses a plain window only for
groups known to fit in one task. Skewed groups are range-partitioned into blocks. Each block is
windowed independently, then combined with a carry-over aggregate of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.basics import all_of
from tablewright.operators.joins import enable_skew_join
from tablewright.settings import MAX_GROUP_ROWS, max_shuffle_partitions
from tablewright.storage.scratch import materialize

_BLOCK = "_block"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over an ordering. Create one with the factory functions below.

    ``over`` evaluates it over a window, ``summarize`` aggregates a block given each row's sort
    key, and ``combine`` merges a block-local result with the carry-over from other blocks.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool
    backwards: bool = False


def running_sum(value: Column, inclusive: bool = True) -> RunningAggregate:
    """The cumulative sum of ``value`` up to each row, or 0 if there are no non-null values."""
    return RunningAggregate(
        value,
        over=lambda column, window: coalesce(F.sum(column).over(window), lit(0)),
        summarize=lambda column, _: F.sum(column),
        combine=lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
        inclusive=inclusive,
    )


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    """The cumulative maximum of ``value`` up to each row."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.max(column).over(window),
        summarize=lambda column, _: F.max(column),
        combine=greatest,
        inclusive=inclusive,
    )


def latest(value: Column, inclusive: bool = True) -> RunningAggregate:
    """The last non-null ``value`` up to each row (forward fill)."""
    return _nearest_non_null(value, max_by, inclusive, backwards=False)


def previous(value: Column) -> RunningAggregate:
    """The last non-null ``value`` before each row."""
    return latest(value, inclusive=False)


def following(value: Column) -> RunningAggregate:
    """The first non-null ``value`` after each row."""
    return _nearest_non_null(value, min_by, inclusive=False, backwards=True)


def nulls_last(column: str) -> tuple[Column, Column]:
    """Return sort keys that order ``column`` ascending with nulls last."""
    return col(column).isNull(), col(column)


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``group`` and sorted ascending on ``by``, with nulls first.

    ``hot`` matches the rows of skewed groups that must be split, or is None if there are none.
    """

    group: Sequence[str]
    by: Sequence[Column | str]
    hot: Column | None

    @classmethod
    def within(
        cls, rows: DataFrame, group: Sequence[str], by: Sequence[Column | str]
    ) -> "Ordering":
        """Create a per-group ordering that splits groups exceeding one task's share of ``rows``.

        This counts ``rows`` per group. Pass the raw table rather than a joined or deduplicated
        form of it: an upper bound is enough, and then only the group columns are read.
        """
        spark = rows.sparkSession
        group_hash = xxhash64(*group)
        group_sizes_df = rows.groupBy(group_hash.alias("name")).count()
        max_group_size, total_rows = (
            group_sizes_df.agg(F.max("count"), F.sum("count")).fillna(0).first()
        )
        skew_threshold = max(
            MAX_GROUP_ROWS.of(spark), total_rows / max_shuffle_partitions(spark)
        )
        if max_group_size <= skew_threshold:
            return cls(group, by, hot=None)
        # Safe to collect: there are fewer groups above the threshold than shuffle partitions.
        skewed_hashes = [
            row.name
            for row in group_sizes_df.filter(col("count") > skew_threshold).collect()
        ]
        return cls(group, by, hot=group_hash.isin(skewed_hashes))

    @classmethod
    def overall(cls, by: Sequence[Column | str]) -> "Ordering":
        """Create a global ordering for a table of any size."""
        return cls((), by, hot=lit(True))

    @classmethod
    def counted(
        cls, spark: SparkSession, rows: int, by: Sequence[Column | str]
    ) -> "Ordering":
        """Create a global ordering for a table whose row count is known to be at most ``rows``."""
        return (
            cls.overall(by)
            if rows > MAX_GROUP_ROWS.of(spark)
            else cls((), by, hot=None)
        )

    def distinct(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Deduplicate the table whose group sizes were used to build this ordering.

        If no group is skewed, duplicates cannot cause skew either. Rows are then repartitioned by
        the group columns and ``extra_cols``, so the next window or join needs no extra shuffle.
        """
        return (
            rows.repartition(*self.group, *extra_cols) if self.hot is None else rows
        ).distinct()

    def running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregate columns. The order of tied rows is nondeterministic."""
        return self._by_size(
            rows,
            whole=lambda unskewed_df: unskewed_df.withColumns(
                self._windowed(columns, self.group)
            ),
            split=lambda skewed_df: self._running_in_blocks(skewed_df, columns),
        )

    def rank(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each row's 1-based rank within its group, with gaps after ties as in SQL ``RANK``."""
        rank = F.rank().over(Window.partitionBy(*self.group).orderBy(*self.by))
        return self._by_size(
            rows,
            whole=lambda unskewed_df: unskewed_df.withColumn(
                output_col, rank.cast("long")
            ),
            split=lambda skewed_df: self._rank_in_blocks(skewed_df, output_col),
        )

    def recent(
        self, rows: DataFrame, output_col: str, value: Column, count: int
    ) -> DataFrame:
        """Add the last ``count`` non-null values before each row as an array, oldest first."""
        values = when(value.isNotNull(), F.array(value))
        return self._by_size(
            rows,
            whole=lambda unskewed_df: _with_trailing_elements(
                unskewed_df, self.group, self.by, values, count, output_col
            ),
            split=lambda skewed_df: self._tails_in_blocks(
                skewed_df, values, count, output_col
            ),
        ).drop("_tail")

    def _by_size(
        self, rows: DataFrame, whole: Transform, split: Transform
    ) -> DataFrame:
        if self.hot is None:
            return whole(rows)
        return split(rows.filter(self.hot)).unionByName(whole(rows.filter(~self.hot)))

    def _running_in_blocks(
        self, rows: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        blocks_df = self._in_blocks(rows)
        sort_key = struct(*self.by)
        summaries_df = blocks_df.groupBy(*self.group, _BLOCK).agg(
            *(
                spec.summarize(spec.value, sort_key).alias(name)
                for name, spec in columns.items()
            )
        )
        carry_exprs = {
            name: spec.over(
                col(name), _running_window(self.group, [_BLOCK], False, spec.backwards)
            )
            for name, spec in columns.items()
        }
        partial_df = self._by_block(blocks_df).withColumns(
            self._windowed(columns, [*self.group, _BLOCK])
        )
        combiners = {name: spec.combine for name, spec in columns.items()}
        return self._carry(partial_df, summaries_df.withColumns(carry_exprs), combiners)

    def _rank_in_blocks(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Rank each distinct sort key once, since range partitioning cannot split tied rows."""
        keyed_df = rows.withColumn("_tie", struct(*self.group, *self.by))
        tie_counts_df = keyed_df.groupBy(*self.group, "_tie").agg(
            F.count("*").alias("_tied")
        )
        preceding_count = running_sum(col("_tied"), inclusive=False)
        offsets_df = replace(self, by=["_tie"])._running_in_blocks(
            tie_counts_df, {"_before": preceding_count}
        )
        ranks_df = offsets_df.select("_tie", (col("_before") + 1).alias(output_col))
        return keyed_df.join(enable_skew_join(ranks_df), "_tie").drop("_tie")

    def _tails_in_blocks(
        self, rows: DataFrame, values: Column, count: int, output_col: str
    ) -> DataFrame:
        blocks_df = self._by_block(self._in_blocks(rows))
        partial_df = _with_trailing_elements(
            blocks_df, [*self.group, _BLOCK], self.by, values, count, output_col
        )
        block_tail = latest(col("_tail")).summarize(col("_tail"), struct(*self.by))
        summaries_df = partial_df.groupBy(*self.group, _BLOCK).agg(
            block_tail.alias("_values")
        )
        carry_df = _with_trailing_elements(
            summaries_df, self.group, [_BLOCK], col("_values"), count, output_col
        )

        def prepend(local_values: Column, preceding_values: Column) -> Column:
            return _last(concat(preceding_values, local_values), count)

        return self._carry(partial_df, carry_df, {output_col: prepend})

    def _windowed(
        self, columns: dict[str, RunningAggregate], group: Sequence[str]
    ) -> dict[str, Column]:
        return {
            name: spec.over(
                spec.value,
                _running_window(group, self.by, spec.inclusive, spec.backwards),
            )
            for name, spec in columns.items()
        }

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so block IDs are only stable once materialized.
        partitioned_df = rows.repartitionByRange(*self.group, *self.by)
        return materialize(partitioned_df.withColumn(_BLOCK, spark_partition_id()))

    def _by_block(self, blocks_df: DataFrame) -> DataFrame:
        return blocks_df.repartitionById(
            max_shuffle_partitions(blocks_df.sparkSession), col(_BLOCK)
        )

    def _carry(
        self,
        partial_df: DataFrame,
        summaries_df: DataFrame,
        combiners: dict[str, Callable[[Column, Column], Column]],
    ) -> DataFrame:
        """Combine block-local results with the carry-over from other blocks in the same group."""
        join_keys = [*self.group, _BLOCK]
        carry = col("_carried")
        # Safe to broadcast: at most one row per block plus one per skewed group, so no more than
        # twice the number of tasks.
        carry_df = broadcast(
            summaries_df.select(struct(*join_keys, *combiners).alias("_carried"))
        )
        joined_df = partial_df.join(
            carry_df, all_of(col(key).eqNullSafe(carry[key]) for key in join_keys)
        )
        combined_exprs = {
            name: combine(col(name), carry[name]) for name, combine in combiners.items()
        }
        return joined_df.withColumns(combined_exprs).drop("_carried", _BLOCK)


def _nearest_non_null(
    value: Column,
    agg_fn: Callable[[Column, Column], Column],
    inclusive: bool,
    backwards: bool,
) -> RunningAggregate:
    return RunningAggregate(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(window),
        summarize=lambda column, sort_key: agg_fn(
            column, when(column.isNotNull(), sort_key)
        ),
        combine=coalesce,
        inclusive=inclusive,
        backwards=backwards,
    )


def _running_window(
    group: Sequence[str],
    by: Sequence[Column | str],
    inclusive: bool,
    backwards: bool = False,
) -> WindowSpec:
    order_by = [desc(column) for column in by] if backwards else by
    frame_end = Window.currentRow if inclusive else -1
    return (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _with_trailing_elements(
    rows: DataFrame,
    group: Sequence[str],
    by: Sequence[Column | str],
    arrays: Column,
    count: int,
    output_col: str,
) -> DataFrame:
    """Add the last ``count`` array elements up to each row.

    ``_tail`` includes the current row's elements; ``output_col`` excludes them.
    """
    current_values = col("_own")
    trailing_window = (
        Window.partitionBy(*group, current_values.isNull())
        .orderBy(*by)
        .rowsBetween(1 - count, 0)
    )
    previous_tail = last("_tail", ignorenulls=True).over(
        _running_window(group, by, inclusive=False)
    )
    return (
        rows.withColumn("_own", arrays)
        .withColumn(
            "_gathered", flatten(collect_list(current_values).over(trailing_window))
        )
        .withColumn(
            "_tail", when(current_values.isNotNull(), _last(col("_gathered"), count))
        )
        .withColumn(output_col, coalesce(previous_tail, F.array()))
        .drop("_own", "_gathered")
    )


def _last(array: Column, count: int) -> Column:
    return F.slice(array, greatest(size(array) - count + 1, lit(1)), count)
