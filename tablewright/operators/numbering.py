"""Global row numbering, used to split rows into fixed-size batches."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tablewright.functions.basics import int_div
from tablewright.settings import MAX_GROUP_ROWS
from tablewright.storage.scratch import materialize
from tablewright.storage.sizing import repartition_by_range

POSITION = "_position"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_TASK_MASK = 2**33 - 1

_MERGING_TASKS = 16


@dataclass(frozen=True)
class NumberedRows:
    """Rows materialized in sorted blocks (range partitions), with each block's row offset."""

    blocks: DataFrame
    rows_before: list[int]

    @property
    def count(self) -> int:
        """The total number of rows."""
        return self.rows_before[-1]

    @property
    def rows(self) -> DataFrame:
        """All rows with their 1-based ``POSITION``."""
        return self.between(1, self.count)

    def between(self, first: int, last: int) -> DataFrame:
        """Return rows at positions ``first`` to ``last`` inclusive, reading only their blocks."""
        block_id = col("_block")
        first_block, last_block = (
            bisect_left(self.rows_before, pos) - 1 for pos in (first, last)
        )
        offsets_sql = ", ".join(f"{row_count}L" for row_count in self.rows_before)
        offset = expr(f"array({offsets_sql})")[block_id]
        return (
            self.blocks.filter(block_id.between(first_block, last_block))
            .withColumn(POSITION, offset + col("_row") + 1)
            .filter(col(POSITION).between(first, last))
            .drop("_block", "_row")
        )


def number_rows(df: DataFrame, order_by: Sequence[str]) -> NumberedRows:
    """Number all rows with one range shuffle, avoiding a single-partition ``row_number`` window."""
    sorted_df = repartition_by_range(df, order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
    blocks_df = materialize(
        sorted_df.withColumns({"_block": spark_partition_id(), "_row": row_index})
    )
    block_sizes = dict(blocks_df.groupBy("_block").count().collect())
    ordered_sizes = (
        block_sizes.get(block_id, 0)
        for block_id in range(max(block_sizes, default=0) + 1)
    )
    return NumberedRows(blocks_df, list(accumulate(ordered_sizes, initial=0)))


def first_rows(df: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows of a total order with their ``POSITION``.

    Each scan task keeps its local top N, a fixed number of tasks reduce those, and a final task
    merges the results. Falls back to a distributed sort if ``count`` is too large for one task.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)

    def limit_per_partition(candidates_df: DataFrame) -> DataFrame:
        return candidates_df.sortWithinPartitions(*order_by).filter(row_index < count)

    if count <= MAX_GROUP_ROWS.of(df.sparkSession):
        df = limit_per_partition(
            limit_per_partition(df).repartition(_MERGING_TASKS, *order_by)
        )
    return number_rows_small(df, order_by, count)


def number_rows_small(df: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Like ``first_rows``, for inputs known to be not much larger than ``count`` rows."""
    if count > MAX_GROUP_ROWS.of(df.sparkSession):
        return number_rows(df, order_by).between(1, count)
    top_n_df = df.orderBy(*order_by).limit(count)
    return top_n_df.withColumn(
        POSITION, row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def batch_no_for_position(position: Column | str, batch_size: int) -> Column:
    """Return the 1-based batch number for a 1-based row position."""
    column = col(position) if isinstance(position, str) else position
    return int_div(column - 1, batch_size) + 1


def count_batches(row_count: int, batch_size: int) -> int:
    """Return the number of batches for ``row_count`` rows, including any final partial batch."""
    return -(-row_count // batch_size)


def validate_batch_size(batch_size: int) -> None:
    """Raise ``ValueError`` if ``batch_size`` is not positive, as the job would never finish."""
    if batch_size <= 0:
        raise ValueError(f"batch_size must be positive, got {batch_size}")
