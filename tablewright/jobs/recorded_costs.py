"""Simulate timeouts and throttling using the recorded cost of each key range.

Updates are actually written, but each batch uses the duration recorded on the source database, so
the simulation hits the same slow key ranges as a real run without waiting for them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tablewright.errors import BatchTimeout
from tablewright.functions.instants import MICROS_PER_SECOND
from tablewright.jobs.adaptive import AdaptiveUpdate, Throttle
from tablewright.jobs.backfill import GridUpdate
from tablewright.jobs.runs import RunOptions, Wave
from tablewright.operators.joins import union_by_name
from tablewright.operators.ordering import Ordering, latest
from tablewright.operators.updates import Change
from tablewright.storage.scratch import materialize
from tablewright.storage.tables import GuardCallback, StoredTable


def get_row_costs(table: StoredTable, change: Change, costs: DataFrame) -> DataFrame:
    """Return the cost in ``seconds`` of each key that needs the change, materialized in key order.

    Each range in ``costs`` starts at ``from_id`` and ends before the next. Keys below the first
    range, and ranges whose ``row_us`` is null or negative, have zero cost.
    """
    seconds = greatest(col("row_us"), lit(0)) / MICROS_PER_SECOND
    ranges = costs.select(col("from_id").alias(table.key), seconds.alias("begins"))
    combined = union_by_name([ranges, table.read(change.predicate).select(table.key)])
    is_key = col("begins").isNull()
    forward_filled = Ordering.overall([table.key, is_key]).running(
        combined, seconds=latest(col("begins"))
    )
    return materialize(
        forward_filled.filter(is_key).drop("begins").fillna({"seconds": 0.0})
    )


class CostedUpdate(GridUpdate):
    """A range update whose waves time out if any batch's recorded cost exceeds the timeout."""

    def __init__(
        self, table: StoredTable, change: Change, costs: DataFrame, options: RunOptions
    ):
        super().__init__(table, change, options)
        row_costs = get_row_costs(table, change, costs)
        by_batch = row_costs.groupBy(self.grid.batch_of(table.key).alias("batch_no"))
        self._batches = materialize(by_batch.agg(F.sum("seconds").alias("seconds")))

    def apply(self, wave: Wave, guard: GuardCallback) -> DataFrame:
        batch_costs = self._batches.filter(
            col("batch_no").between(wave.first, wave.last)
        )
        if not batch_costs.filter(
            col("seconds") > self.options.timeout_seconds
        ).isEmpty():
            raise BatchTimeout(self.options.timeout_seconds)
        return super().apply(wave, guard)


class CostedAdaptiveUpdate(AdaptiveUpdate):
    """An adaptive update throttled by the recorded cost of the rows it changes."""

    def __init__(
        self,
        table: StoredTable,
        change: Change,
        costs: DataFrame,
        options: RunOptions,
        throttle: Throttle | None = None,
    ):
        super().__init__(table, change, options, throttle or Throttle(commit_seconds=0))
        self._rows = get_row_costs(table, change, costs)

    def measure(self, wave: Wave, seconds: float) -> tuple[float, int]:
        row_costs = self._rows.filter(col(self.table.key).between(*self.keys_of(wave)))
        recorded_seconds, row_count = row_costs.agg(
            F.sum("seconds"), count("*")
        ).first()
        return recorded_seconds or 0.0, row_count
