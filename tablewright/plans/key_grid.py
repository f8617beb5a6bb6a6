"""Fixed-width key ranges, so that a row's batch number can be computed directly from its key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from tablewright.functions.basics import LONG_MAX, int_div
from tablewright.operators.numbering import count_batches, validate_batch_size

_BATCHES_PER_TASK = 1_000_000
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class KeyGrid:
    """Consecutive inclusive ranges of ``width`` keys from ``lo``; the last is clipped to ``hi``.

    Batches are numbered from ``first_batch``. The grid is empty if ``hi`` is less than ``lo``.
    """

    lo: int
    hi: int
    width: int
    first_batch: int = 1

    @classmethod
    def over(cls, df: DataFrame, key: str, width: int) -> "KeyGrid":
        """Build a grid from the minimum to the maximum key in ``df``."""
        validate_batch_size(width)
        lo, hi = df.agg(F.min(key), F.max(key)).first()
        return cls(1, 0, width) if lo is None else cls(lo, hi, width)

    @property
    def count(self) -> int:
        """The number of batches, including empty ones."""
        return count_batches(max(0, self.hi - self.lo + 1), self.width)

    def batch_of(self, key: str) -> Column:
        """Return an expression that maps the ``key`` column to its batch number."""
        return int_div(self._wide(col(key)) - self.lo, self.width) + self.first_batch

    def keys_of(self, first: int, last: int) -> tuple[int, int]:
        """Return the inclusive key bounds of batches ``first`` through ``last``."""
        lo = self.lo + (first - self.first_batch) * self.width
        return lo, min(self.hi, lo + (last - first + 1) * self.width - 1)

    def bounds(self) -> list[Column]:
        """Return the ``from_id`` and ``to_id`` columns computed from ``batch_no``."""
        start = self._wide(col("batch_no") - self.first_batch) * self.width + self.lo
        end = start + least(lit(self.width - 1), self.hi - start)
        return [start.cast("long").alias("from_id"), end.cast("long").alias("to_id")]

    def batches(self, spark: SparkSession) -> DataFrame:
        """Return one row per range, with ``batch_no``, ``from_id`` and ``to_id``."""
        batch_no = (col("id") + self.first_batch).alias("batch_no")
        return (
            batch_indexes(spark, self.count)
            .select(batch_no)
            .select("batch_no", *self.bounds())
        )

    def _wide(self, column: Column) -> Column:
        """Cast to a type wide enough that the difference between two keys cannot overflow."""
        return column.cast(
            "long" if self.hi - self.lo <= LONG_MAX else "decimal(20, 0)"
        )


def batch_indexes(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``id`` values 0 to ``count - 1``, scaling the partition count with ``count``."""
    return spark.range(
        count, numPartitions=min(count // _BATCHES_PER_TASK + 1, _MAX_TASKS)
    )
