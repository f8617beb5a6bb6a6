"""Table layouts that distribute rows across partitions and files.

Changes rewrite whole partitions, so a layout serves the same purpose for a Parquet table as an
index does for a database table: it limits how much data a batch has to touch.
"""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from itertools import pairwise
from statistics import median

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month, pmod, shiftright, year

from tablewright.functions.instants import epoch_day, to_utc, utc_day
from tablewright.settings import ROWS_PER_FILE
from tablewright.storage.scratch import parquet_writer
from tablewright.storage.sizing import (
    MIN_ROWS_PER_FILE,
    has_oversized_partition,
    repartition_by_range,
)

PARTITION = "part"

FILES_PER_RANGE = 8

_DENSITY_SAMPLES = 16
_FILE = "_file"

KeyedJoin = Callable[[DataFrame, DataFrame, list[str]], DataFrame]
"""Joins table rows with keys on the given columns and returns new rows with the same columns."""


@dataclass(frozen=True)
class Layout(ABC):
    """A partitioning scheme that maps each row, identified by ``key``, to a partition number."""

    key: str

    @property
    @abstractmethod
    def columns(self) -> tuple[str, ...]:
        """The columns that determine where a row is stored, in file sort order."""

    @abstractmethod
    def partition(self) -> Column:
        """Compute a row's partition number."""

    @abstractmethod
    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition rows so that a write produces a small number of evenly sized files."""

    def arrange_if_crowded(self, df: DataFrame) -> DataFrame:
        """Repartition rows read from a table only if one task would have too many to sort.

        Spark packs files into tasks by compressed size, regardless of row count.
        """
        return self.arrange(df) if has_oversized_partition(df) else df

    @property
    def is_undivided(self) -> bool:
        """Whether every row falls in partition 0."""
        return False

    def shuffled_join(
        self, df: DataFrame, keys_df: DataFrame, join: KeyedJoin, partition_count: int
    ) -> DataFrame:
        """Join the rows of ``partition_count`` partitions with any number of keys; repartition."""
        return self.arrange(join(df, keys_df, [self.key]))

    def near_keys(self, min_key: int, max_key: int) -> Column:
        """Return a partition pruning filter for keys from ``min_key`` to ``max_key``."""
        return lit(True)

    def not_after(self, time_col: str, upper_bound: Column) -> Column:
        """Return a partition pruning filter for ``time_col`` values up to ``upper_bound``."""
        return lit(True)

    def sort(self, df: DataFrame) -> DataFrame:
        """Add the partition column and sort each task's rows by it and the layout columns."""
        with_partition_df = df.withColumn(PARTITION, self.partition())
        return with_partition_df.sortWithinPartitions(PARTITION, *self.columns)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for this layout. ``df`` should already be repartitioned for it."""
        return parquet_writer(self.sort(df)).partitionBy(PARTITION)

    def to_json(self) -> str:
        """Serialize the layout for the table's catalog entry."""
        return json.dumps({"kind": type(self).__name__, **asdict(self)})

    @staticmethod
    def from_json(text: str) -> "Layout":
        """Deserialize a layout from ``to_json`` output."""
        fields = json.loads(text)
        layout_classes = {cls.__name__: cls for cls in (KeyRanges, Months, Days)}
        return layout_classes[fields.pop("kind")](**fields)


@dataclass(frozen=True)
class KeyRanges(Layout):
    """Partitions of ``2 ** shift`` consecutive integer keys, each hashed into ``buckets`` files.

    Partition numbers wrap modulo ``ranges``, so the partition count stays bounded as new keys
    arrive; ``upkeep.rebalance_key_ranges`` repartitions a table that has outgrown its ranges.
    Rows are bucketed by key if it is ``unique``. Duplicate keys could skew the buckets, so
    otherwise all columns are hashed.
    """

    shift: int = 63
    ranges: int = 1
    buckets: int = 1
    unique: bool = True

    @classmethod
    def growing(cls, key: str, unique: bool = True) -> "KeyRanges":
        """Create a layout for a table of unknown size: one range with the maximum bucket count."""
        return cls(key, buckets=FILES_PER_RANGE, unique=unique)

    @classmethod
    def fit(cls, df: DataFrame, key: str, unique: bool = True) -> "KeyRanges":
        """Size a layout from the row count and, if it needs several ranges, the key distribution.

        Ranges are based on the median key density, so outliers and gaps do not widen them.
        """
        spark, row_count = df.sparkSession, df.count()
        layout = cls.sized(spark, key, row_count, row_count, unique)
        if layout.is_undivided:
            return layout
        probabilities = [i / _DENSITY_SAMPLES for i in range(_DENSITY_SAMPLES + 1)]
        quantiles = df.approxQuantile(key, probabilities, relativeError=0.005) or [0, 0]
        median_gap = int(median(upper - lower for lower, upper in pairwise(quantiles)))
        return cls.sized(spark, key, row_count, median_gap * _DENSITY_SAMPLES, unique)

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        key: str,
        row_count: int,
        span: int,
        unique: bool = True,
    ) -> "KeyRanges":
        """Size a layout for ``row_count`` rows over ``span`` key values.

        Each partition gets at most ``rows_per_range`` rows, which bounds the rewrite cost of a
        single-key change regardless of table or cluster size.
        """
        max_rows = cls.rows_per_range(spark)
        min_file_rows = min(MIN_ROWS_PER_FILE, ROWS_PER_FILE.of(spark))
        buckets = min(max(1, row_count // min_file_rows), FILES_PER_RANGE)
        if row_count <= max_rows:
            return cls(key, buckets=buckets, unique=unique)
        shift = max(1, span * max_rows // row_count).bit_length() - 1
        return cls(
            key,
            shift,
            max(math.ceil(row_count / max_rows), (span >> shift) + 1),
            buckets,
            unique,
        )

    @staticmethod
    def rows_per_range(spark: SparkSession) -> int:
        """Return the target number of rows per partition."""
        return FILES_PER_RANGE * ROWS_PER_FILE.of(spark)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key,)

    @property
    def is_undivided(self) -> bool:
        return self.ranges == 1

    def partition(self) -> Column:
        range_index = shiftright(col(self.key).cast("long"), self.shift)
        return coalesce(pmod(range_index, lit(self.ranges)), lit(0)).cast("int")

    def arrange(self, df: DataFrame) -> DataFrame:
        file_id = self._file([self.key] if self.unique else df.columns)
        return df.withColumn(_FILE, file_id).hint("rebalance", _FILE).drop(_FILE)

    def shuffled_join(
        self, df: DataFrame, keys_df: DataFrame, join: KeyedJoin, partition_count: int
    ) -> DataFrame:
        """Co-partition both sides by output file, so the join and the write share one shuffle."""
        if not self.unique:
            return super().shuffled_join(df, keys_df, join, partition_count)
        task_count = partition_count * self.buckets
        task_id = pmod(self._file([self.key]), lit(task_count)).cast("int")
        sides = (
            s.withColumn(_FILE, task_id).repartitionById(task_count, _FILE)
            for s in (df, keys_df)
        )
        return join(*sides, [_FILE, self.key]).drop(_FILE)

    def near_keys(self, min_key: int, max_key: int) -> Column:
        first = min_key >> self.shift
        last = max_key >> self.shift
        if last - first + 1 >= self.ranges:
            return super().near_keys(min_key, max_key)
        return col(PARTITION).isin(
            [index % self.ranges for index in range(first, last + 1)]
        )

    def _file(self, hash_cols: list[str]) -> Column:
        values = [
            col(name).cast("long") if name == self.key else name for name in hash_cols
        ]
        bucket = pmod(F.hash(*values), lit(self.buckets))
        return self.partition().cast("long") * self.buckets + bucket


@dataclass(frozen=True)
class Periods(Layout):
    """One partition per calendar period of ``time``, sorted by time and key.

    Rows with a null timestamp never expire, so they go to a partition that sorts last.
    """

    time: str

    UNDATED = 2**31 - 1

    @staticmethod
    @abstractmethod
    def number(time_col: Column | str) -> Column:
        """Return the partition number for a timestamp column."""

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.time, self.key)

    def partition(self) -> Column:
        return coalesce(self.number(self.time), lit(self.UNDATED))

    def arrange(self, df: DataFrame) -> DataFrame:
        # Range-partition on the key too, so a bulk import with a single timestamp is still split.
        return repartition_by_range(df, self.columns)

    def not_after(self, time_col: str, upper_bound: Column) -> Column:
        if time_col != self.time:
            return super().not_after(time_col, upper_bound)
        return col(PARTITION) <= self.number(upper_bound)


class Months(Periods):
    """One partition per UTC month, numbered as yyyyMM (e.g. 202604)."""

    @staticmethod
    def number(time_col: Column | str) -> Column:
        day = utc_day(time_col)
        return year(day) * 100 + month(day)

    @staticmethod
    def number_at(timestamp: datetime) -> int:
        """Return the partition number for a timezone-aware datetime."""
        return to_utc(timestamp).year * 100 + to_utc(timestamp).month


class Days(Periods):
    """One partition per UTC day since the epoch. A midnight cutoff needs no partition rewrites."""

    @staticmethod
    def number(time_col: Column | str) -> Column:
        return epoch_day(time_col).cast("int")
