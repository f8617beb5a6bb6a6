"""Partition sizing that scales the task count with data volume to keep task sizes bounded."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    octet_length,
    spark_partition_id,
)

from tablewright.functions.basics import sum_or_zero
from tablewright.settings import MAX_BROADCAST_KEYS, ROWS_PER_FILE

MIN_ROWS_PER_FILE = 20_000
TEXT_BYTES_PER_FILE = 2**27

_MOST_FILES_PER_TASK = 2
_MOST_BROADCAST_TEXT_BYTES = 2**24


def estimate_task_count(spark: SparkSession, rows: int, text_bytes: int) -> int:
    """Return a task count of one per estimated file, or more if cores would be left idle."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_FILE)
    return max(1, parallelism, _estimate_file_count(spark, rows, text_bytes))


def repartition_by_range(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Eagerly measure ``rows`` and range-partition them to at most about one file per partition.

    AQE coalesces range partitions but never splits them, so it is only used to size small inputs.
    """
    spark = rows.sparkSession
    size = rows.agg(*_size_metrics(rows)).first()
    if _estimate_file_count(spark, *size) <= 1:
        return rows.repartitionByRange(*order_by)
    return rows.repartitionByRange(estimate_task_count(spark, *size), *order_by)


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Eagerly measure ``rows`` and hash-partition them by ``key`` to about one file per partition.

    Intended for grouping by mostly unique keys, where map-side aggregation has little effect.
    """
    spark = rows.sparkSession
    size = rows.agg(*_size_metrics(rows)).first()
    if _estimate_file_count(spark, *size) <= 1:
        return rows
    return rows.repartition(estimate_task_count(spark, *size), key)


def broadcast_or_repartition(
    keys: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Eagerly measure ``keys`` and prepare them as a join's right side, avoiding oversized tasks.

    A small key set is broadcast, so ``rows`` is not shuffled. A large one is repartitioned based
    on the combined size of both sides, about one file per task, and Spark shuffles ``rows`` to
    match. Intended for mostly unique keys.
    """
    spark, (key_count, key_bytes) = (
        keys.sparkSession,
        keys.agg(*_size_metrics(keys)).first(),
    )
    if (
        key_count <= MAX_BROADCAST_KEYS.of(spark)
        and key_bytes <= _MOST_BROADCAST_TEXT_BYTES
    ):
        return broadcast(keys)
    row_count, row_bytes = rows.agg(*_size_metrics(rows)).first()
    return keys.repartition(
        estimate_task_count(spark, key_count + row_count, key_bytes + row_bytes), *on
    )


def has_oversized_partition(rows: DataFrame) -> bool:
    """Return whether any partition holds more than ``_MOST_FILES_PER_TASK`` files of data."""
    sizes_df = rows.groupBy(spark_partition_id()).agg(*_size_metrics(rows))
    max_rows, max_bytes = sizes_df.agg(F.max("rows"), F.max("text_bytes")).first()
    return (
        _estimate_file_count(rows.sparkSession, max_rows or 0, max_bytes or 0)
        > _MOST_FILES_PER_TASK
    )


def _size_metrics(rows: DataFrame) -> list[Column]:
    text_cols = [
        name.replace("`", "``")
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    text_bytes = sum(
        (sum_or_zero(octet_length(f"`{name}`")) for name in text_cols), lit(0)
    )
    return [count("*").alias("rows"), text_bytes.alias("text_bytes")]


def _estimate_file_count(spark: SparkSession, rows: int, text_bytes: int) -> int:
    return math.ceil(
        max(rows / ROWS_PER_FILE.of(spark), text_bytes / TEXT_BYTES_PER_FILE)
    )
