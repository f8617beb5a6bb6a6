"""Materialization of intermediate results in the cluster's shared folder.

A materialized result survives executor loss, has a known size for join planning and, unlike a
cached result, does not change when its source table does.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import array, inline, struct

from tablewright.storage.folders import Folder, unique_name

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_by_application: dict[str, Folder] = {}
_scoped_scratch_folder: ContextVar[Folder | None] = ContextVar(
    "passing_folder", default=None
)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that records min/max statistics for timestamps.

    Spark's default timestamp encoding has no statistics and can only be changed session-wide.
    """
    df.sparkSession.conf.set(
        "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )
    return df.write.format("parquet")


def write_and_read(df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` to a folder that must not already exist, and read it back."""
    parquet_writer(df).save(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return it with its lineage truncated."""
    return write_and_read(
        df, _get_scratch_folder(df.sparkSession) / unique_name("rows")
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get


def literal_rows(spark: SparkSession, rows: list[dict[str, Column]]) -> DataFrame:
    """Build a small DataFrame from literals without starting a Python worker."""
    structs = [
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that this thread materialized inside the block."""
    folder = _get_scratch_folder(spark) / unique_name("passing")
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each job's shuffle files as soon as it ends, not at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate and shuffle files."""
    output_folder = _get_scratch_folder(spark) / unique_name("rows")
    with releasing_shuffles(spark), passing_scratch(spark):
        return write_and_read(build_df(), output_folder)


def discard_scratch(spark: SparkSession) -> None:
    """Delete this application's intermediate results, invalidating DataFrames built on them."""
    folder = _scratch_by_application.pop(spark.sparkContext.applicationId, None)
    if folder is not None:
        folder.remove()


def _get_scratch_folder(spark: SparkSession) -> Folder:
    if (folder := _scoped_scratch_folder.get()) is not None:
        return folder
    app_id = spark.sparkContext.applicationId
    return _scratch_by_application.setdefault(app_id, Folder.fresh(spark, "scratch"))
