"""Load saved manifests as executable plans.

Manifests are stored as Parquet or, for manual editing, as CSV with a header row. CSV paths must
end in ``.csv``.
"""

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    greatest,
    least,
    lit,
    raise_error,
    struct,
    try_add,
    try_subtract,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField, StructType

from tablewright.errors import PlanError
from tablewright.operators.numbering import POSITION, count_batches, number_rows
from tablewright.plans.key_grid import KeyGrid, batch_indexes
from tablewright.sources.schemas import EDITED_MANIFEST
from tablewright.storage.folders import qualified_path

UPDATE_PLAN_SCHEMA = f"{EDITED_MANIFEST.schema}, expected_rows bigint"
DELETE_PLAN_SCHEMA = (
    "batch_no bigint, offset_no bigint, batch_size bigint, cutoff timestamp_ltz"
)


@dataclass(frozen=True)
class Plan:
    """A sequence of ``count`` batches, each with a 1-based ``POSITION`` ordered by ``batch_no``.

    ``first_batch`` is the starting batch number if the numbers are consecutive. ``path`` is set if
    the plan was read from storage.
    """

    batches: DataFrame
    count: int
    first_batch: int | None = None
    path: str | None = None

    @classmethod
    def of(cls, manifest_df: DataFrame) -> "Plan":
        """Build a plan from a manifest. Batch numbers may have gaps."""
        return _validate_and_aggregate(manifest_df)[0]

    @classmethod
    def consecutive(
        cls, manifest_df: DataFrame, count: int, first_batch: int = 1
    ) -> "Plan":
        """Build a plan from ``count`` batches that are known to be numbered consecutively."""
        position = col("batch_no") - first_batch + 1
        return cls(manifest_df.withColumn(POSITION, position), count, first_batch)

    @classmethod
    def on_grid(cls, spark: SparkSession, grid: KeyGrid) -> "Plan":
        """Build a plan with one batch per range in ``grid``."""
        return cls.consecutive(grid.batches(spark), grid.count, grid.first_batch)

    @classmethod
    def for_rows(cls, spark: SparkSession, row_count: int, batch_size: int) -> "Plan":
        """Build a plan with the fewest batches of ``batch_size`` that cover ``row_count`` rows."""
        batch_count = count_batches(row_count, batch_size)
        batches_df = batch_indexes(spark, batch_count).select(
            (col("id") + 1).alias("batch_no")
        )
        return cls.consecutive(batches_df, batch_count).filled_with(
            row_count, batch_size
        )

    def filled_with(self, row_count: int, batch_size: int) -> "Plan":
        """Set ``expected_rows`` by allocating ``row_count`` rows to the batches in order."""
        remaining_rows = greatest(row_count - (col(POSITION) - 1) * batch_size, lit(0))
        expected_rows = least(remaining_rows, lit(batch_size))
        return replace(
            self, batches=self.batches.withColumn("expected_rows", expected_rows)
        )

    def after(self, offset: int) -> "Plan":
        """Skip the first ``offset`` batches. The remaining batches keep their ``batch_no``."""
        position = col(POSITION) - offset
        remaining_df = self.batches.filter(position > 0).withColumn(POSITION, position)
        first_batch = None if self.first_batch is None else self.first_batch + offset
        return replace(
            self,
            batches=remaining_df,
            count=self.count - offset,
            first_batch=first_batch,
        )

    def between(self, first: int, last: int) -> DataFrame:
        """Return the batches at positions ``first`` through ``last``."""
        return self.batches.filter(col(POSITION).between(first, last))

    def name_batches(self, df: DataFrame) -> DataFrame:
        """Add the ``batch_no`` that corresponds to each row's ``POSITION``."""
        if self.first_batch is None:
            return df.join(self.batches.select(POSITION, "batch_no"), POSITION)
        return df.withColumn("batch_no", col(POSITION) - 1 + self.first_batch)

    def with_changed_rows(
        self, first: int, last: int, df: DataFrame, count: Column
    ) -> DataFrame:
        """Return the batches at positions ``first`` through ``last`` with ``changed_rows`` added.

        ``changed_rows`` is the ``count`` aggregate over ``df`` per ``POSITION``, defaulting to 0.
        """
        counts_df = df.groupBy(POSITION).agg(count.alias("changed_rows"))
        return (
            self.between(first, last)
            .join(counts_df, POSITION, "left")
            .fillna({"changed_rows": 0})
        )


def read_update_plan(spark: SparkSession, path: str) -> tuple[Plan, KeyGrid | None]:
    """Read an update plan and its ``KeyGrid``, which is ``None`` if the ranges are irregular."""
    from_id, to_id = col("from_id"), col("to_id")
    plan, stats = _validate_and_aggregate(
        _read(spark, path, UPDATE_PLAN_SCHEMA),
        lo=F.min(from_id),
        hi=F.max(to_id),
        span=try_subtract(F.max(to_id), F.min(from_id)),
        width=try_add(F.max(try_subtract(to_id, from_id)), lit(1)),
    )
    plan = replace(plan, path=qualified_path(spark, path))
    if stats.span is None or stats.width is None or stats.width <= 0:
        return plan, None
    grid = KeyGrid(stats.lo, stats.hi, stats.width, stats.first_batch)
    if grid.count != plan.count:
        return plan, None
    unmatched_df = grid.batches(spark).join(
        plan.batches, ["batch_no", "from_id", "to_id"], "anti"
    )
    return plan, grid if unmatched_df.isEmpty() else None


def read_delete_plan(spark: SparkSession, path: str) -> tuple[Plan, int, datetime]:
    """Read a delete plan, along with the batch size and cutoff that all its batches must share."""
    settings = struct("batch_size", unix_micros("cutoff").alias("cutoff"))
    manifest_df = _read(spark, path, DELETE_PLAN_SCHEMA)
    plan, stats = _validate_and_aggregate(
        manifest_df, lowest=F.min(settings), highest=F.max(settings)
    )
    plan = replace(plan, path=qualified_path(spark, path))
    if plan.count == 0:
        raise PlanError(f"the plan at {path} has no batches")
    batch_size, cutoff_us = stats.lowest
    if (
        stats.lowest != stats.highest
        or None in (batch_size, cutoff_us)
        or batch_size <= 0
    ):
        raise PlanError(
            f"the batches at {path} must share one positive size and one cutoff"
        )
    return (
        plan,
        batch_size,
        datetime.fromtimestamp(0, UTC) + timedelta(microseconds=cutoff_us),
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    expected_schema = StructType.fromDDL(schema)
    is_csv = path.endswith(".csv")
    try:
        reader = spark.read
        raw_df = (
            reader.csv(path, header=True, mode="FAILFAST")
            if is_csv
            else reader.parquet(path)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise PlanError(f"there is no plan at {path}; save one first") from error
    if missing_columns := set(expected_schema.names).difference(
        raw_df.columns, ["expected_rows"]
    ):
        raise PlanError(
            f"the plan at {path} lacks the columns {sorted(missing_columns)}"
        )
    if is_csv:
        return raw_df.select(
            *(_parse_column(raw_df, field) for field in expected_schema)
        )
    return spark.read.schema(expected_schema).parquet(path)


def _parse_column(raw_df: DataFrame, field: StructField) -> Column:
    """Cast a CSV column, matched by name. Invalid values raise so typos never become null bounds."""
    raw_value = (
        col(field.name) if field.name in raw_df.columns else lit(None).cast("string")
    )
    parsed_value = raw_value.try_cast(field.dataType)
    parse_error = raise_error(
        concat(lit(f"the plan has an invalid {field.name}: "), raw_value)
    )
    return when(raw_value.isNotNull(), coalesce(parsed_value, parse_error)).alias(
        field.name
    )


def _validate_and_aggregate(
    manifest_df: DataFrame, **aggregates: Column
) -> tuple[Plan, Row]:
    """Build an ordered plan, validating batch numbers and computing ``aggregates`` in one pass."""
    stats = manifest_df.agg(
        F.count("*").alias("batches"),
        count_distinct("batch_no").alias("numbers"),
        coalesce(F.min("batch_no"), lit(1)).alias("first_batch"),
        coalesce(F.max("batch_no"), lit(0)).alias("last_batch"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    ).first()
    if stats.numbers != stats.batches:
        raise PlanError("every batch of a plan needs a batch_no of its own")
    if stats.last_batch - stats.first_batch + 1 == stats.batches:
        return Plan.consecutive(manifest_df, stats.batches, stats.first_batch), stats
    return Plan(number_rows(manifest_df, ["batch_no"]).rows, stats.batches), stats
