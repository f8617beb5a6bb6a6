"""Dry runs that execute and measure a single batch without writing its output."""

import logging
from dataclasses import dataclass
from datetime import datetime
from time import monotonic

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from tablewright.functions.basics import is_true
from tablewright.operators.deletes import get_oldest_expired_keys
from tablewright.operators.numbering import validate_batch_size
from tablewright.operators.updates import Change, update_where
from tablewright.storage.scratch import literal_rows

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DryRun:
    """The metrics (``figures``), duration and Spark query plan of a dry-run batch."""

    figures: dict[str, int | None]
    seconds: float
    plan: str

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Return the metrics, ``seconds`` and ``plan`` as a single-row DataFrame for saving."""
        metric_cols = {
            name: lit(value).cast("long") for name, value in self.figures.items()
        }
        execution_cols = {"seconds": lit(self.seconds), "plan": lit(self.plan)}
        return literal_rows(spark, [metric_cols | execution_cols])


def dry_run_update(
    df: DataFrame,
    key_col: str,
    min_key: int | None,
    max_key: int | None,
    change: Change,
) -> DryRun:
    """Dry-run an update over an inclusive key range. Null bounds match no rows."""
    batch_df = df.filter(col(key_col).between(lit(min_key), lit(max_key)))
    updated_df = update_where(
        batch_df.withColumn("_matched", is_true(change.predicate)), change
    )
    return _dry_run_batch(
        updated_df,
        {"from_id": min_key, "to_id": max_key},
        rows_in_range=count("*"),
        rows_matched=count_if("_matched"),
        rows_filtered=count_if(~col("_matched")),
    )


def dry_run_delete(
    df: DataFrame, time_col: str, key_col: str, cutoff: datetime, batch_size: int = 5000
) -> DryRun:
    """Dry-run row selection for the next delete batch. Times are reported in epoch microseconds."""
    validate_batch_size(batch_size)
    return _dry_run_batch(
        get_oldest_expired_keys(df, time_col, key_col, cutoff, batch_size),
        {"batch_size": batch_size},
        rows_selected=count("*"),
        oldest_us=F.min(unix_micros(time_col)),
        newest_us=F.max(unix_micros(time_col)),
    )


def _dry_run_batch(
    df: DataFrame, settings: dict[str, int | None], **metrics: Column
) -> DryRun:
    plan = df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {batch}", batch=df
    ).first()[0]
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    start_time = monotonic()
    observed_df.write.format("noop").mode("append").save()
    result = DryRun(settings | observation.get, monotonic() - start_time, plan)
    logger.info(
        "dry run of %.3f seconds: %s\n%s", result.seconds, result.figures, result.plan
    )
    return result
