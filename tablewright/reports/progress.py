"""Reports on the size, distribution and progress of backfill and retention work."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lit,
    octet_length,
)

from tablewright.functions.epochs import Pair
from tablewright.functions.instants import to_utc, utc_day
from tablewright.operators.queues import DONE, is_pending_entry
from tablewright.plans.key_grid import KeyGrid
from tablewright.storage.tables import StoredTable


def backfill_stats(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Count total rows, pending rows and, per pair, rows where source and target are both null."""
    return df.selectExpr(*_backfill_metrics(pairs))


def retention_stats(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    """Count total and expired rows."""
    return df.selectExpr(*_retention_metrics(time_col, cutoff))


def queue_stats(queue: DataFrame) -> DataFrame:
    """Count total, pending and done queue entries."""
    return queue.agg(
        count("*").alias("total_entries"),
        count_if(is_pending_entry()).alias("pending_entries"),
        count_if(col("status") == DONE).alias("done_entries"),
    )


@dataclass(frozen=True)
class ProgressViews:
    """Catalog names of the views that track backfill and purge progress."""

    spark: SparkSession
    backfill: str
    retention: str

    def metrics(self) -> DataFrame:
        """Read both views as rows of ``metric`` and ``value``."""

        def unpivot(view: str, total_alias: str) -> DataFrame:
            stats = self.spark.table(view).withColumnRenamed("total_rows", total_alias)
            return stats.unpivot([], None, "metric", "value")

        backfill = unpivot(self.backfill, "backfill_table_rows")
        return backfill.unionByName(unpivot(self.retention, "retention_table_rows"))

    def figures(self) -> dict[str, int]:
        """Collect the current metric values into a small dict."""
        return dict(self.metrics().collect())


def progress_views(
    backfill_table: StoredTable,
    pairs: Sequence[Pair],
    purge_table: StoredTable,
    time_col: str,
    cutoff: datetime,
) -> ProgressViews:
    """Register ``backfill_stats`` and ``retention_stats`` as views over the stored tables."""

    def register_view(table: StoredTable, suffix: str, metrics: list[str]) -> str:
        query = f"SELECT {', '.join(metrics)} FROM {table.name}"
        return table.workspace.create_view(f"{table.short_name}_{suffix}", query)

    return ProgressViews(
        backfill_table.spark,
        register_view(backfill_table, "backfill_progress", _backfill_metrics(pairs)),
        register_view(
            purge_table, "retention_progress", _retention_metrics(time_col, cutoff)
        ),
    )


def key_distribution(
    df: DataFrame, key: str, predicate: Column, batch_size: int = 5000
) -> DataFrame:
    """Count total and matching rows per key range, including empty ones, to show gaps and skew."""
    grid = KeyGrid.over(df, key, batch_size)
    batch_stats = df.groupBy(grid.batch_of(key).alias("batch_no")).agg(
        count("*").alias("total_rows"),
        count_if(predicate).alias("pending_rows"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
    )
    ranges = grid.batches(df.sparkSession).join(batch_stats, "batch_no", "left")
    return ranges.fillna({"total_rows": 0, "pending_rows": 0}).drop("batch_no")


def cutoff_preview(df: DataFrame, time_col: str, payload_col: str) -> DataFrame:
    """Preview deletions for a cutoff after each non-empty UTC day, and flag when to rebuild."""
    daily_totals = df.groupBy(date_add(utc_day(time_col), 1).alias("cutoff_day")).agg(
        count("*").alias("rows"), F.sum(octet_length(payload_col)).alias("bytes")
    )
    # One row per calendar day, so this unpartitioned window stays small regardless of input size.
    cumulative_window = Window.orderBy(asc_nulls_last("cutoff_day"))
    rows_deleted = F.sum("rows").over(cumulative_window)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_retained = F.sum("rows").over(full_window) - rows_deleted
    return daily_totals.select(
        "cutoff_day",
        rows_deleted.alias("rows_deleted"),
        coalesce(F.sum("bytes").over(cumulative_window), lit(0)).alias("bytes_deleted"),
        rows_retained.alias("rows_kept"),
        (rows_deleted > rows_retained).alias("prefer_rebuild"),
    ).filter(col("cutoff_day").isNotNull())


def _backfill_metrics(pairs: Sequence[Pair]) -> list[str]:
    is_pending = " OR ".join(
        f"`{p.target}` IS NULL AND `{p.source}` IS NOT NULL" for p in pairs
    )
    null_counts = [
        f"count_if(`{p.target}` IS NULL AND `{p.source}` IS NULL) AS `{p.name}_source_null_rows`"
        for p in pairs
    ]
    return [
        "count(*) AS total_rows",
        f"count_if({is_pending}) AS backfillable_remaining",
        *null_counts,
    ]


def _retention_metrics(time_col: str, cutoff: datetime) -> list[str]:
    is_expired = f"`{time_col}` < TIMESTAMP_LTZ '{to_utc(cutoff).isoformat()}'"
    return ["count(*) AS total_rows", f"count_if({is_expired}) AS old_rows"]
