"""Retention without row-level deletes: drop monthly partitions or rebuild the table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tablewright.functions.instants import timestamp_literal, utc_month
from tablewright.operators.deletes import is_retained
from tablewright.storage.folders import unique_name
from tablewright.storage.layouts import Months
from tablewright.storage.scratch import materialize
from tablewright.storage.tables import StoredTable, load_table


def expire_months(table: StoredTable, cutoff: datetime) -> None:
    """Drop partitions before the cutoff month without a scan, and rewrite only the cutoff month."""
    layout = _require_monthly_layout(table)
    cutoff_month = layout.number_at(cutoff)
    with table.lock:
        months = table.partitions()
        table.drop_partitions([month for month in months if month < cutoff_month])
        if cutoff_month in months:
            retained_df = table.read_partitions([cutoff_month]).filter(
                is_retained(layout.time, cutoff)
            )
            table.replace([cutoff_month], layout.arrange_if_crowded(retained_df))


def drop_expired_partitions(table: StoredTable, cutoff: datetime) -> DataFrame:
    """Apply retention and return each month's ``action``, ``rows_before`` and ``rows_after``."""
    month = utc_month(_require_monthly_layout(table).time).alias("month_start")
    counts_before = materialize(
        table.read().groupBy(month).agg(count("*").alias("rows_before"))
    )
    expire_months(table, cutoff)
    counts_after = table.read().groupBy(month).agg(count("*").alias("rows_after"))
    month_start = col("month_start")
    cutoff_month = utc_month(timestamp_literal(cutoff))
    action = when(month_start < cutoff_month, "dropped").when(
        month_start == cutoff_month, "rewritten"
    )
    counts = counts_before.unionByName(counts_after, allowMissingColumns=True).fillna(0)
    return counts.groupBy(month_start, action.otherwise("kept").alias("action")).agg(
        F.sum("rows_before").alias("rows_before"),
        F.sum("rows_after").alias("rows_after"),
    )


def publish_as_view(table: StoredTable, view: str) -> str:
    """Atomically point ``view`` at ``table`` and return the view name."""
    columns = ", ".join(f"`{column}`" for column in table.read().columns)
    return table.workspace.create_view(view, f"SELECT {columns} FROM {table.name}")


def rebuild_and_swap(
    table: StoredTable, view: str, retain_predicate: Column
) -> StoredTable:
    """Build a new table from the rows matching ``retain_predicate``, then point ``view`` at it.

    The swap is atomic for readers. The old table is kept for rollback.
    """
    with table.lock:
        retained_df = table.layout.arrange_if_crowded(table.read(retain_predicate))
        rebuilt_table = load_table(
            table.workspace, unique_name(view), retained_df, table.layout, arranged=True
        )
        publish_as_view(rebuilt_table, view)
    return rebuilt_table


def _require_monthly_layout(table: StoredTable) -> Months:
    if not isinstance(table.layout, Months):
        raise ValueError(f"{table.name} is not stored by month")
    return table.layout
