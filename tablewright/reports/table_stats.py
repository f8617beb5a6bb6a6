"""Reports on collected live row, dead row and vacuum statistics. Duplicate rows count once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    greatest,
    lit,
    try_divide,
    when,
)

from tablewright.functions.basics import sum_or_zero
from tablewright.functions.instants import utc_day
from tablewright.operators.merges import last_per_key
from tablewright.operators.ordering import Ordering, previous

TABLE = ["server_id", "schemaname", "relname"]
READING_ORDER = ["snapshot_ts", "snapshot_id"]


def table_stats_report(readings: DataFrame, schema: str) -> DataFrame:
    """List a schema's table statistics per snapshot, ranked in ``place`` by table name."""
    filtered_df = readings.filter(col("schemaname") == schema)
    key_cols = ["snapshot_id", "relname"]
    other_cols = [
        name for name in readings.columns if name not in (*key_cols, "schemaname")
    ]
    ordering = Ordering.within(filtered_df, ["snapshot_id"], ["relname"])
    return ordering.rank(
        ordering.distinct(filtered_df.select(*key_cols, *other_cols)), "place"
    )


def dead_row_growth(readings: DataFrame) -> DataFrame:
    """Sum dead row increases and vacuum runs per table and UTC day.

    A decrease in the vacuum count is a counter reset, so the new count is used as the delta.
    """
    dead_rows = col("n_dead_tup")
    counter = col("counter")
    prev_counter = col("counter_before")
    total_vacuums = col("vacuum_count") + col("autovacuum_count")
    series_df = readings.select(
        *TABLE, *READING_ORDER, dead_rows, total_vacuums.alias("counter")
    )
    ordering = Ordering.within(readings, TABLE, READING_ORDER)
    lagged_df = ordering.running(
        ordering.distinct(series_df),
        dead_before=previous(dead_rows),
        counter_before=previous(counter),
    )
    vacuum_delta = when(counter < prev_counter, counter).otherwise(
        counter - prev_counter
    )
    return lagged_df.groupBy(*TABLE, utc_day("snapshot_ts").alias("reading_day")).agg(
        count("*").alias("readings"),
        F.max(dead_rows).alias("peak_dead_rows"),
        F.sum(greatest(dead_rows - col("dead_before"), lit(0))).alias(
            "dead_rows_added"
        ),
        sum_or_zero(vacuum_delta).alias("vacuums"),
    )


def vacuum_candidates(readings: DataFrame) -> DataFrame:
    """Return each table's latest reading; ``priority`` 1 has the most dead rows on its server."""
    live_rows = col("n_live_tup")
    dead_rows = col("n_dead_tup")
    last_vacuumed = greatest("last_vacuum", "last_autovacuum").alias("last_vacuumed")
    stats_df = readings.select(
        *TABLE, *READING_ORDER, live_rows, dead_rows, last_vacuumed
    )
    dead_share = try_divide(dead_rows, dead_rows.cast("double") + live_rows).alias(
        "dead_share"
    )
    latest_df = last_per_key(stats_df, TABLE, READING_ORDER).select(
        *TABLE, live_rows, dead_rows, dead_share, "last_vacuumed"
    )
    dead_rows_desc = [bitwise_not(dead_rows), "schemaname", "relname"]
    tables_df = readings.select(*TABLE).distinct()
    return Ordering.within(tables_df, ["server_id"], dead_rows_desc).rank(
        latest_df, "priority"
    )
