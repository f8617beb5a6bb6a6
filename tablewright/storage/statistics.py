"""Column statistics, stored in the catalog for Spark's optimizer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get_json_object, lit, unix_micros

from tablewright.storage.scratch import literal_rows
from tablewright.storage.tables import StoredTable

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


def refresh_statistics(table: StoredTable) -> None:
    """Compute a table's row count and column statistics in one scan."""
    table.spark.sql(f"ANALYZE TABLE {table.name} COMPUTE STATISTICS FOR ALL COLUMNS")


def analyze_table(table: StoredTable) -> DataFrame:
    """Refresh a table's catalog statistics and return them, one row per column.

    ``distinct_count`` is approximate. ``min_value`` and ``max_value`` are populated for integer
    columns and, as epoch microseconds, for timestamp columns.
    """
    refresh_statistics(table)
    # Use UTC: DESCRIBE formats timestamps in the session time zone, which loses irregular
    # historical offsets.
    utc_session = table.spark.newSession()
    utc_session.conf.set("spark.sql.session.timeZone", "UTC")
    metadata_json = utc_session.sql(f"DESCRIBE EXTENDED {table.name} AS JSON").first()[
        0
    ]
    row_count = get_json_object(lit(metadata_json), "$.statistics.num_rows").cast(
        "long"
    )
    report_rows = []
    for column in table.read().columns:
        stats = dict(
            utc_session.sql(f"DESCRIBE EXTENDED {table.name} `{column}`").collect()
        )
        report_rows.append(
            {
                "table_name": lit(table.short_name),
                "column_name": lit(column),
                "row_count": row_count,
                "null_count": lit(stats["num_nulls"]).try_cast("long"),
                "min_value": _as_integer(stats["min"], stats["data_type"]),
                "max_value": _as_integer(stats["max"], stats["data_type"]),
                "distinct_count": lit(stats["distinct_count"]).try_cast("long"),
            }
        )
    return literal_rows(table.spark, report_rows)


def _as_integer(value: str, data_type: str) -> Column:
    if data_type == "timestamp":
        return unix_micros(lit(value).try_cast("timestamp_ltz"))
    return lit(value if data_type in _INTEGER_TYPES else None).try_cast("long")
