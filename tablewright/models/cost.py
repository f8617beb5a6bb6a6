"""Estimate fixed and per-row batch costs and derive a batch size from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    regr_slope,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

from tablewright.functions.batches import duration_us
from tablewright.reports.runs import BATCH_KEY


def fit_batch_cost_model(log: DataFrame) -> DataFrame:
    """Fit a least-squares regression of duration on row count per server, table and operation.

    Returns ``overhead_ms``, ``ms_per_row`` and, if the slope is positive, ``rows_for_one_second``.
    All are null for groups where every batch changed the same number of rows.
    """
    group_keys = ["server_id", "table_name", "operation"]
    durations = log.select(
        *BATCH_KEY, *group_keys, "changed_rows", duration_us().alias("duration")
    )
    batches = durations.dropna(subset=["changed_rows", "duration"]).distinct()
    ms_per_row = _regression_slope(col("changed_rows"), col("duration")) / 1000
    overhead_ms = avg("duration") / 1000 - ms_per_row * avg("changed_rows")
    return batches.groupBy(*group_keys).agg(
        count("*").alias("batches"),
        overhead_ms.alias("overhead_ms"),
        ms_per_row.alias("ms_per_row"),
        when(ms_per_row > 0, (1000 - overhead_ms) / ms_per_row).alias(
            "rows_for_one_second"
        ),
    )


def _regression_slope(x: Column, y: Column) -> Column:
    """Compute the slope from exact decimal sums so that rounding cannot make a zero slope positive.

    Falls back to floating point for sums of more than 38 digits.
    """

    def scaled_covariance(a: Column, b: Column) -> Column:
        a = a.cast("decimal(19, 0)")
        b = b.cast("decimal(19, 0)")
        n_sum_ab = try_multiply(count("*"), try_sum(try_multiply(a, b)))
        return try_subtract(n_sum_ab, try_multiply(try_sum(a), try_sum(b))).cast(
            "double"
        )

    exact_slope = try_divide(scaled_covariance(x, y), scaled_covariance(x, x))
    return when(F.min(x) < F.max(x), coalesce(exact_slope, regr_slope(y, x)))
