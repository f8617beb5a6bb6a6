"""Server health reports from deduplicated replication lag and application latency readings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from tablewright.functions.basics import floor_div
from tablewright.functions.instants import MICROS_PER_HOUR
from tablewright.operators.ordering import Ordering, following, previous, running_sum


@dataclass(frozen=True)
class HealthLimits:
    """Thresholds, in milliseconds, above which maintenance must pause."""

    replication_lag: int = 5000
    app_latency: int = 250

    def criteria(self) -> dict[str, tuple[Column, int]]:
        """Map each criterion name to its metric column and threshold."""
        return {name: (col(f"{name}_ms"), limit) for name, limit in vars(self).items()}


DEFAULT_LIMITS = HealthLimits()


def throttle_by_health(
    readings: DataFrame, limits: HealthLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Evaluate one server's readings in time order, allowing one batch per healthy reading.

    Adds the ``batch_no`` that a reading starts or delays, and the ``causes`` of any delay.
    A null metric also delays the batch, since the server's health cannot be confirmed.
    """
    causes = [
        when(value.isNull(), f"{name}_unknown").when(value > limit, name)
        for name, (value, limit) in limits.criteria().items()
    ]
    evaluated = readings.distinct().withColumn("causes", array_compact(array(*causes)))
    prior_batches = running_sum(is_healthy().cast("long"), inclusive=False)
    numbered = Ordering.overall(["sampled_at", "reading_id"]).running(
        evaluated, batch_no=prior_batches
    )
    return numbered.withColumn("batch_no", col("batch_no") + 1)


def is_healthy() -> Column:
    """True for the rows of ``throttle_by_health`` that allow a batch to run."""
    return size("causes") == 0


def extract_health_facts(
    readings: DataFrame, limits: HealthLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Unpivot metrics into single-reading intervals with a breach flag. Supports streaming."""
    metrics = [
        struct(
            lit(name).alias("criterion"),
            value.alias("peak_ms"),
            (value > limit).alias("breach"),
        )
        for name, (value, limit) in limits.criteria().items()
    ]
    return readings.select(
        floor_div(unix_micros("sampled_at"), MICROS_PER_HOUR).alias("hour"),
        "server_id",
        struct("sampled_at", "reading_id").alias("first"),
        lit(1).cast("long").alias("readings"),
        inline(array(*metrics)),
    ).filter(col("peak_ms").isNotNull())


def hourly_stretches(facts: DataFrame) -> DataFrame:
    """Merge ``extract_health_facts`` rows into alternating breach/healthy intervals per hour."""
    group_keys = ["hour", "server_id", "criterion"]
    breach = col("breach")
    ordering = Ordering.within(facts, group_keys, ["first"])
    lagged = ordering.running(ordering.distinct(facts), before=previous(breach))
    interval_id = running_sum((~breach.eqNullSafe(col("before"))).cast("long"))
    return _merge_intervals(
        ordering.running(lagged, turn=interval_id), [*group_keys, "breach", "turn"]
    ).drop("turn")


def health_alerts(stretches: DataFrame) -> DataFrame:
    """Merge breach intervals of any length into alerts, cleared by the next healthy interval."""
    group_keys = ["server_id", "criterion"]
    next_healthy = following(when(~col("breach"), col("first")))
    with_end = Ordering.within(stretches, group_keys, ["first"]).running(
        stretches, end=next_healthy
    )
    return _merge_intervals(with_end.filter("breach"), [*group_keys, "end"]).select(
        *group_keys,
        col("first.reading_id").alias("first_reading_id"),
        col("first.sampled_at").alias("raised_at"),
        "readings",
        "peak_ms",
        col("end.sampled_at").alias("cleared_at"),
    )


def _merge_intervals(stretches: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return stretches.groupBy(*group_keys).agg(
        F.min("first").alias("first"),
        F.sum("readings").alias("readings"),
        F.max("peak_ms").alias("peak_ms"),
    )
