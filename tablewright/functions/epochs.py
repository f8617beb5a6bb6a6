"""Expressions for backfilling timestamp columns from integer epoch-microsecond columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, timestamp_micros, when

from tablewright.functions.basics import any_of

# Exclusive upper bounds on the magnitude of a plausible epoch value in each unit (the year 5138).
EPOCH_SECONDS_UPPER_BOUND = 10**11
EPOCH_MILLIS_UPPER_BOUND = 10**14
EPOCH_MICROS_UPPER_BOUND = 10**17


@dataclass(frozen=True)
class Pair:
    """Maps a ``source`` column in epoch microseconds to its ``target`` timestamp column."""

    name: str
    source: str
    target: str

    @property
    def needs_fill(self) -> Column:
        """True where the target is null and the source is not."""
        return col(self.target).isNull() & col(self.source).isNotNull()

    @property
    def filled(self) -> Column:
        """The backfilled target. Existing values are preserved even if the source differs."""
        return coalesce(col(self.target), timestamp_micros(self.source))

    @property
    def has_plausible_source(self) -> Column:
        """True where the source, interpreted as microseconds, falls between 1973 and 5138."""
        return col(self.source).between(
            EPOCH_MILLIS_UPPER_BOUND, EPOCH_MICROS_UPPER_BOUND - 1
        )


def needs_backfill(pairs: Sequence[Pair]) -> Column:
    """True for rows that a backfill would change. The predicate is pushed down to Parquet scans."""
    return any_of(pair.needs_fill for pair in pairs)


def infer_epoch_unit(epoch: Column) -> Column:
    """Infer the unit of an epoch value from its magnitude."""

    def is_magnitude_below(limit: int) -> Column:
        return (epoch > -limit) & (epoch < limit)

    return (
        when(epoch.isNull(), "missing")
        .when(is_magnitude_below(EPOCH_SECONDS_UPPER_BOUND), "seconds")
        .when(is_magnitude_below(EPOCH_MILLIS_UPPER_BOUND), "milliseconds")
        .when(is_magnitude_below(EPOCH_MICROS_UPPER_BOUND), "microseconds")
        .otherwise("nanoseconds")
    )
