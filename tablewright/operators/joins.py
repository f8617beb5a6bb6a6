"""Join and union helpers that keep skewed keys from overloading a task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tablewright.settings import max_shuffle_partitions
from tablewright.storage.scratch import materialize


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys, with map-side deduplication before the shuffle."""
    return df.select(key).filter(col(key).isNotNull()).distinct()


def enable_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Let adaptive query execution (AQE) split skewed partitions in a join with ``lookup_df``.

    Spark only optimizes a skewed join if both sides come directly from a shuffle. A side that was
    just aggregated on the join key would reuse its partitioning, so a rebalance forces a shuffle.

    ``lookup_df`` must be deterministic, so break ties in its aggregates. Rebalancing is
    round-robin: if a row changes when lost shuffle output is recomputed, other rows can be
    dropped or duplicated.
    """
    return lookup_df.hint("rebalance")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key_cols: Sequence[str],
    tile_rows: int = 1000,
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides.

    AQE detects skew by input bytes, so it misses keys with a small input but a huge join output.
    Each key's rows are split into salt buckets of about ``tile_rows`` rows on both sides, and
    every pair of buckets becomes a separate join key.
    """
    sides = {"_left": left_df, "_right": right_df}
    tagged_df = union_by_name(
        df.select(*key_cols, lit(1).alias(side)) for side, df in sides.items()
    )
    bucket_counts_df = tagged_df.groupBy(*key_cols).agg(
        *(ceil(count(side) / tile_rows).alias(side) for side in sides)
    )
    bucket_counts_df = materialize(bucket_counts_df.filter("_left > 0 AND _right > 0"))

    def add_salt(side: str, other_side: str) -> DataFrame:
        df = sides[side].join(bucket_counts_df, list(key_cols))
        df = df.withColumn(side, pmod(xxhash64(*sides[side].columns), col(side)))
        df = df.withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
        return df.repartition(
            max_shuffle_partitions(df.sparkSession), *key_cols, *sides
        )

    return (
        add_salt("_left", "_right")
        .join(add_salt("_right", "_left"), [*key_cols, *sides])
        .drop(*sides)
    )
