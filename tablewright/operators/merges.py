"""Deduplicate, validate and merge incoming rows into a keyed table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

LOADED = "loaded"
INSERTED = "inserted"
REPLACED = "replaced"
KEPT = "kept"


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Hot keys are reduced before the shuffle."""
    return _deduplicate_by_key(df, key_cols, order_by, min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Hot keys are reduced before the shuffle."""
    return _deduplicate_by_key(df, key_cols, order_by, max_by)


def null_violation_reason(required: Sequence[str]) -> Column:
    """Return ``null_<column>`` for the first required column that is null, or null if none is."""
    return coalesce(*(when(col(name).isNull(), f"null_{name}") for name in required))


def min_line_per_key(lines_df: DataFrame, key: str, line_col: str) -> DataFrame:
    """Return the minimum line number for each key."""
    return lines_df.groupBy(key).agg(F.min(line_col).alias(line_col))


def rejected_lines(
    dump_df: DataFrame, key: str, required: Sequence[str], line_col: str
) -> DataFrame:
    """Return the lines that would violate a not-null or unique constraint if loaded in line order.

    The ``verdict`` is ``null_<column>`` or ``repeated_<key>``. Rejected lines do not count toward
    uniqueness. Accepted lines are anti-joined on the unique line number, which avoids shuffling
    all rows of a hot key to one task.
    """
    null_reason = null_violation_reason([key, *required])
    candidates_df = dump_df.select(
        line_col, coalesce(null_reason, lit(f"repeated_{key}")).alias("verdict")
    )
    return anti_join(
        candidates_df,
        min_line_per_key(dump_df.filter(null_reason.isNull()), key, line_col),
        [line_col],
    )


def anti_join(df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``other_df``."""
    return df.join(other_df.select(*key_cols), list(key_cols), "left_anti")


def insert_missing(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Insert one source row for each key missing from ``target_df``. Existing rows are unchanged.

    Source rows are deduplicated by key, keeping the one that sorts first across all columns.
    """
    deduplicated_df = first_per_key(
        source_df.dropna(subset=list(key_cols)), key_cols, source_df.columns
    )
    return target_df.unionByName(anti_join(deduplicated_df, target_df, key_cols))


def restore_rows(
    target_df: DataFrame, backup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``backup_df``, which must have one row per key, into ``target_df``."""
    return (
        anti_join(target_df, backup_df, key_cols)
        .unionByName(backup_df)
        .select(*target_df.columns)
    )


def with_merge_action(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add each source row's upsert ``action``: ``inserted``, ``replaced`` or ``kept``."""
    values = struct(*(name for name in source_df.columns if name not in key_cols))
    action = (
        when(col("_stored").isNull(), INSERTED)
        .when(col("_stored") == values, KEPT)
        .otherwise(REPLACED)
    )
    joined_df = source_df.join(
        target_df.select(*key_cols, values.alias("_stored")), list(key_cols), "left"
    )
    return joined_df.withColumn("action", action).drop("_stored")


def filter_new_or_newer(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str], version: str
) -> DataFrame:
    """Return the source rows with a new key or a higher ``version`` than the target row."""
    stored_versions_df = target_df.select(*key_cols, col(version).alias("_stored"))
    is_newer = col("_stored").isNull() | (col(version) > col("_stored"))
    return (
        source_df.join(stored_versions_df, list(key_cols), "left")
        .filter(is_newer)
        .drop("_stored")
    )


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    selected_row = agg_fn(struct(*df.columns), struct(*order_by))
    deduplicated_df = df.groupBy(*key_cols).agg(selected_row.alias("_row"))
    return deduplicated_df.select(
        *(
            col(name) if name in key_cols else col("_row")[name].alias(name)
            for name in df.columns
        )
    )
