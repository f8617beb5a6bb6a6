"""UPDATE, DELETE, INSERT and MERGE for stored tables. Only affected partitions are rewritten."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tablewright.errors import ValidationFailed
from tablewright.operators.deletes import cascade_delete, delete_where
from tablewright.operators.joins import distinct_keys
from tablewright.operators.merges import anti_join
from tablewright.operators.updates import Change, update_from, update_where
from tablewright.storage.sizing import broadcast_or_repartition
from tablewright.storage.tables import GuardCallback, StoredTable, WorkSet


def update_rows(table: StoredTable, change: Change) -> int:
    """Apply a change to the whole table and return the number of matched rows."""
    with table.lock:
        partition_counts = table.census(change.predicate)
        affected = [entry.partition for entry in partition_counts]
        table.replace(affected, update_where(table.read_partitions(affected), change))
    return sum(entry.matching for entry in partition_counts)


def update_listed(table: StoredTable, keys: DataFrame, change: Change) -> WorkSet:
    """Apply a change to the rows matching a raw key list and return the updated keys."""
    return update_claimed(table, distinct_keys(keys, table.key), change)


def update_claimed(
    table: StoredTable,
    claims: DataFrame,
    change: Change,
    gate: GuardCallback | None = None,
) -> WorkSet:
    """Apply a change to the rows matching ``claims``, which must have at most one row per key.

    The change may reference other columns of ``claims``. Returns the claims whose row was updated.
    """
    with table.lock:
        matched_df = (
            table.read_around(claims)
            .filter(change.predicate)
            .select(*table.layout.columns)
        )
        updated = table.freeze(matched_df.join(claims, table.key))
        source = replace(updated, rows=updated.rows.select(*claims.columns))
        table.rewrite_keyed(source, partial(update_from, change=change), gate)
    return updated


def delete_rows(
    table: StoredTable,
    predicate: Column,
    *,
    spare: DataFrame | None = None,
    near: Column | None = None,
    survivors_among: Column | None = None,
    expected_rows: int | None = None,
    gate: GuardCallback | None = None,
) -> None:
    """Delete the matching rows. A partition with no rows left is dropped without a rewrite.

    Args:
        spare: Keys to exclude from deletion even if they match.
        near: Partition pruning filter. It must select every partition that can contain matches.
        survivors_among: A predicate that is true for all non-matching rows, pushed down so that
            Parquet can skip the rest.
        expected_rows: Expected number of rows to delete. On a mismatch, nothing is deleted.
    """
    with table.lock:
        initial_listing = table.listing(lit(True) if near is None else near)
        partition_counts = table.census(predicate, near)
        affected = [entry.partition for entry in partition_counts]
        to_rewrite = [
            entry.partition
            for entry in partition_counts
            if entry.matching < entry.total
        ]
        retained_df = delete_where(table.read_partitions(to_rewrite), predicate)
        if survivors_among is not None:
            retained_df = retained_df.filter(survivors_among)
        if to_rewrite:
            retained_df = table.layout.arrange_if_crowded(retained_df)
        delete_count = sum(entry.matching for entry in partition_counts)
        if spare is not None and affected:
            matched_df = table.read_partitions(affected).filter(predicate)
            keys_df = broadcast_or_repartition(
                distinct_keys(spare, table.key), matched_df, [table.key]
            )
            protected = table.freeze(matched_df.join(keys_df, table.key, "semi"))
            retained_df = retained_df.unionByName(table.layout.arrange(protected.rows))
            delete_count -= protected.count
        if expected_rows not in (None, delete_count):
            raise ValidationFailed(
                f"{table.name} would lose {delete_count} rows, not {expected_rows}"
            )
        table.replace(affected, retained_df, gate, initial_listing)


def delete_listed(table: StoredTable, keys: DataFrame) -> WorkSet:
    """Delete the rows matching a raw key list and return the keys that existed in the table."""
    keys_df = distinct_keys(keys, table.key)
    with table.lock:
        matched_df = table.read_around(keys_df).join(keys_df, table.key, "left_semi")
        to_delete = table.freeze(matched_df.select(*table.layout.columns).distinct())
        table.rewrite_keyed(to_delete, _anti_join)
    return to_delete


def delete_cascading(
    parent: StoredTable, predicate: Column, children: Mapping[StoredTable, str]
) -> WorkSet:
    """Delete matching parent rows and their child rows, and return the deleted parent keys.

    ``children`` maps each child table to its foreign key. Child rows are deleted first, so an
    interrupted job leaves no orphans and is safe to rerun.
    """
    with parent.lock:
        to_delete = parent.freeze(parent.read(predicate).select(*parent.layout.columns))
        for child, foreign_key in children.items():
            keys_df = to_delete.rows.select(col(parent.key).alias(foreign_key))
            if foreign_key == child.key:
                delete_listed(child, keys_df)
                continue
            with child.lock:
                affected = child.partitions_holding(
                    child.read().join(keys_df, foreign_key, "semi")
                )
                retained_df = cascade_delete(
                    child.read_partitions(affected), keys_df, foreign_key
                )
                child.replace(affected, child.layout.arrange(retained_df))
        retained_parents_df = delete_where(
            parent.read_partitions(to_delete.partitions), predicate
        )
        parent.replace(to_delete.partitions, retained_parents_df)
    return to_delete


def insert_if_absent(
    table: StoredTable, source: DataFrame, key: Sequence[str] | None = None
) -> WorkSet:
    """Append and return the source rows (at most one per key) whose key is not in the table."""
    key = list(key or [table.key])
    with table.lock:
        existing_df = table.read_around(source.select(*key)).select(*key)
        inserts = table.freeze(
            anti_join(source, broadcast_or_repartition(existing_df, source, key), key)
        )
        table.append(inserts.partitions, inserts.rows)
    return inserts


def upsert_rows(
    table: StoredTable, source: DataFrame, key: Sequence[str] | None = None
) -> WorkSet:
    """Upsert the source rows, replacing all existing rows with a matching key.

    Returns the source rows, including any columns that are not in the table.
    """
    key = list(key or [table.key])
    with table.lock:
        staged = table.freeze(source)
        affected = set(staged.partitions)
        if not set(table.layout.columns) <= set(key):
            # The key does not determine the partition, so the existing row may be in another one.
            affected.update(
                table.partitions_holding(table.read().join(staged.rows, key, "semi"))
            )
        if key == [table.key]:
            keys = WorkSet(
                staged.rows.select(*key).distinct(), sorted(affected), staged.count
            )
            retained_df = table.joined_with(keys, _anti_join)
        else:
            unmatched_df = anti_join(table.read_partitions(affected), staged.rows, key)
            retained_df = table.layout.arrange(unmatched_df)
        upserts_df = table.layout.arrange(staged.rows.select(*retained_df.columns))
        table.replace(affected, retained_df.union(upserts_df))
    return staged


def _anti_join(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Anti join using a left outer join, which Spark does not push below a repartition."""
    joined_df = rows.join(keys.select(*on, lit(True).alias("_listed")), on, "left")
    return joined_df.filter(col("_listed").isNull()).select(*rows.columns)
