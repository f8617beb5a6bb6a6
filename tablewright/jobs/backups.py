"""Back up rows or snapshot keys before a job modifies them, and restore rows from backups."""

from pyspark.sql import Column, DataFrame

from tablewright.jobs.writes import insert_if_absent, upsert_rows
from tablewright.operators.numbering import first_rows
from tablewright.storage.folders import unique_name
from tablewright.storage.tables import StoredTable


def snapshot_keys(
    table: StoredTable, predicate: Column, limit: int | None = None
) -> DataFrame:
    """Snapshot the matching keys, or the lowest ``limit``, to isolate them from later writes."""
    keys = table.read(predicate).select(table.key)
    selected_keys = (
        keys
        if limit is None
        else first_rows(keys, [table.key], limit).select(table.key)
    )
    return table.workspace.save(unique_name(f"{table.short_name}_keys"), selected_keys)


def backup_rows(table: StoredTable, predicate: Column) -> str:
    """Back up the matching rows and return the backup path."""
    name = unique_name(f"{table.short_name}_backup")
    table.workspace.save(name, table.read(predicate))
    return table.workspace.path(name)


def read_backup(table: StoredTable, path: str) -> DataFrame:
    """Read a backup of ``table`` with the table's schema."""
    return table.spark.read.schema(table.read().schema).parquet(path)


def roll_back(table: StoredTable, path: str) -> int:
    """Roll back an update by upserting every backed-up row by key. Return the row count."""
    return upsert_rows(table, read_backup(table, path)).count


def restore_deleted_rows(
    table: StoredTable, path: str, predicate: Column | None = None
) -> int:
    """Restore deleted rows, optionally filtered by ``predicate``. Return the restored row count.

    Keys already in the table are skipped, so the operation is idempotent.
    """
    backup_df = read_backup(table, path)
    return insert_if_absent(
        table, backup_df if predicate is None else backup_df.filter(predicate)
    ).count
