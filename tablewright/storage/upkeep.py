"""Data file maintenance: clustering, compaction, storage reporting and cleanup."""

from collections.abc import Collection, Sequence
from datetime import timedelta
from time import monotonic

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, struct, when

from tablewright.functions.basics import sum_or_zero
from tablewright.operators.joins import union_by_name
from tablewright.storage.folders import Folder, unique_name
from tablewright.storage.layouts import PARTITION, KeyRanges
from tablewright.storage.scratch import materialize
from tablewright.storage.sizing import repartition_by_key, repartition_by_range
from tablewright.storage.tables import StoredTable
from tablewright.storage.workspace import Workspace


def cluster_table(
    df: DataFrame, order_by: Sequence[str], workspace: Workspace, name: str
) -> DataFrame:
    """Save ``df`` with one contiguous, sorted ``order_by`` range per file, and read it back.

    Parquet's min/max statistics then let range queries skip irrelevant files.
    """
    sorted_df = repartition_by_range(df, order_by).sortWithinPartitions(*order_by)
    return workspace.save(name, sorted_df)


def compact(table: StoredTable) -> None:
    """Rewrite a table, merging small files from appends and splitting oversized key ranges."""
    with table.lock:
        if not rebalance_key_ranges(table, table.partitions()):
            table.replace(table.partitions(), table.layout.arrange(table.read()))


def rebalance_key_ranges(table: StoredTable, partitions: Collection[int]) -> bool:
    """Repartition into more key ranges if any of ``partitions`` exceeds twice its target row count.

    This rewrites the whole table, but only each time it doubles. The rewrite is skipped if the new
    ranges would be no finer, as with skew from a single hot key. Returns whether it was performed.
    """
    with table.lock:
        old_layout = table.layout
        if not isinstance(old_layout, KeyRanges) or not partitions:
            return False
        max_rows = 2 * old_layout.rows_per_range(table.spark)
        sizes = table.census(lit(True), near=col(PARTITION).isin(list(partitions)))
        if all(size.total <= max_rows for size in sizes):
            return False
        snapshot = table.listing(lit(True))
        new_layout = KeyRanges.fit(table.read(), old_layout.key, old_layout.unique)
        if (
            new_layout.shift >= old_layout.shift
            and new_layout.ranges < 1.5 * old_layout.ranges
        ):
            return False
        table.load(new_layout.arrange(table.read()), new_layout, snapshot)
        return True


def clean_up(table: StoredTable) -> int:
    """Delete files written by this run that the table no longer references.

    Until this is called, deleted rows remain on disk and in-flight queries can finish. Files from
    earlier runs are never removed. Returns the number of folders removed.
    """
    with table.lock:
        stale_folders = _unused_folders(table)
        for folder in stale_folders:
            folder.remove()
    return len(stale_folders)


def superseded_folders(table: StoredTable) -> list[str]:
    """List a table's unreferenced partition folders, across all runs under the same root.

    Nothing is removed. Delete them once no reader needs them to permanently erase purged rows.
    """
    with table.lock:
        active_ids = _active_partition_ids(table)
        return [
            path
            for path in _written_folders(table)
            if _partition_folder_id(path) not in active_ids
        ]


def storage_report(
    table: StoredTable, payload_column: str, by: Column
) -> tuple[DataFrame, DataFrame]:
    """Report a table's storage usage across all runs, without modifying its data files.

    Returns the report and a saved list of stale files, which the table no longer references. For
    each ``period``, computed by ``by``, the report has row counts and payload bytes for live rows
    and for purged rows found only in stale files, plus the sizes of live and stale files. Each file
    is attributed to the lowest period it contains.
    """
    payload_bytes = octet_length(payload_column).cast("long")

    def select_size_metrics(df: DataFrame, is_live: bool) -> DataFrame:
        columns = [
            by.alias("period"),
            payload_bytes.alias("bytes"),
            lit(is_live).alias("live"),
        ]
        return df.select(
            table.key, *columns, "_metadata.file_path", "_metadata.file_size"
        )

    metrics_df = select_size_metrics(table.spark.table(table.name), is_live=True)
    if folders := superseded_folders(table):
        metrics_df = metrics_df.union(
            select_size_metrics(_read_files(table, *folders), is_live=False)
        )
    files_df = materialize(
        metrics_df.groupBy("file_path", "file_size", "live").agg(
            F.min("period").alias("period"), count("*").alias("row_count")
        )
    )
    stale_files_df = files_df.filter("NOT live").select(
        "file_path", "row_count", "file_size"
    )
    versions_df = metrics_df.select(
        table.key, struct("live", "period", "bytes").alias("_copy")
    )
    deduplicated_df = (
        repartition_by_key(versions_df, table.key)
        .groupBy(table.key)
        .agg(F.max("_copy").alias("best"))
    )
    is_live = col("live")
    by_period = union_by_name(
        [deduplicated_df.select("best.*", lit(1).alias("rows")), files_df]
    ).groupBy("period")
    sum_specs = {
        "live_rows": (is_live, "rows"),
        "purged_rows": (~is_live, "rows"),
        "live_payload_bytes": (is_live, "bytes"),
        "purged_payload_bytes": (~is_live, "bytes"),
        "live_file_bytes": (is_live, "file_size"),
        "leftover_file_bytes": (~is_live, "file_size"),
    }
    totals = [
        sum_or_zero(when(condition, col(column))).alias(name)
        for name, (condition, column) in sum_specs.items()
    ]
    return by_period.agg(*totals), table.workspace.save(
        unique_name("leftover_files"), stale_files_df
    )


class StaleFileCleaner:
    """Deletes a long-running writer's stale files after a grace period for in-flight reads."""

    def __init__(
        self, table: StoredTable, grace_period: timedelta = timedelta(hours=1)
    ):
        self._table = table
        self._grace_seconds = grace_period.total_seconds()
        self._last_look = monotonic()
        self._unused_then: set[str] = set()

    def tick(self) -> None:
        """Once per grace period, delete folders that were already stale at the previous check."""
        if monotonic() - self._last_look < self._grace_seconds:
            return
        with self._table.lock:
            stale_folders = _unused_folders(self._table)
            for folder in stale_folders:
                if folder.path in self._unused_then:
                    folder.remove()
        self._last_look, self._unused_then = monotonic(), {
            folder.path for folder in stale_folders
        }


def read_all_data_files(table: StoredTable) -> DataFrame:
    """Read a table's data files from all runs, including files it no longer references."""
    return _read_files(table, *_written_folders(table))


def table_size_profile(
    table: StoredTable, payload_column: str, by: Column | None = None
) -> DataFrame:
    """Count rows, payload bytes, files and file bytes per ``partition``, or per value of ``by``."""
    payload_bytes = octet_length(payload_column).cast("long")
    file_stats_df = (
        table.spark.table(table.name)
        .groupBy(
            (col(PARTITION) if by is None else by).alias("partition"),
            col("_metadata.file_path"),
            col("_metadata.file_size"),
        )
        .agg(
            count("*").alias("rows"),
            F.sum(payload_bytes).alias("bytes"),
            F.max(payload_bytes).alias("most"),
        )
    )
    return file_stats_df.groupBy("partition").agg(
        F.sum("rows").alias("row_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("most").alias("max_payload_bytes"),
        count("*").alias("file_count"),
        F.sum("file_size").alias("file_bytes"),
    )


def _written_folders(table: StoredTable) -> list[str]:
    return table.workspace.of_all_runs(f"tables/{table.short_name}/*/{PARTITION}=*")


def _read_files(table: StoredTable, *folders: str) -> DataFrame:
    reader = table.spark.read.schema(table.read().schema).option(
        "recursiveFileLookup", "true"
    )
    return reader.parquet(*folders) if folders else table.read(lit(False))


def _unused_folders(table: StoredTable) -> list[Folder]:
    """List this run's write folders and partition subfolders that the table does not reference."""
    active_ids = _active_partition_ids(table)
    active_writes = {write_name for write_name, _ in active_ids}
    stale_folders = []
    for write_folder in table.folder.subfolders():
        if write_folder.name in active_writes:
            stale_folders += [
                folder
                for folder in write_folder.subfolders()
                if _partition_folder_id(folder.path) not in active_ids
            ]
        else:
            stale_folders.append(write_folder)
    return stale_folders


def _active_partition_ids(table: StoredTable) -> set[tuple[str, ...]]:
    return {
        _partition_folder_id(path)
        for path in table.locations(table.partitions()).values()
    }


def _partition_folder_id(partition_path: str) -> tuple[str, ...]:
    """Return the write and partition folder names as an ID independent of the path prefix."""
    return tuple(partition_path.rstrip("/").split("/")[-2:])
