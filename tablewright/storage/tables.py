"""External Parquet tables with partition-level copy-on-write updates.

Plain Parquet has no UPDATE or DELETE, and overwriting files that are being read loses data. New
data is therefore fully staged in a new folder before the partition locations are updated, so a
failed write leaves the table unchanged. Partitions are swapped one at a time and rolled back on
error; if the process dies mid-swap, rerun the same change. The new locations are also persisted
alongside the data, so the table can be restored without its catalog.
"""

import json
import threading
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count_if, lit
from pyspark.sql.types import StructType

from tablewright.errors import ConcurrentWrite, MaintenanceError
from tablewright.settings import MAX_BROADCAST_KEYS
from tablewright.storage.folders import Folder, unique_name
from tablewright.storage.layouts import PARTITION, KeyedJoin, Layout
from tablewright.storage.scratch import materialize_with_metrics, parquet_writer
from tablewright.storage.states import TableState
from tablewright.storage.workspace import Workspace, sql_string

LAYOUT_PROPERTY = "tablewright.layout"

GuardCallback = Callable[[], None]
"""A pre-commit check that runs before new files become visible and raises to abort the change."""


@dataclass
class _SharedTableState:
    """The layout and lock shared by all ``StoredTable`` instances for the same table."""

    layout: Layout
    lock: threading.RLock = field(default_factory=threading.RLock)


_shared_state_by_table: dict[str, _SharedTableState] = {}


@dataclass(frozen=True)
class WorkSet:
    """Rows or keys materialized on shared storage, with the table partitions they belong to."""

    rows: DataFrame
    partitions: list[int]
    count: int


@dataclass(frozen=True)
class FileSnapshot:
    """A point-in-time listing of the data files in the selected ``partitions``."""

    partitions: Column
    files: frozenset[str]


class StoredTable:
    """A table in a workspace. Get one from ``load_table``, ``create_table`` or ``open_table``.

    Hold ``lock`` from reading rows until their replacement is committed. It serializes this
    library's writers within one application. External writes, such as a plain ``INSERT INTO``,
    are detected by the files they add and abort the replacement.
    """

    def __init__(self, workspace: Workspace, name: str, layout: Layout):
        self.workspace = workspace
        self.spark = workspace.spark
        self.short_name = name
        self.name = workspace.qualified(name)
        self.key = layout.key
        self.folder = workspace.folder / "tables" / name
        self.written_partitions: set[int] = set()
        self._shared = _shared_state_by_table.setdefault(
            self.name.lower(), _SharedTableState(layout)
        )
        self._states = workspace.states_of(name)
        self.lock = self._shared.lock

    @property
    def layout(self) -> Layout:
        """The current layout. It can change whenever ``lock`` is not held."""
        return self._shared.layout

    def refresh_layout(self) -> None:
        """Reload the layout from the catalog, in case another application has changed it."""
        with self.lock:
            self._shared.layout = _read_layout(self.workspace, self.name)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by ``predicate``.

        The result is lazy and reflects later changes. Use ``freeze`` to materialize a snapshot.
        """
        df = self.spark.table(self.name)
        return (df if predicate is None else df.filter(predicate)).drop(PARTITION)

    def read_partitions(self, partitions: Collection[int]) -> DataFrame:
        """Read only the given partitions."""
        return self.read(col(PARTITION).isin(list(partitions)))

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to, or all if a layout column is missing."""
        if set(self.layout.columns) <= set(rows.columns):
            return self.read_partitions(self.partitions_holding(rows))
        return self.read()

    def partitions(self) -> list[int]:
        """List the table's partitions from the catalog."""
        return self._partitions_of(self.name)

    def locations(self, partitions: Collection[int]) -> dict[int, str]:
        """Look up the storage locations of existing partitions."""

        def get_location(partition: int) -> str:
            metadata_df = self.spark.sql(
                f"DESCRIBE EXTENDED {self.name} {_partition_spec(partition)} AS JSON"
            )
            return json.loads(metadata_df.collect()[0][0])["location"]

        return {partition: get_location(partition) for partition in partitions}

    def listing(self, partition_filter: Column) -> FileSnapshot:
        """Refresh the table and list the data files of the selected partitions."""
        self.spark.catalog.refreshTable(self.name)
        return FileSnapshot(
            partition_filter, frozenset(self.read(partition_filter).inputFiles())
        )

    def partitions_holding(self, rows: DataFrame) -> list[int]:
        """List the candidate partitions for ``rows``, which must include the layout columns."""
        if self.layout.is_undivided:
            return [0]
        return sorted(
            row[0] for row in rows.select(self.layout.partition()).distinct().collect()
        )

    def census(self, predicate: Column, near: Column | None = None) -> list[Row]:
        """Count the ``matching`` and ``total`` rows of each ``partition`` that has a match."""
        df = self.spark.table(self.name).filter(lit(True) if near is None else near)
        counts_df = df.groupBy(col(PARTITION).alias("partition")).agg(
            count_if(predicate).alias("matching"), F.count("*").alias("total")
        )
        return counts_df.filter(col("matching") > 0).collect()

    def freeze(self, rows: DataFrame) -> WorkSet:
        """Materialize ``rows`` to isolate them from table changes. Requires the layout columns."""
        materialized_df, metrics = materialize_with_metrics(
            rows, partitions=collect_set(self.layout.partition()), count=F.count("*")
        )
        return WorkSet(materialized_df, sorted(metrics["partitions"]), metrics["count"])

    def load(
        self, rows: DataFrame, layout: Layout, snapshot: FileSnapshot | None = None
    ) -> None:
        """Create the table from pre-partitioned ``rows``, replacing any old one only on success."""
        self.workspace.refuse_managed(self.short_name)
        with self.lock, self._staged(rows, layout) as (staging_table, folder):
            self.spark.sql(
                f"ALTER TABLE {staging_table} SET TBLPROPERTIES ({_layout_property(layout)})"
            )
            locations = _partition_locations(folder, self._partitions_of(staging_table))
            if snapshot is not None:
                self._refuse_if_changed(snapshot)
            with self._set_aside():
                self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")
                self._states.save(TableState(rows.schema, layout, locations))
            self._shared.layout = layout

    def declare(self, state: TableState) -> None:
        """Register the table in the catalog over existing files. Its name must not be in use."""
        location = sql_string((self.folder / unique_name("files")).create().path)
        with self.lock:
            self.spark.sql(
                f"CREATE TABLE {self.name} ({state.schema.toNullable().toDDL()}, {PARTITION} INT) "
                f"USING parquet PARTITIONED BY ({PARTITION}) LOCATION {location} "
                f"TBLPROPERTIES ({_layout_property(state.layout)})"
            )
            self._shared.layout = state.layout
            self._switch((), state.locations)
            if self._states.latest() != state:
                self._states.save(state)

    def replace(
        self,
        partitions: Collection[int],
        rows: DataFrame,
        gate: GuardCallback | None = None,
        snapshot: FileSnapshot | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which must already be partitioned by the layout.

        A partition that receives no rows is dropped. Raises ``ConcurrentWrite``, leaving the table
        unchanged, if the partitions' files change during the write or differ from ``snapshot``.
        """
        if not partitions:
            return
        with self.lock:
            snapshot = snapshot or self.listing(col(PARTITION).isin(list(partitions)))
            with self._staged(self._conformed(rows), self.layout) as (
                staging_table,
                folder,
            ):
                staged_partitions = set(self._partitions_of(staging_table))
            if unexpected := staged_partitions.difference(partitions):
                raise MaintenanceError(
                    f"rows would move to other partitions: {sorted(unexpected)}"
                )
            if gate is not None:
                gate()
            previous_locations = self.locations(
                set(self.partitions()).intersection(partitions)
            )
            self._refuse_if_changed(snapshot)
            try:
                self._point(
                    previous_locations, _partition_locations(folder, staged_partitions)
                )
            except BaseException:
                self._point(
                    set(self.partitions()).intersection(partitions), previous_locations
                )
                raise
            self.written_partitions.update(staged_partitions)

    def rewrite_keyed(
        self, keys: WorkSet, join_fn: KeyedJoin, gate: GuardCallback | None = None
    ) -> None:
        """Rewrite the partitions of ``keys`` by applying ``join_fn`` to their rows and the keys."""
        if keys.partitions:
            with self.lock:
                self.replace(keys.partitions, self.joined_with(keys, join_fn), gate)

    def joined_with(self, keys: WorkSet, join_fn: KeyedJoin) -> DataFrame:
        """Join the affected partitions with ``keys``, returning rows partitioned by the layout.

        A small key set is broadcast to avoid a shuffle. A large one requires a single shuffle.
        """
        df = self.read_partitions(keys.partitions)
        if keys.count <= MAX_BROADCAST_KEYS.of(self.spark):
            return join_fn(df, broadcast(keys.rows), [self.key])
        return self.layout.shuffled_join(df, keys.rows, join_fn, len(keys.partitions))

    def append(
        self, partitions: Collection[int], rows: DataFrame, arranged: bool = False
    ) -> None:
        """Append rows without rewriting existing data. All rows must belong to ``partitions``."""
        if not partitions:
            return
        with self.lock:
            # The default location of a new partition may still hold the files of a dropped one.
            new_partitions = set(partitions).difference(self.partitions())
            self._point(
                (),
                _partition_locations(
                    self.folder / unique_name("files"), new_partitions
                ),
            )
            rows = self._conformed(rows if arranged else self.layout.arrange(rows))
            parquet_writer(self.layout.sort(rows)).insertInto(self.name)
            self.spark.catalog.refreshTable(self.name)
            self.written_partitions.update(partitions)

    def drop_partitions(self, partitions: Collection[int]) -> None:
        """Drop partitions from the table without reading or deleting their files."""
        with self.lock:
            self._point(partitions, {})

    def _refuse_if_changed(self, snapshot: FileSnapshot) -> None:
        if self.listing(snapshot.partitions).files != snapshot.files:
            raise ConcurrentWrite(
                f"{self.name} was written to while it was being rewritten"
            )

    @contextmanager
    def _set_aside(self) -> Iterator[None]:
        """Rename any existing table to a temporary backup, and restore it if the block fails."""
        backup_table = self.workspace.qualified(unique_name(self.short_name))
        if exists := self.spark.catalog.tableExists(self.name):
            self._alter(f"RENAME TO {backup_table}")
        try:
            yield
        except BaseException:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            if exists:
                self.spark.sql(f"ALTER TABLE {backup_table} RENAME TO {self.name}")
            raise
        if exists:
            self.spark.sql(f"DROP TABLE {backup_table}")

    @contextmanager
    def _staged(self, rows: DataFrame, layout: Layout) -> Iterator[tuple[str, Folder]]:
        """Write rows to a temporary staging table in a new folder."""
        folder = self.folder / unique_name("files")
        staging_table = self.workspace.qualified(folder.name)
        try:
            layout.writer(rows).option("path", folder.path).saveAsTable(staging_table)
            yield staging_table, folder
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")

    def _conformed(self, rows: DataFrame) -> DataFrame:
        schema = self.read().schema
        if missing_columns := [
            name for name in schema.names if name not in rows.columns
        ]:
            raise ValueError(f"rows for {self.name} lack the columns {missing_columns}")
        return rows.to(schema)

    def _partitions_of(self, table_name: str) -> list[int]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        return sorted(
            int(row.partition.removeprefix(f"{PARTITION}=")) for row in partition_rows
        )

    def _point(self, existing: Collection[int], locations: Mapping[int, str]) -> None:
        """Set partition ``locations``, drop ``existing`` partitions without one, and save state."""
        if not existing and not locations:
            return
        self._switch(existing, locations)
        known_locations, partitions = (
            self._states.own_locations() | dict(locations),
            self.partitions(),
        )
        known_locations |= self.locations(set(partitions).difference(known_locations))
        current_locations = {
            partition: known_locations[partition] for partition in partitions
        }
        self._states.save(
            TableState(self.read().schema, self.layout, current_locations)
        )

    def _switch(self, existing: Collection[int], locations: Mapping[int, str]) -> None:
        if to_drop := sorted(set(existing).difference(locations)):
            self._alter("DROP IF EXISTS " + ", ".join(map(_partition_spec, to_drop)))
        add_clauses = []
        for partition, path in sorted(locations.items()):
            if partition in existing:
                self._alter(
                    f"{_partition_spec(partition)} SET LOCATION {sql_string(path)}"
                )
            else:
                add_clauses.append(
                    f"{_partition_spec(partition)} LOCATION {sql_string(path)}"
                )
        if add_clauses:
            self._alter("ADD " + " ".join(add_clauses))

    def _alter(self, action: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {action}")


def load_table(
    workspace: Workspace,
    name: str,
    rows: DataFrame,
    layout: Layout,
    *,
    arranged: bool = False,
) -> StoredTable:
    """Create or replace a workspace table from ``rows``.

    Set ``arranged`` to skip the shuffle when the rows are already partitioned by ``layout``, for
    example when they come from a table with the same layout.
    """
    _reject_reserved_columns(rows.columns)
    table = StoredTable(workspace, name, layout)
    table.load(rows if arranged else layout.arrange(rows), layout)
    return table


def create_table(
    workspace: Workspace, name: str, schema: StructType, layout: Layout
) -> StoredTable:
    """Create an empty table to use as a streaming sink. The name must not be in use."""
    _reject_reserved_columns(schema.names)
    table = StoredTable(workspace, name, layout)
    table.declare(TableState(schema, layout, locations={}))
    return table


def has_table(workspace: Workspace, name: str) -> bool:
    """Return whether the table exists in the catalog or in the workspace's storage."""
    in_catalog = workspace.spark.catalog.tableExists(workspace.qualified(name))
    return in_catalog or workspace.states_of(name).latest() is not None


def open_table(workspace: Workspace, name: str) -> StoredTable:
    """Open an existing table, restoring it from its saved state if it is not in the catalog."""
    table_name = workspace.qualified(name)
    if not workspace.spark.catalog.tableExists(table_name):
        state = workspace.states_of(name).latest()
        if state is None:
            raise MaintenanceError(f"there is no table {name} in {workspace.home}")
        restored_table = StoredTable(workspace, name, state.layout)
        restored_table.declare(state)
        return restored_table
    table = StoredTable(workspace, name, _read_layout(workspace, table_name))
    table.refresh_layout()
    return table


def _read_layout(workspace: Workspace, table_name: str) -> Layout:
    properties = dict(workspace.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())
    if LAYOUT_PROPERTY not in properties:
        raise MaintenanceError(
            f"{table_name} has no recorded layout; store it with load_table first"
        )
    return Layout.from_json(properties[LAYOUT_PROPERTY])


def _reject_reserved_columns(columns: Collection[str]) -> None:
    if PARTITION in (column.lower() for column in columns):
        raise ValueError(
            f"the column name {PARTITION!r} is reserved for the partition number"
        )


def _layout_property(layout: Layout) -> str:
    return f"{sql_string(LAYOUT_PROPERTY)} = {sql_string(layout.to_json())}"


def _partition_spec(partition: int) -> str:
    return f"PARTITION ({PARTITION} = {partition})"


def _partition_locations(folder: Folder, partitions: Collection[int]) -> dict[int, str]:
    return {
        partition: (folder / f"{PARTITION}={partition}").path
        for partition in partitions
    }
