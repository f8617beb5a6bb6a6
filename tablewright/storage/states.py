"""Persisted table metadata, used to restore a table from storage without the catalog.

Spark's default catalog does not outlive its process, so each change writes a small versioned file
with the table's schema, layout and partition locations. Files are written atomically, and the
highest version is the current state.
"""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tablewright.storage.folders import (
    Folder,
    find_paths,
    read_text,
    unique_name,
    write_text,
)
from tablewright.storage.layouts import Layout


@dataclass(frozen=True)
class TableState:
    """A table's schema, layout and partition locations."""

    schema: StructType
    layout: Layout
    locations: dict[int, str]


class TableStateStore:
    """Reads and writes one table's versioned state files under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._own: tuple[Folder, TableState | None] | None = None

    def latest(self) -> TableState | None:
        """Return the latest state, or ``None`` if the table was never stored or was dropped."""
        version = self._latest_version()
        payload = (
            json.loads(read_text(self._spark, self._file(version))) if version else None
        )
        return payload and TableState(
            StructType.fromJson(payload["schema"]),
            Layout.from_json(payload["layout"]),
            {int(partition): path for partition, path in payload["locations"].items()},
        )

    def own_locations(self) -> dict[int, str]:
        """Return the locations this instance last saved, or ``{}`` if a newer version exists."""
        state_file, state = self._own or (None, None)
        return (
            state.locations
            if state and state_file.path == self._file(self._latest_version())
            else {}
        )

    def save(self, state: TableState | None) -> None:
        """Write a new state (a tombstone if ``None``) and delete this instance's previous file."""
        payload = state and {
            "schema": state.schema.jsonValue(),
            "layout": state.layout.to_json(),
            "locations": state.locations,
        }
        temp_file = Folder(self._spark, f"{self._path}/{unique_name('unfinished')}")
        write_text(self._spark, temp_file.path, json.dumps(payload))
        state_file = Folder(self._spark, self._file(self._latest_version() + 1))
        temp_file.move_to(state_file)
        previous, self._own = self._own, (state_file, state)
        if previous:
            previous[0].remove()

    def _latest_version(self) -> int:
        names = (
            path.rpartition("/")[2]
            for path in find_paths(self._spark, self._path, "*.json")
        )
        return max((int(name.removesuffix(".json")) for name in names), default=0)

    def _file(self, version: int) -> str:
        return f"{self._path}/{version:012}.json"
