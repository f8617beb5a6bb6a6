"""Load a dump with the primary key and not-null constraints that Parquet cannot enforce.

Lines are selected using only their keys and line numbers. The selection is materialized so that
Spark knows its size and, when it is small, can join it without shuffling the dump's full rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewright.operators.merges import (
    LOADED,
    min_line_per_key,
    rejected_lines,
    anti_join,
)
from tablewright.storage.folders import unique_name
from tablewright.storage.layouts import Layout
from tablewright.storage.scratch import materialize
from tablewright.storage.tables import StoredTable, WorkSet, load_table
from tablewright.storage.workspace import Workspace


@dataclass(frozen=True)
class LoadedDump:
    """The loaded table, the rejected lines, and the ``verdict`` and key of every line."""

    table: StoredTable
    quarantine: DataFrame
    verdicts: DataFrame


def load_with_quarantine(
    workspace: Workspace,
    name: str,
    dump: DataFrame,
    layout: Layout,
    required: Sequence[str],
    line_col: str,
) -> LoadedDump:
    """Load the valid lines of a dump and quarantine the rest with their rejection reason."""
    rejected = materialize(rejected_lines(dump, layout.key, required, line_col))
    quarantine = workspace.save(
        unique_name(f"{name}_quarantine"), dump.join(rejected, line_col)
    )
    table = load_table(
        workspace, name, anti_join(dump, rejected, [line_col]).drop(line_col), layout
    )
    line_statuses = dump.select(line_col, layout.key).join(rejected, line_col, "left")
    return LoadedDump(table, quarantine, line_statuses.fillna({"verdict": LOADED}))


def insert_missing_lines(
    table: StoredTable, lines: DataFrame, line_col: str
) -> WorkSet:
    """Insert the first line for each key missing from the table, and return the inserted rows."""
    with table.lock:
        first_lines = min_line_per_key(lines, table.key, line_col)
        to_insert = materialize(
            anti_join(first_lines, table.read(), [table.key]).select(line_col)
        )
        inserts = table.freeze(
            lines.join(to_insert, line_col, "left_semi").drop(line_col)
        )
        table.append(inserts.partitions, inserts.rows)
    return inserts
