"""Safe bulk maintenance of very large tables on Spark: backfills, keyed updates and retention."""

from tablewright.functions.epochs import Pair
from tablewright.jobs.runs import RunOptions
from tablewright.operators.updates import Change, timestamp_backfill
from tablewright.storage.layouts import Days, KeyRanges, Months
from tablewright.storage.tables import StoredTable, load_table, open_table
from tablewright.storage.workspace import Workspace

__all__ = [
    "Change",
    "Days",
    "KeyRanges",
    "Months",
    "Pair",
    "RunOptions",
    "StoredTable",
    "Workspace",
    "load_table",
    "open_table",
    "timestamp_backfill",
]
