"""Constants and column expressions for batch logs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, when

from tablewright.functions.instants import micros_between

RANGE_UPDATE = "range_update"
QUEUE_UPDATE = "queue_update"
DELETE = "delete"
COMMITTED = "committed"
FAILED = "failed"
CANCELLED = "cancelled"
STOPPED = "stopped"
NOT_RUN = "not_run"


def is_committed() -> Column:
    """True for batches whose changes were committed."""
    return col("outcome") == COMMITTED


def committed_rows() -> Column:
    """Return a batch's changed row count if it committed, otherwise null."""
    return when(is_committed(), col("changed_rows"))


def duration_us() -> Column:
    """Return a committed batch's duration in microseconds, or null if missing or non-positive."""
    elapsed = micros_between("started_at", "finished_at")
    return when(is_committed() & (elapsed > 0), elapsed)


def last_activity() -> Column:
    """Return the later of a batch's start and finish timestamps."""
    return greatest("started_at", "finished_at")
