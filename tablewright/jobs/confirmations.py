"""Post-job validation. A completed run may have skipped rows, so these checks query the table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct

from tablewright.errors import ValidationFailed
from tablewright.operators.deletes import is_expired
from tablewright.operators.queues import DONE
from tablewright.operators.updates import Change
from tablewright.storage.tables import StoredTable


def validate_update(table: StoredTable, change: Change, expected_rows: int) -> None:
    """Raise if any row still needs the change or the row count is not ``expected_rows``."""
    _validate_table(table, change.predicate, "still to be changed", expected_rows)


def validate_purge(
    table: StoredTable, time_col: str, cutoff: datetime, expected_rows: int
) -> None:
    """Raise if any expired rows remain or the row count is not ``expected_rows``."""
    _validate_table(table, is_expired(time_col, cutoff), "expired", expected_rows)


def validate_queue_drained(queue: StoredTable, expected_entries: int) -> None:
    """Raise unless the queue has ``expected_entries`` entries and all of them are done."""
    _validate_table(
        queue, ~col("status").eqNullSafe(DONE), "not done", expected_entries
    )


def validate_table_equals(table: StoredTable, expected: DataFrame) -> None:
    """Raise if the table's rows differ from ``expected`` or include duplicates."""
    row = struct(*expected.columns)
    actual = table.read().select(table.key, row.alias("stored"))
    joined = actual.join(
        expected.select(table.key, row.alias("expected")), table.key, "full"
    )
    is_mismatch = ~col("stored").eqNullSafe(col("expected"))
    row_count, mismatches = joined.agg(count("*"), count_if(is_mismatch)).first()
    if mismatches:
        raise ValidationFailed(
            f"{table.name} differs from what was expected in {mismatches} keys"
        )
    if row_count != expected.count():
        raise ValidationFailed(f"{table.name} repeats some of its rows")


def _validate_table(
    table: StoredTable, is_invalid: Column, label: str, expected_rows: int
) -> None:
    row_count, invalid_count = (
        table.read().agg(count("*"), count_if(is_invalid)).first()
    )
    if invalid_count:
        raise ValidationFailed(f"{invalid_count} rows of {table.name} are {label}")
    if row_count != expected_rows:
        raise ValidationFailed(
            f"{table.name} has {row_count} rows instead of {expected_rows}"
        )
