"""Errors that callers may want to handle."""


class MaintenanceError(Exception):
    """Base class for tablewright errors."""


class ConstraintViolation(MaintenanceError):
    """Rows violate a key or not-null constraint and were not written."""


class PlanError(MaintenanceError):
    """A batch plan or script is missing or malformed."""


class ValidationFailed(MaintenanceError):
    """A stored table is not in the expected state after a job completed."""


class RowHeld(MaintenanceError):
    """A batch would modify a row locked by another session."""


class ConcurrentWrite(MaintenanceError):
    """Another writer modified partitions during a rewrite. The concurrent write is preserved."""


class BatchTimeout(MaintenanceError):
    """A batch exceeded its timeout and was cancelled."""

    def __init__(self, seconds: float):
        super().__init__(f"cancelled after the limit of {seconds:g} seconds")


class RowCountMismatch(MaintenanceError):
    """The batch at ``position`` matched a different number of rows than its plan expects."""

    def __init__(self, position: int, expected_rows: int, found_rows: int):
        super().__init__(
            f"found {found_rows} rows to change where {expected_rows} were planned"
        )
        self.position = position
        self.found_rows = found_rows
