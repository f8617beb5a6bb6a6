"""Base logic for batched jobs: commit in order, log, pause, and stop at the first error.

A batch is the unit of planning, counting and logging. Launching Spark jobs for every few thousand
rows does not scale to large tables, so consecutive batches are committed together as a *wave*.
Writes, timeouts and pauses apply per wave. A wave that fails or times out is bisected until the
failing batch is isolated, so what a run commits and logs does not depend on the wave size.
"""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from time import monotonic, sleep
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from tablewright.errors import BatchTimeout, ConcurrentWrite, RowCountMismatch
from tablewright.functions.batches import (
    CANCELLED,
    COMMITTED,
    FAILED,
    NOT_RUN,
    STOPPED,
    is_committed,
)
from tablewright.functions.instants import timestamp_literal
from tablewright.jobs.batch_log import BatchLog
from tablewright.jobs.time_limits import time_limit
from tablewright.operators.numbering import POSITION, count_batches
from tablewright.operators.ordering import Ordering, running_sum
from tablewright.plans.saved import Plan
from tablewright.settings import WAVE_ROWS_PER_CORE
from tablewright.storage.folders import unique_name
from tablewright.storage.tables import GuardCallback, StoredTable

logger = logging.getLogger(__name__)

_MAX_CONCURRENT_WRITE_RETRIES = 3


@dataclass(frozen=True)
class RunOptions:
    """Batching and throttling options for a run, validated before anything is written.

    Attributes:
        batch_size: Keys per batch for range updates; rows per batch for queues and purges.
        pause_seconds: Delay after each commit, so that other writers can make progress.
        timeout_seconds: Timeout for one commit attempt, regardless of its number of batches.
        max_batches: Stop cleanly after this many batches.
        batches_per_wave: Batches per commit. The default depends on the cluster size.
        min_waves: Cap the default wave size so the run makes roughly this many commits or more.
        resumes_run_id: ID of the stopped run that this one resumes, recorded in the log.
        stop_on_drift: Stop a range update at the first batch whose number of rows to change
            differs from the saved plan.
    """

    batch_size: int = 5000
    pause_seconds: float = 0.05
    timeout_seconds: float = 600
    max_batches: int | None = None
    batches_per_wave: int | None = None
    min_waves: int = 1
    resumes_run_id: str | None = None
    stop_on_drift: bool = False

    def __post_init__(self) -> None:
        for name in ("batch_size", "timeout_seconds", "batches_per_wave", "min_waves"):
            if (value := getattr(self, name)) is not None and not value > 0:
                raise ValueError(f"{name} must be positive, got {value}")
        for name in ("pause_seconds", "max_batches"):
            if (value := getattr(self, name)) is not None and not value >= 0:
                raise ValueError(f"{name} must not be negative, got {value}")

    def resuming(self, run_id: str) -> "RunOptions":
        """Return a copy of these options for resuming the given run."""
        return replace(self, resumes_run_id=run_id)


DEFAULT_OPTIONS = RunOptions()


@dataclass(frozen=True)
class Wave:
    """The batches at plan positions ``first`` to ``last``, inclusive."""

    first: int
    last: int

    @property
    def size(self) -> int:
        """The number of batches."""
        return self.last - self.first + 1


@dataclass(frozen=True)
class BatchBlocker:
    """An error, detected in advance, that prevents the batch at ``position`` from committing."""

    position: int
    error: Exception


class BatchRun(ABC):
    """One run of a plan against a table. Subclasses define how a wave is applied."""

    operation: ClassVar[str]

    def __init__(self, table: StoredTable, plan: Plan, options: RunOptions):
        self.table = table
        self.plan = plan
        self.options = options
        self.run_id = unique_name("run")
        self.committed = 0
        self.log = BatchLog(table.workspace, self.run_id)
        self._waves = 0

    @abstractmethod
    def apply(self, wave: Wave, guard: GuardCallback) -> DataFrame:
        """Write a wave's changes and return its planned batches with their ``changed_rows``.

        The write must be atomic, since a failed wave is split and retried. The result must not
        depend on the table, which has changed by the time the result is logged.
        """

    def conclude(self, wave: Wave) -> None:
        """Run follow-up writes after a wave is applied. This hook is neither timed nor retried."""

    def find_obstacle(self) -> BatchBlocker | None:
        """Find the first batch that is certain to fail, so all earlier ones can be committed."""
        return None

    def execute(self, up_to: int | None = None) -> Self:
        """Commit the remaining batches in order, optionally stopping after position ``up_to``.

        The first batch that fails or times out is logged with its error, which is then raised.
        Earlier batches stay committed, and no later batch is committed.
        """
        blocker = self.find_obstacle()
        last_unblocked = None if blocker is None else blocker.position - 1
        while wave := self._next_wave(up_to, last_unblocked):
            self.commit(wave)
        if blocker is not None and self._next_wave(up_to, blocker.position):
            self._record_failure(datetime.now(UTC), blocker.error)
            raise blocker.error
        return self

    @property
    def wave_size(self) -> int:
        """The number of batches per commit."""
        size_cap = max(1, count_batches(self.plan.count, self.options.min_waves))
        return self.options.batches_per_wave or min(self.largest_default_wave, size_cap)

    @property
    def largest_default_wave(self) -> int:
        """The maximum default wave size: enough batches to occupy the cluster for a few minutes."""
        spark = self.table.spark
        rows_per_wave = spark.sparkContext.defaultParallelism * WAVE_ROWS_PER_CORE.of(
            spark
        )
        return max(1, count_batches(rows_per_wave, self.options.batch_size))

    def commit(self, wave: Wave) -> float:
        """Apply and log a wave, then pause. If a batch fails, commit only those before it.

        Returns the time spent applying the wave, in seconds.
        """
        pending, elapsed_seconds = [wave], 0.0
        while pending:
            part = pending.pop(0)
            started_at = datetime.now(UTC)
            timer_start = monotonic()
            try:
                batches_df = self._attempt(part)
            except (Exception, KeyboardInterrupt) as error:
                if not (subwaves := _split_failed_wave(part, error)):
                    self._record_failure(started_at, error)
                    raise
                logger.warning(
                    "%s: splitting %s after %s", self.run_id, part, type(error).__name__
                )
                pending[:0] = subwaves
                continue
            finally:
                elapsed_seconds += monotonic() - timer_start
            self._complete(part, batches_df, started_at)
        return elapsed_seconds

    def totals(self, **totals: str) -> DataFrame:
        """Return the committed batches with running totals of the given log columns."""
        batches_df = self.log.read().filter(is_committed())
        ordering = Ordering.counted(self.table.spark, self.committed, ["batch_no"])
        return ordering.running(
            batches_df, **{n: running_sum(col(c)) for n, c in totals.items()}
        )

    def outcomes(self) -> DataFrame:
        """Return every planned batch, run or not, with its ``outcome`` and ``changed_rows``."""
        attempts = self.log.read().groupBy("batch_no")
        logged_df = attempts.agg(
            max_by("outcome", "wave_no").alias("outcome"),
            F.sum("changed_rows").alias("changed_rows"),
        )
        outcomes_df = self.plan.batches.join(logged_df, "batch_no", "left")
        return outcomes_df.fillna({"outcome": NOT_RUN, "changed_rows": 0})

    def save_remaining_plan(self) -> str:
        """Save the uncommitted batches as a plan for a later run and return its path."""
        name = unique_name("remaining_plan")
        workspace = self.table.workspace
        workspace.save(
            name, self.plan.between(self.committed + 1, self.plan.count).drop(POSITION)
        )
        return workspace.path(name)

    def _next_wave(self, *limits: int | None) -> Wave | None:
        """Return the next wave to commit within all limits, or None if there is none."""
        ends = (
            self.committed + self.wave_size,
            self.plan.count,
            self.options.max_batches,
            *limits,
        )
        last = min(end for end in ends if end is not None)
        return Wave(self.committed + 1, last) if last > self.committed else None

    def _attempt(
        self, wave: Wave, retries_left: int = _MAX_CONCURRENT_WRITE_RETRIES
    ) -> DataFrame:
        try:
            with time_limit(self.table.spark, self.options.timeout_seconds) as guard:
                return self.apply(wave, guard)
        except ConcurrentWrite:
            if not retries_left:
                raise
        return self._attempt(wave, retries_left - 1)

    def _complete(self, wave: Wave, batches: DataFrame, started_at: datetime) -> None:
        try:
            self.conclude(wave)
        except (Exception, KeyboardInterrupt) as error:
            self._record_failure(started_at, error)
            raise
        self.committed += wave.size
        self._record(
            batches.withColumn("found_rows", col("changed_rows")), started_at, COMMITTED
        )
        logger.info(
            "%s: %d batches committed to %s",
            self.run_id,
            self.committed,
            self.table.name,
        )
        sleep(self.options.pause_seconds)

    def _record_failure(self, started_at: datetime, error: BaseException) -> None:
        """Log the error against the first uncommitted batch."""
        batch_df = self.plan.between(self.committed + 1, self.committed + 1)
        outcome = FAILED
        if isinstance(error, BatchTimeout | KeyboardInterrupt):
            outcome = CANCELLED
        elif isinstance(error, RowCountMismatch):
            batch_df = batch_df.withColumn("found_rows", lit(error.found_rows))
            outcome = STOPPED
        error_message = f"{type(error).__name__}: {error}"
        error.add_note(f"{self.run_id} stopped with {self.committed} batches committed")
        self._record(batch_df, started_at, outcome, error_message)

    def _record(
        self,
        batches: DataFrame,
        started_at: datetime,
        outcome: str,
        error: str | None = None,
    ) -> None:
        self._waves += 1
        metadata = {
            "table_name": self.table.name,
            "operation": self.operation,
            "resumes_run_id": self.options.resumes_run_id,
            "batch_size": self.options.batch_size,
            "pause_seconds": self.options.pause_seconds,
            "wave_no": self._waves,
            "outcome": outcome,
            "error": error,
            "plan_path": self.plan.path,
        }
        times = {
            "started_at": timestamp_literal(started_at),
            "finished_at": timestamp_literal(datetime.now(UTC)),
        }
        self.log.append(
            batches.withColumns({n: lit(v) for n, v in metadata.items()} | times)
        )


def _split_failed_wave(wave: Wave, error: BaseException) -> list[Wave]:
    """Split a failed wave before the failing batch if it is known, otherwise at the midpoint."""
    has_position = isinstance(error, RowCountMismatch)
    split_at = error.position if has_position else wave.first + wave.size // 2
    if split_at == wave.first or isinstance(error, KeyboardInterrupt):
        return []
    return [Wave(wave.first, split_at - 1), Wave(split_at, wave.last)]
