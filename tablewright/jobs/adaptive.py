"""A range update that backs off when commit latency rises and recovers when it drops."""

from collections import deque
from dataclasses import replace
from math import inf
from statistics import median

from pyspark.sql.functions import col

from tablewright.functions.basics import sum_or_zero
from tablewright.functions.batches import is_committed
from tablewright.jobs.backfill import GridUpdate
from tablewright.jobs.runs import DEFAULT_OPTIONS, RunOptions, Wave
from tablewright.operators.updates import Change
from tablewright.plans.key_grid import KeyGrid
from tablewright.plans.saved import Plan
from tablewright.storage.tables import StoredTable


class Throttle:
    """Adjusts the batch size and pause based on recent wave durations.

    The baseline time per row is the median over the last ``memory`` waves that were not slow,
    excluding the fixed ``commit_seconds`` overhead. A wave that exceeds ``slow_factor`` times its
    predicted duration halves the batch size and doubles the pause, up to ``max_steps`` times.
    One backoff step is reverted after ``calm_waves`` consecutive healthy waves.
    """

    SHORTEST_BACK_OFF_SECONDS = 0.05

    def __init__(
        self,
        slow_factor: float = 2.0,
        max_steps: int = 4,
        memory: int = 10,
        calm_waves: int = 3,
        commit_seconds: float = 1.0,
    ):
        self.slow_factor = slow_factor
        self.max_steps = max_steps
        self.calm_waves = calm_waves
        self.commit_seconds = commit_seconds
        self.steps = 0
        self._calm = 0
        self._usual: deque[float] = deque(maxlen=memory)

    def observe(self, elapsed_seconds: float, rows: int) -> None:
        """Record a wave's duration and changed row count. Empty waves are ignored."""
        if not rows:
            return
        predicted_seconds = self.commit_seconds + rows * median(self._usual or [inf])
        if elapsed_seconds > self.slow_factor * predicted_seconds:
            self.steps, self._calm = min(self.max_steps, self.steps + 1), 0
            return
        self._usual.append(max(0.0, elapsed_seconds - self.commit_seconds) / rows)
        self._calm += 1
        if self._calm == self.calm_waves:
            self.steps, self._calm = max(0, self.steps - 1), 0

    def pace(self, base_options: RunOptions) -> RunOptions:
        """Return the options for the next wave, with the current backoff applied."""
        if self.steps == 0:
            return base_options
        factor = 2**self.steps
        return replace(
            base_options,
            batch_size=max(1, base_options.batch_size // factor),
            pause_seconds=max(
                base_options.pause_seconds, self.SHORTEST_BACK_OFF_SECONDS
            )
            * factor,
        )


class AdaptiveUpdate(GridUpdate):
    """A range update that replans the remaining key range whenever its batch size changes.

    The log records the batch size and pause used for each batch.
    """

    def __init__(
        self,
        table: StoredTable,
        change: Change,
        options: RunOptions = DEFAULT_OPTIONS,
        throttle: Throttle | None = None,
    ):
        super().__init__(table, change, options)
        self.full_speed = replace(options, batches_per_wave=self.wave_size)
        self.throttle = throttle or Throttle()

    def commit(self, wave: Wave) -> float:
        elapsed_seconds = super().commit(wave)
        self.throttle.observe(*self.measure(wave, elapsed_seconds))
        self.options = self.throttle.pace(self.full_speed)
        if (
            self.options.batch_size != self.grid.width
            and self.committed < self.plan.count
        ):
            self._cut_anew(self.keys_of(wave)[1] + 1)
        return elapsed_seconds

    def measure(self, wave: Wave, elapsed_seconds: float) -> tuple[float, int]:
        """Return a committed wave's duration and changed row count for the throttle."""
        wave_log = self.log.read().filter(
            col("batch_no").between(wave.first, wave.last)
        )
        return elapsed_seconds, wave_log.agg(sum_or_zero("changed_rows")).first()[0]

    def _cut_anew(self, next_key: int) -> None:
        self.grid = KeyGrid(
            next_key, self.grid.hi, self.options.batch_size, self.committed + 1
        )
        pending_batches = self.grid.batches(self.table.spark)
        committed_batches = (
            self.log.read().filter(is_committed()).select(*pending_batches.columns)
        )
        self.plan = Plan.consecutive(
            committed_batches.unionByName(pending_batches),
            self.committed + self.grid.count,
        )
