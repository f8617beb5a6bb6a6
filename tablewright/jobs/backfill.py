"""Batched table updates by key range, run directly or from a saved plan."""

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct

from tablewright.errors import RowCountMismatch, RowHeld
from tablewright.functions.batches import RANGE_UPDATE
from tablewright.jobs.runs import (
    DEFAULT_OPTIONS,
    BatchRun,
    BatchBlocker,
    RunOptions,
    Wave,
)
from tablewright.jobs.writes import update_claimed
from tablewright.operators.joins import distinct_keys
from tablewright.operators.numbering import POSITION
from tablewright.operators.updates import Change, update_where
from tablewright.plans.coverage import assign_keys_to_batches
from tablewright.plans.key_grid import KeyGrid
from tablewright.plans.manifests import build_range_manifest
from tablewright.plans.saved import Plan, read_update_plan
from tablewright.storage.scratch import materialize, materialize_with_metrics
from tablewright.storage.tables import GuardCallback, StoredTable


class RangeUpdate(BatchRun):
    """A run in which each batch applies a change to one key range.

    A batch fails if it would modify a locked row, i.e. one whose key is in ``held``. If ``stamp``
    names a table column, the batch number is written to that column for each updated row.
    """

    operation = RANGE_UPDATE

    def __init__(
        self,
        table: StoredTable,
        change: Change,
        plan: Plan,
        options: RunOptions = DEFAULT_OPTIONS,
        *,
        held: DataFrame | None = None,
        stamp: str | None = None,
    ):
        if options.stop_on_drift and "expected_rows" not in plan.batches.columns:
            raise ValueError(
                "stop_on_drift needs a saved plan, which has the expected rows"
            )
        super().__init__(table, plan, options)
        self.change = change
        self.held = held
        self.stamp = stamp

    @abstractmethod
    def claims(self) -> DataFrame:
        """List the keys still to be changed, each with the ``POSITION`` of its batch."""

    def find_obstacle(self) -> BatchBlocker | None:
        if self.held is None:
            return None
        key = self.table.key
        pending_keys = self.claims().filter(col(POSITION) > self.committed)
        locked_keys = pending_keys.join(distinct_keys(self.held, key), key, "left_semi")
        first_locked = locked_keys.agg(F.min(struct(POSITION, key))).first()[0]
        if first_locked is None:
            return None
        return BatchBlocker(
            first_locked[POSITION],
            RowHeld(f"another session holds {key} {first_locked[key]}"),
        )

    def refuse_drift(self, batches: DataFrame) -> None:
        """Raise for the first batch whose ``changed_rows`` differs from its ``expected_rows``."""
        mismatches = batches.filter(col("changed_rows") != col("expected_rows"))
        first_mismatch = mismatches.agg(
            F.min(struct(POSITION, "expected_rows", "changed_rows"))
        ).first()[0]
        if first_mismatch is not None:
            raise RowCountMismatch(*first_mismatch)

    def report(self) -> DataFrame:
        """Return each committed batch's key range, ``updated`` row count and ``total_updated``."""
        return self.totals(total_updated="changed_rows").select(
            "batch_no",
            "from_id",
            "to_id",
            col("changed_rows").alias("updated"),
            "total_updated",
        )

    def remaining(self) -> DataFrame:
        """Return each planned batch's outcome and ``still_pending`` row count."""
        pending_counts = (
            self.claims().groupBy(POSITION).agg(count("*").alias("still_pending"))
        )
        return (
            self.outcomes()
            .join(pending_counts, POSITION, "left")
            .fillna({"still_pending": 0})
        )


class GridUpdate(RangeUpdate):
    """A range update over equal-width key ranges. Partitions are rewritten without a shuffle."""

    def __init__(
        self,
        table: StoredTable,
        change: Change,
        options: RunOptions = DEFAULT_OPTIONS,
        *,
        grid: KeyGrid | None = None,
        plan: Plan | None = None,
        held: DataFrame | None = None,
        stamp: str | None = None,
    ):
        matching_df = table.read(change.predicate)
        self.grid = grid or KeyGrid.over(matching_df, table.key, options.batch_size)
        plan = plan or Plan.on_grid(table.spark, self.grid)
        options = replace(options, batch_size=self.grid.width)
        super().__init__(table, change, plan, options, held=held, stamp=stamp)

    def claims(self) -> DataFrame:
        matching_df = self._matching(self.grid.lo, self.grid.hi)
        return matching_df.select(self.table.key, self._position().alias(POSITION))

    def apply(self, wave: Wave, guard: GuardCallback) -> DataFrame:
        table = self.table
        min_key, max_key = self.keys_of(wave)
        change = self.change.limited_to(col(table.key).between(min_key, max_key))
        if self.stamp:
            change = change.also_setting(**{self.stamp: self.grid.batch_of(table.key)})
        with table.lock:
            group_cols = [
                self._position().alias(POSITION),
                table.layout.partition().alias("partition"),
            ]
            counts, metrics = materialize_with_metrics(
                self._matching(min_key, max_key).groupBy(*group_cols).count(),
                touched=collect_set("partition"),
            )
            batches = self.plan.with_changed_rows(
                wave.first, wave.last, counts, F.sum("count")
            )
            if self.options.stop_on_drift:
                self.refuse_drift(batches)
            guard()
            affected_partitions = metrics["touched"]
            table.replace(
                affected_partitions,
                update_where(table.read_partitions(affected_partitions), change),
                guard,
            )
        return batches

    def keys_of(self, wave: Wave) -> tuple[int, int]:
        """Return the inclusive key bounds of a wave."""
        batch_offset = self.plan.first_batch - 1
        return self.grid.keys_of(batch_offset + wave.first, batch_offset + wave.last)

    def _matching(self, min_key: int, max_key: int) -> DataFrame:
        in_range = self.table.layout.near_keys(min_key, max_key) & col(
            self.table.key
        ).between(min_key, max_key)
        return self.table.read(in_range & self.change.predicate)

    def _position(self) -> Column:
        return self.grid.batch_of(self.table.key) - self.plan.first_batch + 1


class ListedUpdate(RangeUpdate):
    """A range update over arbitrary ranges. Each row is assigned to the first batch covering it."""

    @cached_property
    def _owners(self) -> DataFrame:
        df, key = self.table.read(), self.table.key
        return materialize(
            assign_keys_to_batches(self.plan.batches, df, key, self.change.predicate)
        )

    def claims(self) -> DataFrame:
        return self._owners.join(
            self.table.read(self.change.predicate), self.table.key, "semi"
        )

    def apply(self, wave: Wave, guard: GuardCallback) -> DataFrame:
        wave_keys = self._owners.filter(col(POSITION).between(wave.first, wave.last))
        change, key = self.change, self.table.key
        if self.stamp:
            wave_keys = self.plan.name_batches(wave_keys).withColumnRenamed(
                "batch_no", "_stamp"
            )
            change = change.also_setting(**{self.stamp: col("_stamp")})
        count_by_batch = partial(
            self.plan.with_changed_rows, wave.first, wave.last, count=count("*")
        )
        with self.table.lock:
            if self.options.stop_on_drift:
                ranges = self.plan.between(wave.first, wave.last)
                df = self.table.read()
                self.refuse_drift(
                    count_by_batch(
                        assign_keys_to_batches(ranges, df, key, self.change.predicate)
                    )
                )
            return count_by_batch(
                update_claimed(self.table, wave_keys, change, gate=guard).rows
            )


def backfill_by_range(
    table: StoredTable, change: Change, options: RunOptions = DEFAULT_OPTIONS
) -> RangeUpdate:
    """Apply a change to a whole table in key ranges, starting at the lowest matching key."""
    return GridUpdate(table, change, options).execute()


def resume_backfill(
    table: StoredTable,
    change: Change,
    stopped_run_id: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> RangeUpdate:
    """Resume a run with a new log. The table acts as the checkpoint: matching rows are pending."""
    return backfill_by_range(table, change, options.resuming(stopped_run_id))


def backfill_with_concurrent_writers(
    table: StoredTable,
    change: Change,
    wait_for_writers: Callable[[], object],
    options: RunOptions = DEFAULT_OPTIONS,
) -> list[RangeUpdate]:
    """Run a range update while streams or threads in this application write to the same table.

    The table lock serializes waves and writers, and each reads the other's committed changes,
    which prevents lost updates. Rows written to already processed ranges are handled by a
    catch-up run after ``wait_for_writers`` (e.g. a stream's ``processAllAvailable``) returns.
    """
    initial_run = backfill_by_range(table, change, options)
    wait_for_writers()
    return [
        initial_run,
        resume_backfill(
            table, change, initial_run.run_id, replace(options, min_waves=1)
        ),
    ]


def save_update_manifest(
    table: StoredTable, change: Change, batch_size: int = 5000, skip_empty: bool = False
) -> str:
    """Save a range update plan without modifying the table, and return its path."""
    manifest = build_range_manifest(
        table.read(), table.key, change.predicate, batch_size, skip_empty
    )
    return table.workspace.save_dated(f"{table.short_name}_update_plan", manifest)


def prepare_update_from_manifest(
    table: StoredTable,
    path: str,
    change: Change,
    options: RunOptions = DEFAULT_OPTIONS,
    held: DataFrame | None = None,
    stamp: str | None = None,
) -> RangeUpdate:
    """Prepare a run of the plan saved at ``path``."""
    plan, grid = read_update_plan(table.spark, path)
    if grid is None:
        return ListedUpdate(table, change, plan, options, held=held, stamp=stamp)
    return GridUpdate(
        table, change, options, grid=grid, plan=plan, held=held, stamp=stamp
    )


def apply_update_manifest(
    table: StoredTable,
    path: str,
    change: Change,
    options: RunOptions = DEFAULT_OPTIONS,
    held: DataFrame | None = None,
    stamp: str | None = None,
) -> RangeUpdate:
    """Execute the plan saved at ``path`` as is, including any edits, in ``batch_no`` order."""
    return prepare_update_from_manifest(
        table, path, change, options, held, stamp
    ).execute()
