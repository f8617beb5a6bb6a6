"""Delete expired rows oldest first, either directly or from a saved plan."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import cached_property
from itertools import accumulate
from time import sleep

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from tablewright.functions.basics import is_true, sum_or_zero
from tablewright.functions.batches import DELETE
from tablewright.functions.instants import timestamp_literal
from tablewright.jobs.runs import DEFAULT_OPTIONS, BatchRun, RunOptions, Wave
from tablewright.jobs.writes import delete_rows
from tablewright.operators.deletes import (
    delete_by_keys,
    find_first_unlocked_pass,
    is_at_or_before,
    is_expired,
)
from tablewright.operators.joins import distinct_keys
from tablewright.operators.numbering import (
    POSITION,
    batch_no_for_position,
    count_batches,
    number_rows,
)
from tablewright.plans.manifests import build_delete_batches, build_delete_manifest
from tablewright.plans.saved import Plan, read_delete_plan
from tablewright.storage.layouts import Months
from tablewright.storage.scratch import materialize, materialize_with_metrics
from tablewright.storage.sizing import broadcast_or_repartition
from tablewright.storage.tables import GuardCallback, StoredTable

PURGE_OPTIONS = RunOptions(batch_size=3000)
REPEATED_PURGE_OPTIONS = RunOptions(batches_per_wave=1)


class Purge(BatchRun):
    """A run in which each batch deletes the oldest ``batch_size`` remaining expired rows.

    Expired keys are ranked once, at construction; locked keys in ``held`` are skipped. Each wave
    then deletes everything up to its last row. This needs no join and, in a table partitioned by
    month, rewrites a single partition and drops the older ones. If rows in that range were added
    or removed after the ranking, their batch fails rather than logging an incorrect count.
    """

    operation = DELETE

    def __init__(
        self,
        table: StoredTable,
        time: str,
        cutoff: datetime,
        options: RunOptions = PURGE_OPTIONS,
        *,
        plan: Plan | None = None,
        held: DataFrame | None = None,
    ):
        self.time = time
        self.cutoff = cutoff
        self.held = (
            None if held is None else materialize(distinct_keys(held, table.key))
        )
        eligible = read_expired_rows(table, time, cutoff).select(time, table.key)
        if self.held is not None:
            eligible = delete_by_keys(
                eligible,
                broadcast_or_repartition(self.held, eligible, [table.key]),
                table.key,
            )
        self.doomed = number_rows(eligible, [time, table.key])
        if plan is None:
            batch_count = count_batches(self.doomed.count, options.batch_size)
            batches = build_delete_batches(
                table.spark, batch_count, cutoff, options.batch_size
            )
            plan = Plan.consecutive(batches, batch_count)
        super().__init__(
            table, plan.filled_with(self.doomed.count, options.batch_size), options
        )

    @property
    def largest_default_wave(self) -> int:
        """The default wave size limit, extended to a month boundary to minimize rewritten rows."""
        min_end = self.committed + super().largest_default_wave
        ends = (
            []
            if min_end >= self.plan.count
            else [e for e in self._month_ends if e >= min_end]
        )
        return max(1, min(ends, default=self.plan.count) - self.committed)

    def apply(self, wave: Wave, guard: GuardCallback) -> DataFrame:
        self.delete(wave, guard)
        planned = self.plan.between(wave.first, wave.last)
        return planned.withColumn("changed_rows", col("expected_rows"))

    def delete(self, wave: Wave, guard: GuardCallback | None = None) -> None:
        """Delete the wave's rows, failing if the row count differs from the plan."""
        table = self.table
        end_position = self._rows_through(wave.last)
        expected_rows = end_position - self._rows_through(wave.first - 1)
        if expected_rows == 0:
            return
        time, key = col(self.time), col(table.key)
        last_row = self.doomed.between(end_position, end_position).select(
            unix_micros(time), key
        )
        [(last_micros, last_key)] = last_row.collect()
        last_time = timestamp_micros(lit(last_micros))
        delete_rows(
            table,
            is_at_or_before(self.time, table.key, last_micros, last_key),
            spare=self.held,
            near=table.layout.not_after(self.time, last_time),
            survivors_among=time.isNull() | (time >= last_time),
            expected_rows=expected_rows,
            gate=guard,
        )

    def deleted_rows(self) -> DataFrame:
        """Return the timestamp, key and ``batch_no`` of every deleted row."""
        return self._with_batch_no(
            self.doomed.between(1, self._rows_through(self.committed))
        )

    def report(self) -> DataFrame:
        """Return each committed batch's ``deleted`` count, running total and last row."""
        total = self._rows_through(self.committed)
        position = col(POSITION)
        batch_end = (
            batch_no_for_position(position, self.options.batch_size)
            * self.options.batch_size
        )
        end_rows = self.doomed.between(1, total).filter(
            position == least(batch_end, lit(total))
        )
        last_rows = self._with_batch_no(end_rows).select(
            "batch_no",
            col(self.time).alias("last_time"),
            col(self.table.key).alias("last_key"),
        )
        batches = self.totals(total_deleted="changed_rows").select(
            "batch_no", col("changed_rows").alias("deleted"), "total_deleted"
        )
        return batches.join(last_rows, "batch_no", "left")

    def remaining(self) -> DataFrame:
        """Return each planned batch's outcome, ``last_key`` and ``still_stored`` row count."""
        key = self.table.key
        remaining_keys = read_expired_rows(self.table, self.time, self.cutoff).select(
            key, lit(1).alias("left")
        )
        remaining_keys = broadcast_or_repartition(
            remaining_keys, self.doomed.rows, [key]
        )
        by_batch = self._with_batch_no(
            self.doomed.rows.join(remaining_keys, key, "left").withColumn(
                "place", col(POSITION)
            )
        ).groupBy("batch_no")
        counts = by_batch.agg(
            max_by(key, "place").alias("last_key"), count("left").alias("still_stored")
        )
        return (
            self.outcomes().join(counts, "batch_no", "left").fillna({"still_stored": 0})
        )

    @cached_property
    def _month_ends(self) -> list[int]:
        """The position of the last batch ending in each month, excluding the final month."""
        monthly_counts = (
            self.doomed.rows.groupBy(Months.number(self.time)).count().collect()
        )
        running_totals = accumulate(
            row_count for _, row_count in sorted(monthly_counts)[:-1]
        )
        return [total // self.options.batch_size for total in running_totals]

    def _rows_through(self, batch_count: int) -> int:
        return min(batch_count * self.options.batch_size, self.doomed.count)

    def _with_batch_no(self, df: DataFrame) -> DataFrame:
        batched = df.withColumn(
            POSITION, batch_no_for_position(POSITION, self.options.batch_size)
        )
        return self.plan.name_batches(batched).drop(POSITION)


class RepeatedPurge(BatchRun):
    """A purge that retries locked rows as other sessions release them.

    Each batch is one pass, scheduled at ``start`` and then every ``interval``. The release times
    in ``locks`` determine which passes have rows to delete. Only those passes run, each after
    ``wait_until`` returns for its scheduled time.
    """

    operation = DELETE

    def __init__(
        self,
        table: StoredTable,
        time: str,
        cutoff: datetime,
        locks: DataFrame,
        start: datetime,
        options: RunOptions = REPEATED_PURGE_OPTIONS,
        *,
        interval: timedelta = timedelta(minutes=1),
        wait_until: Callable[[datetime], None] | None = None,
    ):
        self.time = time
        self.cutoff = cutoff
        self.start = start
        self.interval = interval
        self.wait_until = wait_until
        self.releases = materialize(
            find_first_unlocked_pass(locks, table.key, start, interval)
        )
        passes, metrics = materialize_with_metrics(
            self._rows_by_pass(table, "expected_rows"),
            expired=sum_or_zero("expected_rows"),
        )
        self.expired_at_first = metrics["expired"]
        super().__init__(
            table, Plan.of(passes.filter(col("batch_no").isNotNull())), options
        )

    def commit(self, wave: Wave) -> float:
        if self.wait_until is not None:
            self.wait_until(self.start + (self._last_pass(wave) - 1) * self.interval)
        return super().commit(wave)

    def apply(self, wave: Wave, guard: GuardCallback) -> DataFrame:
        table = self.table
        predicate = is_expired(self.time, self.cutoff)
        locked = self.releases.filter(~is_true(col("pass_no") <= self._last_pass(wave)))
        partition_filter = _expired_partition_filter(table, self.time, self.cutoff)
        with table.lock:
            counts = self._rows_by_pass(table, "changed_rows")
            passes, metrics = materialize_with_metrics(
                self.plan.between(wave.first, wave.last)
                .join(counts, "batch_no", "left")
                .fillna(0),
                total=sum_or_zero("changed_rows"),
            )
            delete_rows(
                table,
                predicate,
                spare=locked,
                near=partition_filter,
                expected_rows=metrics["total"],
                gate=guard,
            )
        return passes

    def report(self) -> DataFrame:
        """Return the ``deleted`` and ``old_rows_left`` counts for each executed ``pass_no``."""
        return self.totals(total="changed_rows").select(
            col("batch_no").alias("pass_no"),
            col("changed_rows").alias("deleted"),
            (self.expired_at_first - col("total")).alias("old_rows_left"),
        )

    def _rows_by_pass(self, table: StoredTable, count_col: str) -> DataFrame:
        """Count expired rows by the first pass (``batch_no``) in which they are unlocked."""
        locked = self.releases.withColumn("held", lit(True))
        key = table.key
        expired = read_expired_rows(table, self.time, self.cutoff).select(key)
        joined = expired.join(
            broadcast_or_repartition(locked, expired, [key]), key, "left"
        )
        pass_no = when(col("held"), col("pass_no")).otherwise(1).alias("batch_no")
        return joined.groupBy(pass_no).agg(count("*").alias(count_col))

    def _last_pass(self, wave: Wave) -> int:
        return self.plan.between(wave.last, wave.last).first().batch_no


def read_expired_rows(table: StoredTable, time: str, cutoff: datetime) -> DataFrame:
    """Read a table's expired rows, pruning partitions that cannot contain any."""
    return table.read(
        _expired_partition_filter(table, time, cutoff) & is_expired(time, cutoff)
    )


def purge_expired(
    table: StoredTable,
    time: str,
    cutoff: datetime,
    options: RunOptions = PURGE_OPTIONS,
    held: DataFrame | None = None,
) -> Purge:
    """Delete every expired row whose key is not in ``held``, oldest first."""
    return Purge(table, time, cutoff, options, held=held).execute()


def purge_until_complete(
    table: StoredTable,
    time: str,
    cutoff: datetime,
    locks: DataFrame,
    options: RunOptions = REPEATED_PURGE_OPTIONS,
) -> RepeatedPurge:
    """Purge now, then retry locked rows each minute until only permanently locked ones remain."""
    now = datetime.now(UTC)
    run = RepeatedPurge(
        table, time, cutoff, locks, now, options, wait_until=_sleep_until
    )
    return run.execute()


def save_delete_manifest(
    table: StoredTable, time: str, cutoff: datetime, batch_size: int = 5000
) -> str:
    """Save a delete manifest without executing it, and return its path."""
    manifest = build_delete_manifest(
        read_expired_rows(table, time, cutoff), time, cutoff, batch_size
    )
    return table.workspace.save_dated(f"{table.short_name}_delete_plan", manifest)


def prepare_purge_from_manifest(
    table: StoredTable,
    path: str,
    time: str,
    options: RunOptions = DEFAULT_OPTIONS,
    held: DataFrame | None = None,
) -> Purge:
    """Build a purge run from the manifest at ``path``, using its cutoff and batch size."""
    plan, batch_size, cutoff = read_delete_plan(table.spark, path)
    return Purge(
        table,
        time,
        cutoff,
        replace(options, batch_size=batch_size),
        plan=plan,
        held=held,
    )


def apply_delete_manifest(
    table: StoredTable,
    path: str,
    time: str,
    options: RunOptions = DEFAULT_OPTIONS,
    held: DataFrame | None = None,
) -> Purge:
    """Run only the manifest's batches, even if more rows have expired since it was saved."""
    return prepare_purge_from_manifest(table, path, time, options, held).execute()


def _expired_partition_filter(
    table: StoredTable, time: str, cutoff: datetime
) -> Column:
    return table.layout.not_after(time, timestamp_literal(cutoff))


def _sleep_until(moment: datetime) -> None:
    sleep(max(0.0, (moment - datetime.now(UTC)).total_seconds()))
