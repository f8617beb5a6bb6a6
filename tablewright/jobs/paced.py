"""A throttled purge that runs one batch per healthy server reading and pauses on unhealthy ones."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tablewright.jobs.purge import PURGE_OPTIONS, Purge, read_expired_rows
from tablewright.jobs.runs import RunOptions
from tablewright.reports.health import (
    DEFAULT_LIMITS,
    HealthLimits,
    is_healthy,
    throttle_by_health,
)
from tablewright.storage.folders import unique_name
from tablewright.storage.scratch import materialize_with_metrics
from tablewright.storage.tables import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PacedPurge:
    """A purge run with its batch-start readings, saved pauses and remaining expired row count."""

    run: Purge
    starts: DataFrame
    pauses: DataFrame
    expired_left: int

    def report(self) -> DataFrame:
        """Return each planned batch with its start time, paused reading count and outcome."""
        pause_counts = self.pauses.groupBy("batch_no").agg(
            count("*").alias("paused_readings")
        )
        start_times = self.starts.select(
            "batch_no", col("sampled_at").alias("started_at")
        )
        timing = start_times.join(pause_counts, "batch_no", "left").fillna(
            {"paused_readings": 0}
        )
        return self.run.remaining().join(timing, "batch_no", "left")


def purge_while_healthy(
    table: StoredTable,
    time_col: str,
    cutoff: datetime,
    readings: DataFrame,
    limits: HealthLimits = DEFAULT_LIMITS,
    options: RunOptions = PURGE_OPTIONS,
) -> PacedPurge:
    """Run as many delete batches as one server's health ``readings`` allow, and save each pause.

    The readings are historical, so pauses do not block. Call again with newer readings to run
    the remaining batches.
    """
    run = Purge(table, time_col, cutoff, options)
    schedule = throttle_by_health(readings, limits).filter(
        col("batch_no") <= run.plan.count
    )
    schedule, metrics = materialize_with_metrics(
        schedule, allowed=count_if(is_healthy())
    )
    run.execute(up_to=metrics["allowed"])
    consumed_readings = schedule.filter(col("batch_no") <= run.committed + 1)
    pauses = table.workspace.save(
        unique_name("pauses"), consumed_readings.filter(~is_healthy())
    )
    expired_count = read_expired_rows(table, time_col, cutoff).count()
    logger.info(
        "%s: %d expired rows remain in %s", run.run_id, expired_count, table.name
    )
    batch_starts = schedule.filter(is_healthy() & (col("batch_no") <= run.committed))
    return PacedPurge(run, batch_starts, pauses, expired_count)
