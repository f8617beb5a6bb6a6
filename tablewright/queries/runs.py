"""Reports and models built from the batch log of past runs."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.models import cost, forecasts
from tablewright.queries.ledger import MONITORING_SCOPE
from tablewright.reports import impact, runs
from tablewright.sources.schemas import RUN_LOG, SESSION_SNAPSHOTS, TABLE_STAT_SNAPSHOTS


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the batch log to one row per run, with its target, totals and final outcome."""
    return runs.run_summary(RUN_LOG.read(spark, data_dir))


def flag_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that took over twice the rolling mean duration or had unexpected row counts."""
    return runs.flag_batches(RUN_LOG.read(spark, data_dir))


def resume_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each resumed run to its root run, with a running total of rows across attempts."""
    return runs.resume_chains(RUN_LOG.read(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of concurrent runs on the same server and table."""
    return runs.overlapping_runs(RUN_LOG.read(spark, data_dir))


def run_lock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lock waits observed on each run's server during the run."""
    run_log = RUN_LOG.read(spark, data_dir)
    sessions = SESSION_SNAPSHOTS.read(spark, data_dir)
    return impact.run_lock_impact(run_log, sessions, MONITORING_SCOPE.database)


def run_dead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live and dead row counts before and after each run, and the next vacuum time."""
    run_log = RUN_LOG.read(spark, data_dir)
    table_stats = TABLE_STAT_SNAPSHOTS.read(spark, data_dir)
    return impact.run_dead_rows(run_log, table_stats)


def execution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final report: summary, warnings, observed impact and follow-up action."""
    run_log = RUN_LOG.read(spark, data_dir)
    sessions = SESSION_SNAPSHOTS.read(spark, data_dir)
    table_stats = TABLE_STAT_SNAPSHOTS.read(spark, data_dir)
    return impact.execution_summary(
        run_log, sessions, table_stats, MONITORING_SCOPE.database
    )


def batch_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate batch duration percentiles to help choose batch sizes and timeouts."""
    return runs.batch_duration_percentiles(RUN_LOG.read(spark, data_dir))


def batch_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-batch overhead and per-row cost, and suggest a batch size that takes one second."""
    return cost.fit_batch_cost_model(RUN_LOG.read(spark, data_dir))


def batch_duration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier batches to predict the duration of later ones."""
    return forecasts.batch_duration_forecast(RUN_LOG.read(spark, data_dir))


def batch_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier batches to predict which later ones fail."""
    return forecasts.batch_failure_risk(RUN_LOG.read(spark, data_dir))
