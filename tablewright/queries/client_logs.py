"""Reports built from the raw client logs of runs."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.reports import client_logs
from tablewright.sources.schemas import RUN_LOG_LINES


def parse_script_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse batches from captured script output, for runs that have no batch log.

    Returns each label's range, ``changed_rows``, ``committed`` flag and ``elapsed_us``.
    """
    return client_logs.parse_script_logs(RUN_LOG_LINES.read(spark, data_dir))


def script_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each script run's last started and last committed batch, to show where to resume."""
    return client_logs.script_resume_points(RUN_LOG_LINES.read(spark, data_dir))


def parse_procedure_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse batches from the notices emitted by stored procedure runs.

    ``total_ok`` is false where the running total jumps, which indicates missing output.
    """
    return client_logs.parse_procedure_notices(RUN_LOG_LINES.read(spark, data_dir))


def log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each log as ``finished``, ``failed`` or ``interrupted``, to show what to rerun.

    Returns each log's script, times, first error and number of ``lost_lines``.
    """
    return client_logs.log_outcomes(RUN_LOG_LINES.read(spark, data_dir))


def statement_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each log's timings by statement type, to distinguish slow queries from long pauses."""
    return client_logs.statement_time_breakdown(RUN_LOG_LINES.read(spark, data_dir))
