"""Batch logs for a workspace's runs, with one row per batch and one directory per run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablewright.sources.schemas import RUN_LOG
from tablewright.storage.scratch import parquet_writer
from tablewright.storage.workspace import Workspace

LOG_FOLDER = "batch_log"
LOG_SCHEMA = f"""{RUN_LOG.schema}, wave_no bigint, pause_seconds double, error string,
    found_rows bigint, plan_path string"""


class BatchLog:
    """Append-only log of one run. Its schema extends ``run_log``, so run reports can read it."""

    def __init__(self, workspace: Workspace, run_id: str):
        self._spark = workspace.spark
        self._run_id = run_id
        self._schema = StructType.fromDDL(LOG_SCHEMA)
        self._path = (workspace.folder / LOG_FOLDER / run_id).create().path

    def append(self, batches: DataFrame) -> None:
        """Append batches to the log, filling missing log columns with null."""
        log_entries = batches.withColumn("run_id", lit(self._run_id))
        parquet_writer(log_entries.to(self._schema)).mode("append").save(self._path)

    def read(self) -> DataFrame:
        """Read the batches logged so far."""
        return self._spark.read.schema(self._schema).parquet(self._path)


def read_logs(workspace: Workspace) -> DataFrame:
    """Read the logs of all runs in the workspace's namespace, including previous runs."""
    (workspace.folder / LOG_FOLDER).create()
    reader = workspace.spark.read.schema(LOG_SCHEMA).option(
        "recursiveFileLookup", "true"
    )
    return reader.parquet(*workspace.of_all_runs(LOG_FOLDER))
