"""Reader for client output captured in plain text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from tablewright.operators.ordering import Ordering, running_sum


def read_text_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read log files as numbered lines for ``reports.client_logs``.

    Each file is one log, with its path in ``log_file`` and a hash of the path in ``log_id``.
    Large files are read and numbered in parallel across tasks.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("log_file"),
        col("_metadata.file_block_start").alias("piece"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line"),
    )
    ordering = Ordering.within(lines_df, ["log_file"], ["piece", "read_order"])
    numbered_df = ordering.running(lines_df, line_no=running_sum(lit(1)))
    return numbered_df.select(
        xxhash64("log_file").alias("log_id"), "line_no", "line", "log_file"
    )
