"""Render manifests as psql scripts, for review before a run or execution on the source database.

Each batch is a separate transaction with its own timeouts, so any block is safe to run alone. The
pause follows the commit, so no lock is held while the script sleeps. Blank lines separate the
blocks. ``reports.client_logs`` parses the batch labels from the script output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    regexp_count,
    regexp_extract,
    when,
)

from tablewright.errors import PlanError
from tablewright.functions.epochs import Pair
from tablewright.functions.instants import to_local_timestamp
from tablewright.plans.coverage import validate_manifest
from tablewright.storage.folders import (
    Folder,
    concatenate,
    find_paths,
    is_empty_or_starts_with,
)
from tablewright.storage.scratch import materialize
from tablewright.storage.workspace import validate_identifier

# Batch labels, as they appear in scripts and logs.
UPDATE_LABEL = "batch %s: id %s..%s"
DELETE_LABEL = "delete batch %s: limit %s"

# Script templates. %1$s is the batch label; %2$s and %3$s are its bounds, or its size and cutoff.
_SCRIPT_MARKER = "-- Batch script written by tablewright."

_HEADER_TEMPLATE = f"""\
{_SCRIPT_MARKER}
-- {{title}}
-- Stops at the first error. Batches that committed before it stay committed.
\\set ON_ERROR_STOP on
\\timing on
"""

_BLOCK_TEMPLATE = """\
\\echo '%1$s'
BEGIN;
SET LOCAL lock_timeout = '1s';
SET LOCAL statement_timeout = '10min';
SET LOCAL TIME ZONE 'UTC';
{statement};
COMMIT;
SELECT pg_sleep({pause_seconds});
"""

_UPDATE_TEMPLATE = """\
UPDATE {table}
   SET {assignments}
 WHERE {key} BETWEEN %2$s AND %3$s
   AND ({pending})"""

_ASSIGNMENT_TEMPLATE = """\
{target} = coalesce({target}, timestamptz 'epoch' + ({source} || ' microseconds')::interval)"""

_DELETE_TEMPLATE = """\
DELETE FROM {table}
 WHERE {key} = ANY (ARRAY(
       SELECT {key} FROM {table}
        WHERE {time} < timestamptz '%3$s+00'
        ORDER BY {time}, {key}
        LIMIT %2$s FOR UPDATE SKIP LOCKED))"""

# Matches the statements that an update block must contain, in the required order.
_SAFE_UPDATE_BLOCK_PATTERN = (
    r"(?s)\A\\echo 'batch (-?\d+): id (-?\d+)\.\.(-?\d+)'\nBEGIN;\nSET LOCAL lock_timeout = [^\n]+"
    r"\nSET LOCAL statement_timeout = [^\n]+\nSET LOCAL TIME ZONE [^\n]+\nUPDATE .+;\nCOMMIT;\n"
)


def render_updates(
    manifest_df: DataFrame,
    table: str,
    key: str,
    pairs: Sequence[Pair],
    pause_seconds: float = 0.05,
) -> DataFrame:
    """Render a backfill script: a header (``ord`` 0) and a ``label`` and ``statement`` per range."""
    column_pairs = [
        (validate_identifier(pair.source), validate_identifier(pair.target))
        for pair in pairs
    ]
    statement = _UPDATE_TEMPLATE.format(
        table=_validate_table_name(table),
        key=validate_identifier(key),
        assignments=",\n       ".join(
            _ASSIGNMENT_TEMPLATE.format(source=s, target=t) for s, t in column_pairs
        ),
        pending="\n     OR ".join(
            f"{t} IS NULL AND {s} IS NOT NULL" for s, t in column_pairs
        ),
    )
    batches_df = manifest_df.select(
        col("batch_no").alias("ord"),
        "from_id",
        "to_id",
        format_string(UPDATE_LABEL, "batch_no", "from_id", "to_id").alias("label"),
    )
    title = f"Fills the missing timestamps of {table}, one key range at a time."
    return _render_script(
        batches_df, title, statement, pause_seconds, col("from_id"), col("to_id")
    )


def render_deletes(
    manifest_df: DataFrame,
    table: str,
    time_col: str,
    key: str,
    pause_seconds: float = 0.05,
) -> DataFrame:
    """Render a purge script: a header (``ord`` 0) and a ``label`` and ``statement`` per batch."""
    statement = _DELETE_TEMPLATE.format(
        table=_validate_table_name(table),
        key=validate_identifier(key),
        time=validate_identifier(time_col),
    )
    batches_df = manifest_df.select(
        col("batch_no").alias("ord"),
        "offset_no",
        "batch_size",
        "cutoff",
        format_string(DELETE_LABEL, "batch_no", "batch_size").alias("label"),
    )
    cutoff_utc = to_local_timestamp("cutoff", "UTC").cast("string")
    title = f"Removes the expired rows of {table}, oldest first."
    return _render_script(
        batches_df, title, statement, pause_seconds, col("batch_size"), cutoff_utc
    )


def export_statements(script_df: DataFrame, path: str) -> str:
    """Write a script to ``path``, overwriting any previous script, and return the path.

    Raises ``PlanError`` if the path contains anything else. Spark renders and sorts the blocks,
    then the part files are concatenated into the single file that psql needs.
    """
    spark = script_df.sparkSession
    if not is_empty_or_starts_with(spark, path, _SCRIPT_MARKER):
        raise PlanError(f"{path} holds something other than a batch script")
    staging_dir = Folder.fresh(spark, "script")
    try:
        script_df.orderBy("ord").select("statement").write.text(
            staging_dir.path, compression="none"
        )
        concatenate(spark, find_paths(spark, staging_dir.path, "part-*"), path)
    finally:
        staging_dir.remove()
    return path


def read_update_script(spark: SparkSession, path: str) -> DataFrame:
    """Parse a saved backfill script into ``ord``, ``from_id``, ``to_id`` and ``statement``.

    Raises ``PlanError`` unless there is exactly one header and every block has a unique batch
    number, ``BEGIN``, timeouts and ``COMMIT``.
    """
    text = btrim("value", lit("\n"))
    blocks_df = spark.read.text(path, lineSep="\n\n").filter(text != "")
    statement = concat(text, lit("\n"))
    batch_no, from_id, to_id = (
        regexp_extract(statement, _SAFE_UPDATE_BLOCK_PATTERN, group).try_cast("long")
        for group in (1, 2, 3)
    )
    command_count = regexp_count(statement, lit(r"(?m)^(BEGIN;|\\echo |UPDATE )"))
    is_header = statement.startswith(_SCRIPT_MARKER) & (command_count == 0)
    ordinal = when(is_header, 0).when(command_count == 3, batch_no).cast("long")
    columns = {
        "ord": ordinal,
        "from_id": from_id,
        "to_id": to_id,
        "statement": statement,
    }
    script_df = materialize(blocks_df.withColumns(columns).drop("value"))
    count_exprs = count("*"), count_distinct("ord"), count_if(col("from_id").isNull())
    block_count, distinct_ord_count, header_count = script_df.agg(*count_exprs).first()
    if distinct_ord_count != block_count or header_count != 1:
        raise PlanError(
            f"{path} needs one header, and a label, begin, limits and commit per block"
        )
    return script_df


def trim_update_script(
    path: str, df: DataFrame, key: str, predicate: Column
) -> DataFrame:
    """Rewrite a saved script, keeping only the header and the blocks that still have matching rows.

    Returns ``ord`` and ``pending_rows`` for those blocks. An invalid script is left unchanged.
    """
    script_df = read_update_script(df.sparkSession, path)
    ranges_df = (
        script_df.dropna(subset="from_id")
        .withColumnRenamed("ord", "batch_no")
        .drop("statement")
    )
    pending_ranges_df = validate_manifest(ranges_df, df, key, predicate).filter(
        "pending_rows > 0"
    )
    pending_blocks_df = materialize(
        pending_ranges_df.select(col("batch_no").alias("ord"), "pending_rows")
    )
    header_df = script_df.filter(col("from_id").isNull())
    export_statements(
        header_df.union(script_df.join(pending_blocks_df, "ord", "left_semi")), path
    )
    return pending_blocks_df


def _render_script(
    batches_df: DataFrame,
    title: str,
    statement: str,
    pause_seconds: float,
    *format_args: Column,
) -> DataFrame:
    if pause_seconds < 0:
        raise ValueError(f"pause_seconds must not be negative, got {pause_seconds}")
    header_df = batches_df.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("ord"),
        lit(_HEADER_TEMPLATE.format(title=title)).alias("statement"),
    )
    block_template = _BLOCK_TEMPLATE.format(
        statement=statement, pause_seconds=pause_seconds
    )
    blocks_df = batches_df.withColumn(
        "statement", format_string(block_template, "label", *format_args)
    )
    return blocks_df.unionByName(header_df, allowMissingColumns=True)


def _validate_table_name(table: str) -> str:
    return ".".join(validate_identifier(part) for part in table.split("."))
