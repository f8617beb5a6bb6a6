"""Parse the raw psql output of script and procedure runs.

The input has one row per ``log_id`` and ``line_no``. Rows are deduplicated and one trailing
carriage return is stripped. Lines are parsed into compact fields before any shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    element_at,
    explode,
    instr,
    left,
    length,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    replace,
    shiftright,
    substr,
    substring_index,
    trim,
    when,
)

from tablewright.functions.basics import any_of, sum_or_zero
from tablewright.functions.batches import DELETE, QUEUE_UPDATE, RANGE_UPDATE
from tablewright.operators.ordering import Ordering, latest, previous

LINE_KEY = ["log_id", "line_no"]

# Log line formats, each a literal prefix and a regex for the rest of the line.
_NUMBER_PATTERN = "[0-9]{1,18}"
_UPDATE_LABEL = (
    "batch ",
    rf"{_NUMBER_PATTERN}: id {_NUMBER_PATTERN}\.\.{_NUMBER_PATTERN}",
)
_DELETE_LABEL = ("delete batch ", rf"{_NUMBER_PATTERN}: limit {_NUMBER_PATTERN}")
_ROW_COUNTS = (("UPDATE ", _NUMBER_PATTERN), ("DELETE ", _NUMBER_PATTERN))
_TIMING = ("Time: ", "[0-9]{1,9}[.,][0-9]{3} ms(?: .*)?")
_UTC_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"

# These messages can start anywhere in a line.
_ERROR_PREFIX = "ERROR:  "
_NOTICE_PREFIX = "NOTICE:  Batch "
_NOTICE_PATTERNS = (
    rf"id {_NUMBER_PATTERN}\.\.{_NUMBER_PATTERN}, updated {_NUMBER_PATTERN}, total {_NUMBER_PATTERN}",
    rf"grabbed {_NUMBER_PATTERN}, updated {_NUMBER_PATTERN}, total grabbed {_NUMBER_PATTERN}, total updated {_NUMBER_PATTERN}",
    rf"deleted {_NUMBER_PATTERN}, total {_NUMBER_PATTERN}",
)


def parse_script_logs(lines: DataFrame) -> DataFrame:
    """Return one row per batch label, with its changed rows, commit status and elapsed time."""
    text, line_no = col("line"), col("line_no")
    is_update = _matches_pattern(*_UPDATE_LABEL)
    is_row_count = any_of(_matches_pattern(*line_format) for line_format in _ROW_COUNTS)
    fields = {
        "batch_no": when(
            is_update | _matches_pattern(*_DELETE_LABEL), _extract_numbers(text)[0]
        ),
        "from_id": when(is_update, _extract_numbers(text)[1]),
        "to_id": when(is_update, _extract_numbers(text)[2]),
        "rows": when(is_row_count, substring_index(text, " ", -1).cast("long")),
        "is_commit": text == "COMMIT",
        "timing_us": _timing_us(),
    }
    prefixes = [
        prefix for prefix, _ in (_UPDATE_LABEL, _DELETE_LABEL, *_ROW_COUNTS, _TIMING)
    ]
    candidates = lines.filter(
        any_of(text.startswith(prefix) for prefix in (*prefixes, "COMMIT"))
    )
    ordering = _log_line_ordering(lines)
    events = ordering.distinct(_parse_lines(candidates, fields))
    labelled = ordering.running(
        events, label=latest(when(col("batch_no").isNotNull(), line_no))
    )
    by_label = labelled.dropna(subset="label").groupBy("log_id", "label")
    batches = by_label.agg(
        when(count("from_id") > 0, "update").otherwise("delete").alias("operation"),
        *(F.max(name).alias(name) for name in ("batch_no", "from_id", "to_id")),
        _first("rows").alias("changed_rows"),
        bool_or("is_commit").alias("committed"),
        sum_or_zero("timing_us").alias("elapsed_us"),
    )
    return batches.withColumnRenamed("label", "line_no")


def script_resume_points(lines: DataFrame) -> DataFrame:
    """Return each script run's progress, which shows where to trim its script to resume.

    Log lines may be missing, so the table remains the source of truth for the remaining work.
    """
    committed = col("committed")
    line_no = col("line_no")
    by_log = parse_script_logs(lines).groupBy("log_id")
    return by_log.agg(
        max_by("batch_no", line_no).alias("last_started_batch"),
        max_by("batch_no", when(committed, line_no)).alias("last_committed_batch"),
        max_by("to_id", when(committed, line_no)).alias("last_committed_id"),
        sum_or_zero(when(committed, col("changed_rows"))).alias("committed_rows"),
        (~max_by(committed, line_no)).alias("stopped_in_batch"),
    )


def parse_procedure_notices(lines: DataFrame) -> DataFrame:
    """Return one row per batch notice; ``total_ok`` is false after a missing notice."""
    pattern = (
        rf"{_NOTICE_PREFIX}({_NUMBER_PATTERN}, (?:{'|'.join(_NOTICE_PATTERNS)}))\r?\z"
    )
    notice = col("notice")
    numbers = col("numbers")
    matched = (
        lines.filter(col("line").contains(_NOTICE_PREFIX))
        .withColumn("notice", explode(regexp_extract_all("line", lit(pattern))))
        .withColumn("numbers", _extract_numbers(notice))
    )
    is_range = notice.contains(", id ")
    is_queue = notice.contains(", grabbed ")
    operation = (
        when(is_range, RANGE_UPDATE).when(is_queue, QUEUE_UPDATE).otherwise(DELETE)
    )
    changed_rows = (
        when(is_range, numbers[3]).when(is_queue, numbers[2]).otherwise(numbers[1])
    )
    notices = matched.select(
        *LINE_KEY,
        operation.alias("operation"),
        numbers[0].alias("batch_no"),
        when(is_range, numbers[1]).alias("from_id"),
        when(is_range, numbers[2]).alias("to_id"),
        when(is_queue, numbers[1]).alias("grabbed"),
        changed_rows.alias("changed_rows"),
        element_at(numbers, -1).alias("logged_total"),
    )
    ordering = _log_line_ordering(lines)
    total = col("logged_total")
    with_previous = ordering.running(
        ordering.distinct(notices), total_before=previous(total)
    )
    total_matches = total == col("changed_rows") + coalesce("total_before", lit(0))
    return with_previous.withColumn("total_ok", total_matches).drop("total_before")


def log_outcomes(lines: DataFrame) -> DataFrame:
    """Classify each log's outcome. The first error is reported and overrides any finish time."""
    text = col("line")

    def substring_after(marker: str) -> Column:
        return substr(text, instr(text, marker) + len(marker))

    def parse_timestamp(prefix: str) -> Column:
        return when(
            _matches_pattern(prefix, _UTC_TIME),
            substring_after(prefix).try_cast("timestamp_ltz"),
        )

    fields = {
        "sql_file": when(text.startswith("sql_file="), substring_after("sql_file=")),
        "started_at": parse_timestamp("started_at="),
        "finished_at": parse_timestamp("finished_at="),
        "error_text": when(
            text.contains(_ERROR_PREFIX), substring_after(_ERROR_PREFIX)
        ),
    }
    parsed = _parse_lines(
        lines.filter(text.contains("=") | text.contains(_ERROR_PREFIX)), fields
    )
    first_values = parsed.groupBy("log_id").agg(
        *(_first(name).alias(name) for name in fields)
    )
    outcome = (
        when(col("error_text").isNotNull(), "failed")
        .when(col("finished_at").isNotNull(), "finished")
        .otherwise("interrupted")
    )
    logs = _count_missing_lines(lines).join(first_values, "log_id", "left")
    return logs.select("log_id", *fields, outcome.alias("outcome"), "lost_lines")


def statement_time_breakdown(lines: DataFrame) -> DataFrame:
    """Aggregate each log's timings by preceding statement, or ``unknown`` if that is missing."""
    text = col("line")
    tag = (
        when(text.isin("BEGIN", "SET", "COMMIT"), lower(text))
        .when(_matches_pattern("UPDATE ", "[0-9]+"), "update")
        .when(_matches_pattern("DELETE ", "[0-9]+"), "delete")
        .when(trim(text) == "pg_sleep", "pause")
    )
    prefixes = ("BEGIN", "SET", "COMMIT", "UPDATE ", "DELETE ", "Time: ")
    candidates = lines.filter(
        any_of(map(text.startswith, prefixes)) | text.contains("pg_sleep")
    )
    ordering = _log_line_ordering(lines)
    events = ordering.distinct(
        _parse_lines(candidates, {"tag": tag, "timing_us": _timing_us()})
    )
    # Reset the tag after each timing, so a second consecutive timing is attributed to "unknown".
    carried_tag = when(col("timing_us").isNotNull(), "unknown").otherwise(col("tag"))
    attributed = ordering.running(events, statement=previous(carried_tag))
    timings = attributed.dropna(subset="timing_us").fillna({"statement": "unknown"})
    return timings.groupBy("log_id", "statement").agg(
        count("*").alias("timings"),
        F.sum("timing_us").alias("total_us"),
        F.max("timing_us").alias("max_us"),
    )


def _parse_lines(lines: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Strip one trailing carriage return from each line and return its key and parsed fields."""
    text = col("line")
    trimmed = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return (
        lines.withColumn("line", trimmed).withColumns(fields).select(*LINE_KEY, *fields)
    )


def _log_line_ordering(lines: DataFrame) -> Ordering:
    return Ordering.within(lines, ["log_id"], ["line_no"])


def _matches_pattern(prefix: str, pattern: str) -> Column:
    # The prefix check skips the regex for most lines. Unlike $, \z never matches before a newline.
    text = col("line")
    return text.startswith(prefix) & text.rlike(rf"(?s)\A{prefix}{pattern}\z")


def _extract_numbers(text: Column) -> Column:
    return regexp_extract_all(text, lit(_NUMBER_PATTERN), 0).cast("array<long>")


def _timing_us() -> Column:
    # Milliseconds have three decimal places, so removing the separator yields microseconds.
    milliseconds = substring_index(substring_index("line", " ", 2), " ", -1)
    digits = replace(replace(milliseconds, lit(".")), lit(","))
    return when(_matches_pattern(*_TIMING), digits.cast("long"))


def _first(column: str) -> Column:
    """Aggregate a column to its first non-null value by line number."""
    return min_by(column, when(col(column).isNotNull(), col("line_no")))


def _count_missing_lines(lines: DataFrame) -> DataFrame:
    """Count each log's missing line numbers, shuffling one bitmap per 64 lines."""
    line_no = col("line_no")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), line_no.bitwiseAND(63).cast("int")
    )
    buckets = lines.groupBy("log_id", shiftright(line_no, 6)).agg(
        F.max(line_no).alias("highest"), bit_count(bit_or(bit)).alias("present")
    )
    missing_count = F.max("highest") - F.sum("present")
    return buckets.groupBy("log_id").agg(missing_count.alias("lost_lines"))
