"""Test reading log files from disk as numbered lines."""

import pytest

from tablewright.reports.client_logs import log_outcomes, script_resume_points
from tablewright.settings import MAX_GROUP_ROWS
from tablewright.sources.text_logs import read_text_logs
from tests.support.tables import collect_rows, new_session

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.mark.parametrize("max_group_rows", ["0", "1000"])
def test_line_order_is_preserved_across_input_splits(spark, tmp_path, max_group_rows):
    (tmp_path / "long.log").write_text("".join(f"line {n}\n" for n in range(1, 301)))
    (tmp_path / "short.log").write_text("line 1\nline 2")
    session = new_session(
        spark, SMALL_SPLIT_SETTINGS | {MAX_GROUP_ROWS.name: max_group_rows}
    )
    lines = collect_rows(read_text_logs(session, str(tmp_path)), "line_no", "line")
    assert lines == [(n, f"line {n}") for n in sorted([1, 2, *range(1, 301)])]


def test_parses_error_and_resume_point_from_failed_run_log(spark, tmp_path):
    # Synthetic log output, not captured from a real run.
    log_lines = [
        "batch 1: id 1..9",
        "UPDATE 4",
        "COMMIT",
        "",
        "batch 2: id 10..18",
        "ERROR:  locked",
    ]
    (tmp_path / "run.log").write_bytes("\r\n".join(log_lines).encode())
    lines_df = read_text_logs(spark, str(tmp_path))
    assert collect_rows(log_outcomes(lines_df), "error_text", "lost_lines") == [
        ("locked", 0)
    ]
    assert collect_rows(script_resume_points(lines_df).drop("log_id")) == [
        (2, 1, 9, 4, True)
    ]
