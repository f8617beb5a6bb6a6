"""Test that validation checks detect incorrect changes rather than only passing correct ones."""

import pytest
from pyspark.sql.functions import col

from tablewright import Change
from tablewright.errors import ValidationFailed
from tablewright.jobs.cycle import run_maintenance_cycle
from tablewright.queries.ledger import AUDIT_TIME, CUTOFF, PAIRS
from tablewright.reports.validation import audit_delete, check_change
from tests.support.tables import (
    create_daily_audit_table,
    make_df,
    collect_rows,
    create_small_transactions_table,
    no_pause_options,
)

SCHEMA = "id bigint, n bigint"


def test_check_change_detects_unsafe_update(spark):
    df = make_df(spark, SCHEMA, [(1, 0), (2, 3), (3, 7), (4, 10), (5, None)])
    [counts] = check_change(df, Change(col("n") < 10, {"n": col("n") * 2})).collect()
    assert counts.asDict() == {
        "matched": 3,
        "still_matching": 2,
        "unaltered": 1,
        "overwritten": 2,
    }


def test_audit_delete_detects_incorrect_delete(spark):
    before_df = make_df(spark, SCHEMA, [(1, -1), (2, -1), (3, None), (4, None), (5, 5)])
    after_df = make_df(spark, SCHEMA, [(2, -1), (4, None), (5, None), (6, 6)])
    assert collect_rows(audit_delete(before_df, after_df, "id", col("n") < 0)) == [
        (1, "deleted"),
        (2, "left_behind"),
        (3, "wrongly_deleted"),
        (4, "unchanged"),
        (5, "wrongly_touched"),
        (6, "inserted"),
    ]


def test_incomplete_maintenance_cycle_fails_validation(workspace):
    transactions_table = create_small_transactions_table(workspace)
    audit_table = create_daily_audit_table(workspace)
    zero_batch_options = no_pause_options(50, max_batches=0)
    with pytest.raises(ValidationFailed, match="after maintenance"):
        run_maintenance_cycle(
            transactions_table,
            PAIRS,
            audit_table,
            AUDIT_TIME,
            CUTOFF,
            zero_batch_options,
        )
