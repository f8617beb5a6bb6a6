"""Tests for the ML models: held-out accuracy, reproducibility and absence of data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tablewright.models.cost import fit_batch_cost_model
from tablewright.models.forecasts import batch_duration_forecast, batch_failure_risk
from tablewright.queries import runs
from tablewright.queries.runs_sql import BATCHES
from tablewright.sources.schemas import RUN_LOG
from tests.support.expected import assert_same_rows, run_sql
from tests.support.tables import make_df, collect_rows

HAS_DURATION = "duration_us IS NOT NULL"
IS_COMMITTED_OR_FAILED = "outcome IN ('committed', 'failed')"


def split_sql(columns: str, condition: str, held_out: bool = True) -> str:
    return f"""
        WITH {BATCHES} SELECT {columns} FROM batches WHERE {condition}
        QUALIFY (row_number() OVER (ORDER BY started_at, run_id, batch_no)
                 > count(*) OVER () * 7 // 10) = {held_out}"""


def make_batch_log(spark, batches: list[tuple[int, int]]):
    """Build a single-run log from (changed rows, duration in microseconds) pairs."""
    rows = [
        (
            "r",
            batch_no,
            1,
            "t",
            "delete",
            None,
            5,
            None,
            None,
            None,
            changed_rows,
            "committed",
            0,
            duration_us,
        )
        for batch_no, (changed_rows, duration_us) in enumerate(batches, start=1)
    ]
    return make_df(spark, RUN_LOG.schema, rows)


def test_forecast_beats_median_baseline_on_held_out_batches(spark, data_root):
    folder = f"{data_root}/sf0.1"
    forecast = runs.batch_duration_forecast(spark, folder).toArrow()
    actual = np.log(forecast["actual_us"])
    predicted = np.log(forecast["predicted_us"])
    median = np.median(
        run_sql(folder, split_sql("duration_us", HAS_DURATION, held_out=False))[0]
    )
    assert (
        np.abs(predicted - actual).mean()
        <= 0.3 * np.abs(np.log(median) - actual).mean()
    )


def test_failure_risk_meets_auc_threshold_on_held_out_batches(spark, data_root):
    scored = runs.batch_failure_risk(spark, f"{data_root}/sf0.1").toArrow()
    risk = scored["risk"].to_numpy()
    failed = scored["failed"].to_numpy()
    concordance = np.sign(risk[failed, np.newaxis] - risk[~failed])
    assert failed.sum() >= 30
    assert (concordance.mean() + 1) / 2 >= 0.8


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_every_held_out_batch_gets_valid_prediction(spark, folders, tables):
    folder = folders[tables]
    forecast_df = runs.batch_duration_forecast(spark, folder)
    forecast_check_df = forecast_df.withColumn(
        "predicted_us", col("predicted_us").between(1e-9, 1e30)
    )
    columns = "run_id, batch_no, duration_us AS actual_us, true AS predicted_us"
    assert_same_rows(
        forecast_check_df.toArrow(), run_sql(folder, split_sql(columns, HAS_DURATION))
    )

    risk_check_df = runs.batch_failure_risk(spark, folder).withColumn(
        "risk", col("risk").between(0, 1)
    )
    columns = "run_id, batch_no, outcome = 'failed' AS failed, true AS risk"
    assert_same_rows(
        risk_check_df.toArrow(),
        run_sql(folder, split_sql(columns, IS_COMMITTED_OR_FAILED)),
    )


@pytest.mark.parametrize("model", [batch_duration_forecast, batch_failure_risk])
def test_predictions_ignore_row_order_and_do_not_leak_batch_results(
    spark, folders, model
):
    log_df = RUN_LOG.read(spark, folders["realistic"])
    baseline_df = model(log_df)
    columns = ["run_id", "batch_no", baseline_df.columns[-1]]
    run_id, batch_no, _ = collect_rows(baseline_df, *columns)[-1]
    is_last_batch = (col("run_id") == run_id) & (col("batch_no") == batch_no)
    delayed_finish = col("finished_at") + expr("INTERVAL 1 HOUR")
    perturbed_df = log_df.repartition(5).withColumns(
        {
            "finished_at": when(is_last_batch, delayed_finish).otherwise(
                col("finished_at")
            ),
            "changed_rows": when(is_last_batch, 1).otherwise(col("changed_rows")),
        }
    )
    assert collect_rows(model(perturbed_df), *columns) == collect_rows(
        baseline_df, *columns
    )


@pytest.mark.parametrize("batches", [1, 2, 6])
def test_forecast_handles_minimal_training_data(spark, batches):
    forecast = batch_duration_forecast(
        make_batch_log(spark, [(5, 1000)] * batches)
    ).collect()
    assert len(forecast) == batches - batches * 7 // 10
    assert all(0 < row.predicted_us < float("inf") for row in forecast)


@pytest.mark.parametrize(
    ("batches", "expected"),
    [
        ([(100, 210_000), (300, 610_000)], (10, 2, 495)),
        ([(7, 1000), (7, 3000)], (None, None, None)),
        ([(1, 100), (2, 700), (3, 100)], (0.3, 0, None)),
        ([(0, 1000), (9 * 10**18, 10_000)], (1, 1e-18, 999e18)),
    ],
    ids=["rising", "one size", "flat", "beyond exact sums"],
)
def test_linear_cost_model_fit(spark, batches, expected):
    [fit] = fit_batch_cost_model(make_batch_log(spark, batches)).collect()
    assert fit[-3:] == tuple(
        value and pytest.approx(value, rel=1e-9, abs=0) for value in expected
    )
