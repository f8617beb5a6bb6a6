"""Predict the duration and failure risk of a run's next batch.

Both models are linear, trained with Spark ML on earlier batches and applied to later ones as plain
column expressions. To avoid leakage, features use only information available when a batch starts.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    when,
)

from tablewright.functions.basics import sum_or_zero
from tablewright.functions.batches import COMMITTED, FAILED
from tablewright.functions.instants import MICROS_PER_SECOND
from tablewright.models.history import (
    SURGE_COLUMNS,
    build_batch_features,
    split_by_time,
)
from tablewright.reports.runs import BATCH_KEY
from tablewright.storage.scratch import materialize_with_metrics

# Task completion order affects the last digits of fitted weights, so round to a stable precision.
_WEIGHT_DIGITS = 4
_MAX_LOG_DURATION = 40.0


def batch_duration_forecast(log: DataFrame) -> DataFrame:
    """Return ``actual_us`` and ``predicted_us`` for held-out batches with a known duration.

    The baseline is the batch's estimated row count times the run's recent median time per row. The
    model learns how much of a recent slowdown persists, and the time per row of runs with no history.
    """
    split = split_by_time(build_batch_features(log).dropna(subset="duration_us"))
    is_first = col("usual_pace").isNull().cast("double")
    baseline = coalesce(col("work") + col("usual_pace"), ln(lit(MICROS_PER_SECOND)))
    log_duration = baseline
    if split.training_rows:
        features = [
            is_first,
            is_first * col("work"),
            *map(col, SURGE_COLUMNS),
            F.abs(SURGE_COLUMNS[0]),
        ]
        estimator = LinearRegression(regParam=1e-3, solver="normal")
        log_duration += _fit_linear_model(
            estimator, split.training, ln("duration_us") - baseline, features
        )
    predicted = exp(greatest(least(log_duration, lit(_MAX_LOG_DURATION)), lit(0.0)))
    return split.held_out.select(
        *BATCH_KEY,
        col("duration_us").alias("actual_us"),
        predicted.alias("predicted_us")
    )


def batch_failure_risk(log: DataFrame) -> DataFrame:
    """Return ``failed`` and a ``risk`` from 0 to 1 for held-out committed or failed batches.

    The predictive signal is a slowdown across consecutive batches. Unless the training set contains
    both outcomes, every batch gets the Laplace-smoothed failure rate.
    """
    split = split_by_time(
        build_batch_features(log).filter(col("outcome").isin(COMMITTED, FAILED))
    )
    failed = col("outcome") == FAILED
    # Round features in both training and scoring so that the solver iterates over weighted groups
    # of identical rows instead of individual batches.
    rounded_features = {name: F.round(name, 1) for name in SURGE_COLUMNS}
    examples, metrics = materialize_with_metrics(
        split.training.withColumns(rounded_features)
        .groupBy("outcome", *SURGE_COLUMNS)
        .count(),
        failures=sum_or_zero(when(failed, col("count"))),
    )
    if 0 < metrics["failures"] < split.training_rows:
        min_increase = least(
            *(col(new) - col(old) for new, old in pairwise(SURGE_COLUMNS))
        )
        features = [*map(col, SURGE_COLUMNS), greatest(min_increase, lit(0.0))]
        estimator = LogisticRegression(
            regParam=1e-3, maxIter=20, tol=1e-4, weightCol="count"
        )
        risk = 1 / (
            1
            + exp(
                -_fit_linear_model(estimator, examples, failed.cast("double"), features)
            )
        )
    else:
        risk = lit((metrics["failures"] + 1) / (split.training_rows + 2))
    test_df = split.held_out.withColumns(rounded_features)
    return test_df.select(*BATCH_KEY, failed.alias("failed"), risk.alias("risk"))


def _fit_linear_model(
    estimator: Predictor, train_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression."""
    vector = array_to_vector(array(*features))
    model = estimator.fit(train_df.withColumns({"label": label, "features": vector}))
    intercept, *weights = (
        round(float(weight), _WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    )
    terms = (
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(intercept))
