"""Next-period predictions based on an entity's history.

To avoid data leakage, features use only the entity's current and earlier facts, and training
stops at a cutoff period. Every prediction is therefore point-in-time correct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.measures import finite_or_null
from annals.sources.scratch import materialize
from annals.specs import CumulativeSpec

# Just enough to keep the fit stable when features are constant or collinear.
REGULARIZATION = 1e-3
# Each iteration scans the training data; three or four are enough to converge to this tolerance.
TOLERANCE = 1e-3


def predict_next_value(
    facts: DataFrame, spec: CumulativeSpec, measure: str, train_cutoff: int
) -> DataFrame:
    """Predict a non-negative measure for the periods after ``train_cutoff``.

    Each example is a pair of facts from consecutive periods, both with a value for the measure.
    The result contains the later period and its ``previous``, ``actual`` and ``predicted`` values.
    With no training data, the prediction falls back to the previous value.
    """
    examples = materialize(
        _with_features(facts, spec, measure)
        .dropna(subset=[measure, "_next_value"])
        .select(
            *spec.keys,
            (F.col(spec.period) + 1).alias(spec.period),
            F.col(measure).alias("previous"),
            F.col("_next_value").alias("actual"),
            "_features",
        )
    )
    is_train = F.col(spec.period) <= train_cutoff
    score = _fit(
        "gaussian",
        examples.filter(is_train),
        finite_or_null(F.col("actual")),
        F.col("previous"),
    )
    predicted = F.greatest(finite_or_null(score), F.lit(0.0))
    return (
        examples.filter(~is_train).withColumn("predicted", predicted).drop("_features")
    )


def predict_inactivity(
    facts: DataFrame,
    spec: CumulativeSpec,
    train_cutoff: int,
    last_period: int,
    extra_features: Sequence[Column] = (),
) -> DataFrame:
    """Return the predicted ``risk`` of inactivity in the next period, with the actual outcome.

    Covers the periods after ``train_cutoff`` and before ``last_period``, the last one with facts.
    ``extra_features`` must not leak future data. With no training data, the risk defaults
    to 0.5.
    """
    examples = materialize(
        _with_features(facts, spec, spec.period, extra_features)
        .filter(F.col(spec.period) < last_period)
        .select(
            *spec.fact_key,
            F.col("_next_value").isNull().alias("inactive_next"),
            "_features",
        )
    )
    is_train = F.col(spec.period) <= train_cutoff
    log_odds = _fit(
        "binomial", examples.filter(is_train), F.col("inactive_next"), F.lit(0.0)
    )
    return (
        examples.filter(~is_train)
        .withColumn("risk", 1 / (1 + F.exp(-log_odds)))
        .drop("_features")
    )


def _with_features(
    facts: DataFrame,
    spec: CumulativeSpec,
    target: str,
    extra_features: Sequence[Column] = (),
) -> DataFrame:
    """Add ``_features`` and ``_next_value``, the value of ``target`` in the next consecutive period."""
    window = Window.partitionBy(*spec.keys).orderBy(spec.period)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    period = F.col(spec.period)
    tenure = period - F.min(period).over(cumulative_window)
    is_reactivated = period - F.lag(period).over(window) > 1
    features = [
        tenure,
        tenure * tenure,
        1 / F.row_number().over(window),
        is_reactivated,
        *extra_features,
    ]
    for measure in spec.measures:
        value = finite_or_null(F.col(measure))
        mean = F.avg(value).over(cumulative_window)
        features += [
            F.coalesce(value, mean),
            F.coalesce(F.lag(value).over(window), mean),
            mean,
        ]
    numeric_features = (
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    )
    has_next_period = F.lead(period).over(window) == period + 1
    return facts.withColumns(
        {
            "_features": F.struct(*numeric_features),
            "_next_value": F.when(has_next_period, F.lead(target).over(window)),
        }
    )


def _fit(family: str, examples: DataFrame, label: Column, fallback: Column) -> Column:
    """Fit a GLM and return its linear predictor as an expression over ``_features``."""
    features = [
        F.col("_features")[name] for name in examples.schema["_features"].dataType.names
    ]
    train_df = examples.filter(label.isNotNull()).select(
        label.cast("double").alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    if train_df.isEmpty():
        return fallback
    estimator = GeneralizedLinearRegression(
        family=family, regParam=REGULARIZATION, tol=TOLERANCE
    )
    # Each iteration rereads the materialized examples. Cached vectors would be many times larger.
    model = estimator.fit(train_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
