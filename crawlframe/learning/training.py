"""Reproducible training of MLlib models."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, lit

from crawlframe.scaling.scratch import materialize_with_metrics

ROWS_PER_PARTITION = 100_000

# Scores are rounded because partial sums are merged in task completion order, which can change a model's last digits.
SCORE_DECIMALS = 6

_IS_TRAINING = "split = 'train'"


def feature_vector(*features: Column | str) -> Column:
    """Assemble columns or SQL expressions into a dense vector."""
    columns = [
        expr(feature) if isinstance(feature, str) else feature for feature in features
    ]
    return array_to_vector(array(*[column.cast("double") for column in columns]))


def repartition_deterministically(
    rows: DataFrame, key: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition and sort ``num_rows`` rows by their unique ``key``, so file layout and cluster size cannot affect a fit."""
    return rows.repartition(
        max(2, math.ceil(num_rows / ROWS_PER_PARTITION)), *key
    ).sortWithinPartitions(*key)


def fit(estimator: Estimator, training_data: DataFrame) -> Model:
    """Fit a model and drop its training summary.

    The summary references the SparkSession, which Spark 4.1 cannot serialize for tasks once it has observed metrics.
    """
    model = estimator.fit(training_data)
    model._java_obj.setSummary(training_data.sparkSession._jvm.scala.Option.empty())
    return model


def with_probability(
    rows: DataFrame,
    key: Sequence[str],
    label: str,
    score: str,
    penalty: float,
    iterations: int = 25,
) -> DataFrame:
    """Add ``score``: the probability that the SQL condition ``label`` holds, by logistic regression on ``features``.

    The model is trained only on rows whose ``split`` is ``train``. If they do not contain both classes,
    every row gets the Laplace-smoothed positive rate. ``iterations`` caps the number of optimizer steps.
    """
    rows, training_data, metrics = _prepare_training_data(rows, key, label)
    if metrics["total"] in (0, metrics["rows"]):
        return rows.withColumn(
            score, lit((metrics["total"] + 1) / (metrics["rows"] + 2))
        )
    estimator = LogisticRegression(
        labelCol="_target", regParam=penalty, standardization=False, tol=1e-4
    )
    scored = fit(estimator.setMaxIter(iterations), training_data).transform(rows)
    return scored.withColumn(
        score, F.round(get(vector_to_array(col("probability")), 1), SCORE_DECIMALS)
    )


def with_estimate(
    rows: DataFrame, key: Sequence[str], label: str, estimate: str, penalty: float
) -> DataFrame:
    """Add ``estimate``: a prediction of ``label`` by ridge regression on ``features``, fitted on the train split."""
    rows, training_data, metrics = _prepare_training_data(rows, key, label)
    if not metrics["varies"]:
        return rows.withColumn(
            estimate, lit(metrics["total"] / max(metrics["rows"], 1))
        )
    estimator = LinearRegression(labelCol="_target", regParam=penalty, solver="normal")
    return (
        fit(estimator, training_data)
        .transform(rows)
        .withColumn(estimate, F.round("prediction", SCORE_DECIMALS))
    )


def _prepare_training_data(
    rows: DataFrame, key: Sequence[str], label: str
) -> tuple[DataFrame, DataFrame, dict]:
    """Return the materialized input, the deterministically partitioned train split, and its label statistics."""
    labelled = rows.withColumn(
        "_target", expr(f"if({_IS_TRAINING}, CAST({label} AS double), NULL)")
    )
    materialized, metrics = materialize_with_metrics(
        labelled,
        rows=count("_target"),
        total=expr("nvl(sum(_target), 0)"),
        varies=expr("min(_target) < max(_target)"),
    )
    training_data = materialized.filter(_IS_TRAINING).select(
        *key, "features", "_target"
    )
    return (
        materialized.drop("_target"),
        repartition_deterministically(training_data, key, metrics["rows"]),
        metrics,
    )
