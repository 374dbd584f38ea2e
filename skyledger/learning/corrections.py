"""Linear models that fit the residuals of a simple baseline and are evaluated against it."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from skyledger.learning.parameters import Parameters
from skyledger.sources.folders import Folder
from skyledger.sources.formats import read_parquet, write_observing

log = logging.getLogger(__name__)

# Minimal regularization to keep the normal equations solvable when features are collinear.
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class Accuracy(Parameters):
    """Mean absolute errors on the test set; ``None`` if it is empty."""

    test_rows: int
    model_error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class Estimates:
    """A model's saved predictions and their error metrics on labelled rows."""

    rows: DataFrame
    accuracy: Accuracy


def train(
    training_rows: DataFrame, features: Sequence[str], label_sql: str, folder: Folder
) -> None:
    """Fit a model to ``label_sql`` in one pass and save it; skip if there are no training rows."""
    if training_rows.isEmpty():
        log.warning("no training rows; estimates will be the baseline's")
        return
    labelled = _assemble_features(training_rows, features).withColumn(
        "label", expr(label_sql)
    )
    # Same fit as LinearRegression, but avoids its extra pass to compute the training summary.
    GeneralizedLinearRegression(regParam=_L2_PENALTY).fit(labelled).save(
        (folder / "model").uri
    )


def with_correction(
    rows: DataFrame, features: Sequence[str], folder: Folder
) -> DataFrame:
    """Add ``correction``: the prediction of the model in ``folder``, or zero if none exists."""
    if not (folder / "model").exists():
        return rows.withColumn("correction", lit(0.0))
    model = GeneralizedLinearRegressionModel.load((folder / "model").uri)
    corrected = model.setPredictionCol("correction").transform(
        _assemble_features(rows, features)
    )
    return corrected.drop("features")


def write_estimates(
    predictions: DataFrame,
    actual_col: str,
    predicted_col: str,
    baseline_col: str,
    folder: Folder,
) -> Estimates:
    """Write predictions to the model folder, with error metrics for rows with an actual value."""
    target = folder / "estimates"
    metrics = write_observing(
        predictions,
        target,
        test_rows=f"count({actual_col})",
        model_error=f"avg(abs({predicted_col} - {actual_col}))",
        baseline_error=f"avg(abs({baseline_col} - {actual_col}))",
    )
    accuracy = Accuracy(**metrics)
    accuracy.save(folder)
    log.info("%s: %s", predicted_col, accuracy)
    return Estimates(read_parquet(target, predictions.schema), accuracy)


def _assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )
