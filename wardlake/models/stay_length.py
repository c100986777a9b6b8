"""Predict length of stay in days at admission.

Lengths are skewed and include placeholders such as 999, so the target is log-transformed. The
prediction therefore approximates the median length, which minimizes absolute error.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.models import linear
from wardlake.schemas import STAY_KEY

_LOS_COLUMN = "length_of_stay_days"


def train(stays_df: DataFrame) -> PipelineModel:
    """Train on the stays with a non-null, non-negative length."""
    training_df = _with_features(_filter_valid_lengths(stays_df)).withColumn(
        "label", F.log1p(_LOS_COLUMN)
    )
    return linear.fit_linear_regression(training_df, prior_label=1.0)


def predict(model: PipelineModel, stays_df: DataFrame) -> DataFrame:
    """Return each stay's `predicted_days` and, where known, its `actual_days`."""
    scored_df = model.transform(_with_features(stays_df))
    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_days")
    return scored_df.select(
        *STAY_KEY, F.col(_LOS_COLUMN).alias("actual_days"), predicted
    )


def evaluate(
    predictions_df: DataFrame, training_df: DataFrame
) -> dict[str, float | None]:
    """Return the mean absolute error in days for the model and for a training-median baseline."""
    (median,) = (
        _filter_valid_lengths(training_df)
        .agg(F.percentile_approx(_LOS_COLUMN, 0.5))
        .first()
    )
    actual = F.col("actual_days")
    errors_df = predictions_df.where(actual >= 0).agg(
        F.avg(F.abs(actual - F.col("predicted_days"))).alias("error"),
        F.avg(F.abs(actual - F.lit(median))).alias("baseline_error"),
    )
    return errors_df.first().asDict()


def _with_features(stays_df: DataFrame) -> DataFrame:
    return stays_df.withColumn(
        "traits", linear.encode_features(linear.admission_inputs())
    )


def _filter_valid_lengths(stays_df: DataFrame) -> DataFrame:
    return stays_df.where(F.col(_LOS_COLUMN) >= 0)
