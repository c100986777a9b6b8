"""Shared feature encoding and training for the linear models of stays.

The `traits` column holds a stay's categorical features, such as `department=oncology`. Stays with
identical features are aggregated into one weighted example, so training scans the stays only once.
Feature hashing supports any cardinality, and a ridge penalty shrinks rare features' coefficients.
"""

import math
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import diagnosis_category, strip_note
from wardlake.functions.times import age_in_years
from wardlake.sources import scratch
from wardlake.sources.frames import create_local_dataframe

# Hash buckets per distinct feature, enough to keep collisions rare.
_COEFFICIENTS_PER_FEATURE = 64

# A feature must occur in about this many stays to outweigh the ridge penalty.
_RIDGE_PENALTY_STAYS = 10.0


def admission_inputs() -> dict[str, Column]:
    """Return the model inputs that are available at admission time."""
    return {
        "tenant": F.col("tenant_id"),
        "admit_type": F.lower(strip_note("admit_type")),
        "department": F.lower(strip_note("department")),
        "admit_category": diagnosis_category("admit_diagnosis_code"),
        "age_decade": F.floor(
            age_in_years("date_of_birth", F.to_date("admit_datetime")) / 10
        ),
    }


def encode_features(inputs: Mapping[str, Column]) -> Column:
    """Encode the inputs as an array of `name=value` strings. A null input yields just the name."""
    return F.array(
        *[
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in inputs.items()
        ]
    )


def fit_linear_regression(stays_df: DataFrame, prior_label: float) -> PipelineModel:
    """Fit a ridge regression on `traits` that outputs the expected `label` as `prediction`.

    `prior_label` is added as a pseudo-observation, so a model can be fitted even on empty input.
    """
    aggregated_df = stays_df.groupBy("traits").agg(
        F.avg("label").alias("label"), F.count("*").alias("stays")
    )
    return _fit_pipeline(
        LinearRegression(solver="l-bfgs"), aggregated_df, [prior_label]
    )


def fit_logistic_regression(stays_df: DataFrame) -> PipelineModel:
    """Fit a ridge logistic regression that outputs the `probability` of each 0/1 `label`."""
    aggregated_df = stays_df.groupBy("traits", "label").agg(F.count("*").alias("stays"))
    model = _fit_pipeline(LogisticRegression(), aggregated_df, [0.0, 1.0])

    # Save and reload to drop the training summary, which would otherwise be serialized into every
    # task along with its SparkSession.
    path = f"{scratch.create_scratch_folder(stays_df.sparkSession, 'model')}/fitted"
    model.save(path)
    return PipelineModel.load(path)


@scratch.scope()
def _fit_pipeline(
    regression: LinearRegression | LogisticRegression,
    folded: DataFrame,
    priors: list[float],
) -> PipelineModel:
    prior_rows = [(["prior"], label, 1) for label in priors]
    training_df = folded.union(
        create_local_dataframe(folded.sparkSession, prior_rows, folded.schema)
    )
    moments = F.array(
        *[F.sum(F.col("stays") * F.col("label") ** power) for power in range(3)]
    )
    training_df, (stay_count, label_sum, sum_squares) = scratch.store_with_metric(
        training_df, moments
    )
    reg_param = _RIDGE_PENALTY_STAYS / stay_count
    if isinstance(regression, LinearRegression):
        # Compensate for Spark dividing the penalty by the labels' standard deviation.
        reg_param *= math.sqrt(
            max(sum_squares / stay_count - (label_sum / stay_count) ** 2, 0)
        )

    feature_count = training_df.select(F.explode("traits")).distinct().count()
    num_buckets = _COEFFICIENTS_PER_FEATURE << feature_count.bit_length()
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_buckets
    )
    regression.setParams(
        weightCol="stays", regParam=reg_param, standardization=False, tol=1e-4
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(training_df)
