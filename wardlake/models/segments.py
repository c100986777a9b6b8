"""Cluster patients by admission frequency, total length of stay and recency.

K-means makes many passes over its input, so it is trained on a fine grid of binned features, with
each cell weighted by its patient count. The grid size does not depend on the number of patients.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.schemas import PATIENT_KEY
from wardlake.session import run_concurrently
from wardlake.sources.scratch import materialize

MEASURES = ["admission_count", "total_stay_days", "days_since_admit"]

_CELLS_PER_STDDEV = 10
_NUM_INITIALIZATIONS = 3


def segment_patients(valid_df: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each patient's `MEASURES` and zero-based `segment`."""
    utilization_df = _compute_utilization(valid_df)
    features = _standardize_features(utilization_df)
    grid_df = utilization_df.groupBy(
        *[F.floor(feature * _CELLS_PER_STDDEV) for feature in features]
    ).agg(
        array_to_vector(F.array(*map(F.avg, features))).alias("features"),
        F.count("*").alias("patients"),
    )
    grid_df = materialize(grid_df.select("features", "patients"))
    if grid_df.count() < 2:
        return utilization_df.withColumn("segment", F.lit(0))

    estimators = [
        KMeans(k=num_segments, weightCol="patients", tol=0.01, seed=seed)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        valid_df.sparkSession,
        [partial(estimator.fit, grid_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered_df = best_model.transform(
        utilization_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    return clustered_df.select(
        *utilization_df.columns, F.col("prediction").alias("segment")
    )


def summarize_segments(segmented_df: DataFrame) -> DataFrame:
    """Return the `patient_count` and the mean of each measure per segment."""
    means = [F.avg(name).alias(f"avg_{name}") for name in MEASURES]
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("patient_count"), *means
    )


def _compute_utilization(valid_df: DataFrame) -> DataFrame:
    latest_admit = F.to_date(F.max("admit_datetime"))
    (as_of_date,) = valid_df.agg(latest_admit).first()
    utilization_df = valid_df.groupBy(*PATIENT_KEY).agg(
        F.count("*").alias("admission_count"),
        F.sum(F.greatest("length_of_stay_days", F.lit(0))).alias("total_stay_days"),
        F.datediff(F.lit(as_of_date), latest_admit).alias("days_since_admit"),
    )
    return materialize(utilization_df)


def _standardize_features(utilization_df: DataFrame) -> list[Column]:
    features = [
        F.log("admission_count"),
        F.log1p("total_stay_days"),
        F.col("days_since_admit"),
    ]
    moments = utilization_df.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
