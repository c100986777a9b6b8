"""Predict 30-day readmission risk at discharge."""

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import strip_note
from wardlake.functions.times import hours_between
from wardlake.models import linear
from wardlake.operators.timeline import Timeline
from wardlake.plans import pathways
from wardlake.schemas import PATIENT_KEY, STAY_KEY

# Count prior stays over a fixed window so that the feature does not drift as history grows.
LOOKBACK = timedelta(days=180)


def build_labelled_discharges(valid_df: DataFrame) -> DataFrame:
    """Return discharged stays with features (`traits`) as of discharge and a `readmitted` label."""
    features = linear.encode_features(_stay_inputs()).alias("traits")
    stays_df = valid_df.where(pathways.is_discharged()).select(
        *STAY_KEY, "discharge_datetime", features
    )

    # Rolling count: emit +1 at each discharge and -1 when it leaves the lookback window.
    discharge_time = F.col("discharge_datetime")
    entry_events_df = stays_df.withColumns({"time": discharge_time, "step": F.lit(1)})
    exit_events_df = stays_df.select(
        *STAY_KEY,
        (discharge_time + F.lit(LOOKBACK)).alias("time"),
        F.lit(-1).alias("step")
    )
    events_df = entry_events_df.unionByName(exit_events_df, allowMissingColumns=True)
    timeline = Timeline.fit(
        events_df, PATIENT_KEY, "time", tiebreak=["step", "admit_datetime"]
    )
    rolling_counts_df = timeline.scan(
        events_df, before={"recent": (F.sum, F.col("step"))}
    ).where("step = 1")

    history_features = linear.encode_features(
        {"recent_stays": _log2_bucket(F.coalesce("recent", F.lit(0)))}
    )
    features_df = rolling_counts_df.withColumn(
        "traits", F.concat("traits", history_features)
    ).select(*stays_df.columns)
    return pathways.with_readmitted(features_df, valid_df)


def train(labelled_df: DataFrame) -> PipelineModel:
    """Train on `build_labelled_discharges` rows, which must be old enough to have known outcomes."""
    training_df = labelled_df.withColumn("label", F.col("readmitted").cast("double"))
    return linear.fit_logistic_regression(training_df)


def predict(model: PipelineModel, discharges_df: DataFrame) -> DataFrame:
    """Predict the readmission `risk` for rows from `build_labelled_discharges`."""
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(discharges_df).select(*STAY_KEY, "readmitted", risk)


def evaluate(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the ROC `auc`, the mean predicted risk and the observed readmission rate."""
    scored_df = predictions_df.withColumn("label", F.col("readmitted").cast("double"))
    metrics_df = scored_df.agg(
        F.avg("risk").alias("mean_risk"), F.avg("label").alias("readmitted_share")
    )
    bins_df = scored_df.groupBy(F.round("risk", 4).alias("risk"), "label").count()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    )
    return {"auc": evaluator.evaluate(bins_df), **metrics_df.first().asDict()}


def _stay_inputs() -> dict[str, Column]:
    stay_hours = hours_between(F.col("admit_datetime"), F.col("discharge_datetime"))
    return {
        **linear.admission_inputs(),
        "disposition": F.lower(strip_note("discharge_disposition")),
        "stay_days": _log2_bucket(stay_hours / 24),
    }


def _log2_bucket(value: Column) -> Column:
    """Map a value to buckets 0 to 4: zero, (0, 1], (1, 3], (3, 7] and above 7."""
    return F.least(F.ceil(F.log2(value + 1)), F.lit(4))
