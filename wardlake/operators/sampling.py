"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.joins import join_lookup
from wardlake.operators.quantiles import histogram

_BUCKET_DIGITS = 3


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_hash: Column, one_in: int
) -> DataFrame:
    """Sample the `ceil(stratum_size / one_in)` rows with the lowest `sample_hash` per stratum.

    `sample_hash` is a hexadecimal hash. Row counts by hash prefix identify the few buckets that
    contain the sample, and only those are shuffled and ranked, each independently. The result
    includes each row's `stratum_size` and the sampling `weight` that scales up to that size.
    """
    bucket_key = [*strata, "_bucket"]
    bucketed_df = df.withColumn("_ticket", sample_hash)
    bucketed_df = bucketed_df.withColumn(
        "_bucket", F.substring("_ticket", 1, _BUCKET_DIGITS)
    )

    sample_size = F.ceil(F.col("total") / one_in)
    quotas_df = histogram(bucketed_df, strata, "_bucket").select(
        *bucket_key,
        (sample_size - F.col("rank") + F.col("count")).alias("_quota"),
        F.col("total").alias("stratum_size"),
        (F.col("total") / sample_size).alias("weight"),
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy("_ticket")
    )
    return (
        join_lookup(bucketed_df, quotas_df.where("_quota > 0"), bucket_key)
        .withColumn("_place", rank_in_bucket)
        .where("_place <= _quota")
        .select(*df.columns, "stratum_size", "weight")
    )
