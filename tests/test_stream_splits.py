"""Test that streaming input splits are small enough for each task to sort in memory."""

from pyspark.sql import functions as F

from wardlake.session import overridden
from wardlake.streaming import runner
from wardlake.streaming.replay import replay


def test_large_batch_is_read_in_small_splits(spark, warehouse):
    payload = F.concat(*[F.sha2(F.concat("id", F.lit(f"/{n}")), 512) for n in range(8)])
    ingest_ts = F.lit("2024-04-01").cast("timestamp_ntz").alias("ingest_ts")
    df = spark.range(0, 40 * 1024, numPartitions=10).select(
        payload.alias("line"), ingest_ts
    )
    lines_per_task = []

    def record_task_sizes(batch_df, _):
        counts_df = batch_df.groupBy(F.spark_partition_id().alias("task")).count()
        lines_per_task.extend(line_count for _, line_count in counts_df.collect())

    with overridden(spark, {"spark.sql.files.minPartitionNum": "1"}):
        replay(
            df,
            lambda stream: [
                runner.start(warehouse, "lines", stream, record_task_sizes, None)
            ],
            1,
        )
    assert sum(lines_per_task) == 40 * 1024 and max(lines_per_task) <= 17 * 1024
