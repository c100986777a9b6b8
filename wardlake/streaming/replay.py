"""Replay stored rows through a streaming job to backfill its tables or test restarts."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.times import timestamp_literal
from wardlake.session import SMALL_SPLIT_SETTINGS, overridden
from wardlake.sources import files, scratch
from wardlake.streaming.runner import await_streams


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame], Iterable[StreamingQuery]],
    num_batches: int = 3,
) -> None:
    """Replay `df` through a streaming job in roughly equal batches, ordered by `ingest_ts`.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    staging_dir = f"{scratch.create_scratch_folder(spark, 'inbox')}/rows"
    _write_replay_batches(df, staging_dir, num_batches)
    # Input splits depend on the reader's session config at the time each batch runs.
    with overridden(spark, SMALL_SPLIT_SETTINGS):
        for batch_count in range(1, num_batches + 1):
            batch_ids = ",".join(map(str, range(batch_count)))
            reader = spark.readStream.schema(df.schema)
            await_streams(
                start_job(
                    reader.parquet(
                        f"{files.escape_glob(staging_dir)}/delivery={{{batch_ids}}}"
                    )
                )
            )


def _write_replay_batches(df: DataFrame, staging_dir: str, num_batches: int) -> None:
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    (cutoffs,) = df.agg(
        F.percentile_approx("ingest_ts", quantiles, accuracy=100)
    ).first()
    if cutoffs is None:
        # Write an empty batch so that the job still creates its tables.
        df.write.parquet(f"{staging_dir}/delivery=0")
    else:
        after_cutoff = [
            (F.col("ingest_ts") > timestamp_literal(ts)).cast("int")
            for ts in cutoffs[:-1]
        ]
        batch_id_col = sum(after_cutoff, F.lit(0))
        # Write each batch separately: a partitioned write would sort all rows and spill to disk.
        for batch_id in range(num_batches):
            df.where(batch_id_col == batch_id).write.parquet(
                f"{staging_dir}/delivery={batch_id}"
            )
