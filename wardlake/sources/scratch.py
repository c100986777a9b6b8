"""Intermediate results, written to shared storage so that they survive executor loss.

A job or batch runs inside a `scope`, which deletes its intermediate results on exit, and retains
its output with `promote_to_parent_scope`. Results outside any scope last until application exit.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small row groups limit writer memory and keep every file splittable.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}

# Stack of active scopes, outermost first. Each maps its stored DataFrames to their directories.
_scopes: ContextVar[tuple[dict[DataFrame, str], ...]] = ContextVar("scopes", default=())


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which checkpoints then use too.

    Only a local session may have no checkpoint folder at all, and gets a temporary one.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wardlake-"))
    return configured_dir or context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that is deleted on application exit."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.create_temporary_folder(spark, path)
    return path


@contextmanager
def scope() -> Iterator[None]:
    """Delete the intermediate results stored by a block or decorated function when it exits."""
    scratch_dirs: dict[DataFrame, str] = {}
    token = _scopes.set((*_scopes.get(), scratch_dirs))
    try:
        yield
    finally:
        _scopes.reset(token)
        for df, directory in scratch_dirs.items():
            files.remove_scratch_folder(df.sparkSession, directory)


def promote_to_parent_scope(df: DataFrame) -> DataFrame:
    """Move a stored result to the parent scope, or keep it until application exit if none."""
    *outer_scopes, current_scope = _scopes.get()
    directory = current_scope.pop(df)
    if outer_scopes:
        outer_scopes[-1][df] = directory
    return df


def release(df: DataFrame) -> None:
    """Delete a result in the current scope early, such as a previous loop iteration's output."""
    files.remove_scratch_folder(df.sparkSession, _scopes.get()[-1].pop(df))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so that multiple actions can read it without recomputation."""
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    checkpointed_df = df.checkpoint()
    directory = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    files.remove_scratch_folder_at_exit(spark, directory)
    return _track(checkpointed_df, directory)


def store(df: DataFrame) -> DataFrame:
    """Write `df` to scratch Parquet files and return a DataFrame that reads them.

    Use this instead of `materialize` in loops: a checkpoint inherits its plan's size estimate,
    which each subsequent join multiplies, whereas a file scan reports the actual size.
    """
    spark = df.sparkSession
    directory = create_scratch_folder(spark, "stage")
    df.write.options(**_PARQUET_OPTIONS).parquet(f"{directory}/rows")
    stored_df = spark.read.schema(df.schema).parquet(
        files.escape_glob(f"{directory}/rows")
    )
    return _track(stored_df, directory)


def store_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Call `store` on `df` and also return the aggregate `metric` observed during the write."""
    observation = Observation()
    return (
        store(df.observe(observation, metric.alias("measure"))),
        observation.get["measure"],
    )


def _track(df: DataFrame, directory: str) -> DataFrame:
    if scopes := _scopes.get():
        scopes[-1][df] = directory
    return df
