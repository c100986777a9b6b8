"""DataFrame helpers for creating and collecting small control data and for partitioned writes."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SMALL_WRITE_BYTES = 8 * 2**20


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that scanning it does not need a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from a sibling session so it runs with the configuration of `spark`."""
    # A union runs in the session of its left side.
    return create_local_dataframe(spark, [], df.schema).union(df)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect control data to the driver, raising ValueError if it exceeds `max_rows` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"there are more than {max_rows:,} {description}")
    return rows


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is the file size for a plain scan."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition `df` so a write partitioned by `columns` runs in parallel and produces few files.

    The rebalance hint splits skewed partitions across tasks. It would also coalesce a small write
    into one task that creates files serially, so writes known to be small are hash-partitioned.
    """
    if estimate_size_bytes(df) > _SMALL_WRITE_BYTES:
        return df.hint("rebalance", *columns)
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)
