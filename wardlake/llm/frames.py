"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from wardlake.session import overridden
from wardlake.sources import scratch
from wardlake.sources.frames import create_local_dataframe

# A materialized result no longer needs its upstream shuffle files. Spark would otherwise keep them
# until its next garbage collection, so chained steps would accumulate copies of the corpus.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and clean up its shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch.store(df)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and, in the same pass, count all rows or those matching `condition`."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        store(df.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def to_valid_text(column: str = "text") -> Column:
    """Convert `column` to a valid UTF-8 string, treating null as an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_bytes(column: str = "text") -> Column:
    """Convert `column` to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def text_digest(column: str = "text") -> Column:
    """Return the SHA-256 digest of a text column, for use as a join key."""
    return F.unhex(F.sha2(text_bytes(column), 256))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, evaluating it once per row."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def attach(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join `key` to the unique first column of `lookup_df` and add its remaining columns.

    Unmatched rows get nulls. `lookup_df` should be read directly from storage: both sides of the
    join are then plain shuffles, which lets adaptive query execution split skewed keys.
    """
    join_col, (key_col, *value_cols) = temp_column_name(), lookup_df.columns
    keyed_df = df.withColumn(join_col, key).drop(*value_cols)
    return keyed_df.join(
        lookup_df.withColumnRenamed(key_col, join_col), join_col, "left"
    ).drop(join_col)


def with_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value_col: str, into: str
) -> DataFrame:
    """Add the sum of `value_col` over all preceding rows, using a range-partitioned prefix scan."""
    partition_col = temp_column_name()
    offset_col = temp_column_name()
    partitioned_df = store(
        df.repartitionByRange(*order_cols).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    totals = sorted(
        partitioned_df.groupBy(partition_col).agg(F.sum(value_col)).collect()
    )
    offsets = accumulate((total for _, total in totals), initial=0)
    offset_rows = [
        (partition_id, offset) for (partition_id, _), offset in zip(totals, offsets)
    ]
    offsets_df = create_local_dataframe(
        df.sparkSession, offset_rows, f"{partition_col} int, {offset_col} long"
    )

    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col(offset_col) + F.sum(value_col).over(window) - F.col(value_col)
    return (
        partitioned_df.join(F.broadcast(offsets_df), partition_col)
        .withColumn(into, prefix_sum)
        .drop(partition_col, offset_col)
    )
