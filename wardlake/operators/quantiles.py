"""Exact quantiles for low-cardinality values, such as whole days.

Quantiles are computed from a histogram, so each group's task processes only its distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `count`, cumulative count (`rank`) and group `total` for each group and value."""
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {
        "rank": F.sum("count").over(cumulative_window),
        "total": F.sum("count").over(group_window),
    }
    return df.groupBy(*keys, value_col).count().withColumns(window_columns)


def percentile(value: Column, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a `histogram`."""
    return F.min(F.when(F.col("rank") * 100 >= F.col("total") * percent, value))
