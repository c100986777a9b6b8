"""Partition layouts for warehouse tables.

A `scope` is a list of partition paths, such as `tenant_part=north/month_part=2024-03-01`, or of
their parent directories.
"""

import re
from collections.abc import Collection, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.times import month_start
from wardlake.sources.catalog import quote_name
from wardlake.sources.frames import collect_bounded, create_local_dataframe

MAX_PARTITIONS = 1_000_000

UNPARTITIONED_COLUMN = "table_part"
BATCH_PARTITION_COLUMN = "batch_part"

# Maps each partition column of a table to the expression that computes it.
Layout = dict[str, Column]

# Tenant IDs that are not portable directory names are hex-encoded and prefixed with a tilde.
_ENCODE_TENANT_SQL = (
    r"if(tenant_id RLIKE r'\A[a-z0-9_-]+\z', tenant_id, '~' || hex(tenant_id))"
)
_DECODE_TENANT_SQL = "if(startswith(tenant_part, '~'), string(unhex(substr(tenant_part, 2))), tenant_part)"


class Partitioning(Enum):
    """Partitioning schemes. Both derive from a stay's key, so a stay never changes partition."""

    TENANT = "tenant_part"
    MONTH = "month_part"

    def expression(self, time_column: str = "admit_datetime") -> Column:
        """Return the expression that computes a row's partition value."""
        if self is Partitioning.TENANT:
            return F.expr(_ENCODE_TENANT_SQL)
        return F.coalesce(month_start(time_column).cast("string"), F.lit("none"))


class LayoutError(ValueError):
    """Raised when an operation does not match the table's partition layout."""


def build_select_exprs(
    columns: Sequence[str], partition_columns: Collection[str]
) -> list[str]:
    """Build select expressions, deriving `tenant_id` from its partition column to allow pruning."""
    select_exprs = {name: quote_name(name) for name in columns}
    if Partitioning.TENANT.value in partition_columns:
        select_exprs["tenant_id"] = f"{_DECODE_TENANT_SQL} AS tenant_id"
    return list(select_exprs.values())


def partition_path(layout: Layout) -> Column:
    """Return the expression that computes a row's partition path."""
    segments = [
        F.concat(F.lit(f"{column}="), value) for column, value in layout.items()
    ]
    return F.concat_ws("/", *segments)


def scope_of(df: DataFrame, layout: Layout) -> list[str]:
    """Collect the distinct partition paths of the rows in `df`."""
    paths_df = df.select(partition_path(layout)).distinct()
    return [path for (path,) in collect_bounded(paths_df, MAX_PARTITIONS, "partitions")]


def filter_to_scope(df: DataFrame, layout: Layout, scope: Collection[str]) -> DataFrame:
    """Filter `df` to rows whose partition is in `scope`."""
    depth = max((path.count("/") for path in scope), default=0) + 1
    paths_df = create_local_dataframe(
        df.sparkSession, [(path,) for path in scope], "_path string"
    )
    path_prefix = F.substring_index(partition_path(layout), "/", depth)
    return df.join(paths_df, path_prefix == F.col("_path"), "left_semi")


def batch_partition(batch_id: int | str) -> str:
    """Validate `batch_id` and return its partition directory name."""
    if not re.fullmatch("[A-Za-z0-9_-]+", str(batch_id)):
        raise ValueError(
            f"a batch is named with letters, digits, '_' and '-', not {batch_id!r}"
        )
    return f"{BATCH_PARTITION_COLUMN}={batch_id}"
