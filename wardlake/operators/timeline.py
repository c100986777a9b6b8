"""Skew-aware running aggregates over each key's rows in time order.

A window sorts all rows of a key in one task, and a placeholder key can make up a third of a table.
`Timeline.fit` detects hot keys and splits their time range into slices of similar row count. A scan
then aggregates each slice, adds one carry row per slice with the total of the preceding slices, and
runs the window per slice. All other keys use a single slice, so without hot keys a scan is an
ordinary window, and consecutive scans share one shuffle.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.functions.times import timestamp_literal, seconds_between
from wardlake.operators.heavy_keys import CELLS, key_bucket, find_hot_buckets

# An aggregate function and its input. The function must be able to merge its own partial results,
# like `sum`, `min` and `max`. To get the previous row, use `max` of a struct with the time first.
RunningAggregate = tuple[Callable[[Column], Column], Column]

_EPOCH = datetime(1970, 1, 1)
_BEFORE, _ROW, _AFTER = -1, 0, 1


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by `keys`, ordered by the non-null timestamp `time`, then `tiebreak`."""

    keys: Sequence[str]
    time: str
    tiebreak: Sequence[str] = ()
    hot: Sequence[int] = ()
    cuts: Sequence[float] = ()
    cells: int = CELLS

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        tiebreak: Sequence[str] = (),
    ) -> "Timeline":
        """Detect hot keys and compute slice boundaries. Affects partitioning, never results."""
        hot_buckets, num_buckets, rows_per_task = find_hot_buckets(df, keys)
        if not hot_buckets:
            return cls(keys, time_col, tiebreak)
        num_slices = math.ceil(sum(hot_buckets.values()) / rows_per_task)
        hot_df = df.where(key_bucket(keys, num_buckets).isin(*hot_buckets))
        epoch_seconds_df = hot_df.select(_to_epoch_seconds(time_col).alias("position"))
        probabilities = [i / num_slices for i in range(1, num_slices)]
        boundaries = epoch_seconds_df.approxQuantile(
            "position", probabilities, relativeError=0.25 / num_slices
        )
        return cls(keys, time_col, tiebreak, list(hot_buckets), boundaries, num_buckets)

    def scan(
        self,
        df: DataFrame,
        before: Mapping[str, RunningAggregate] | None = None,
        after: Mapping[str, RunningAggregate] | None = None,
    ) -> DataFrame:
        """Add named aggregates over the key's rows strictly `before` or `after` each row.

        An aggregate is null when its window frame is empty.
        """
        aggs_by_side = {
            side: aggs for side, aggs in ((_BEFORE, before), (_AFTER, after)) if aggs
        }
        all_aggs = {
            name: agg for aggs in aggs_by_side.values() for name, agg in aggs.items()
        }
        prepared_df = df.withColumns(
            {f"_{name}": value for name, (_, value) in all_aggs.items()}
        )
        partition_by, order_by = [*self.keys], [self.time, *self.tiebreak]
        if self.hot:
            prepared_df = self._with_slice(prepared_df).withColumn("_side", F.lit(_ROW))
            carry_df = self._carried_totals(prepared_df, aggs_by_side)
            prepared_df = prepared_df.unionByName(carry_df, allowMissingColumns=True)
            partition_by, order_by = [*partition_by, "_slice"], ["_side", *order_by]

        result_columns = {
            name: agg_func(F.col(f"_{name}")).over(
                _build_window(partition_by, order_by, side)
            )
            for side, aggs in aggs_by_side.items()
            for name, (agg_func, _) in aggs.items()
        }
        result_df = prepared_df.withColumns(result_columns)
        if self.hot:
            result_df = result_df.where(F.col("_side") == _ROW)
        return result_df.select(*df.columns, *result_columns)

    def _is_hot(self) -> Column:
        return key_bucket(self.keys, self.cells).isin(*self.hot)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, which increases with time for hot keys and is null for all others."""
        # A repeated boundary means one timestamp spans several slices' worth of rows. It gets its
        # own bucket, where rows tied on all sort columns can be salted, as their order is arbitrary.
        repeated_boundaries = {
            boundary: count
            for boundary, count in Counter(self.cuts).items()
            if count > 1
        }
        boundaries = {
            *self.cuts,
            *(math.nextafter(boundary, math.inf) for boundary in repeated_boundaries),
        }
        bucketizer = Bucketizer(
            splits=[-math.inf, *sorted(boundaries), math.inf],
            inputCol="_position",
            outputCol="_bucket",
        )
        with_position_df = df.withColumn(
            "_position", F.when(self._is_hot(), _to_epoch_seconds(self.time))
        )
        salt = F.pmod(
            F.xxhash64(*df.columns),
            F.lit(max(repeated_boundaries.values(), default=0) + 1),
        )
        salted_key = F.struct(self.time, *self.tiebreak, salt.alias("hand"))
        subslice_key = F.when(
            F.col("_position").isin(*repeated_boundaries), salted_key
        ).alias("within")
        slice_key = F.when(
            F.col("_position").isNotNull(), F.struct("_bucket", subslice_key)
        )
        return bucketizer.transform(with_position_df).select(
            *df.columns, slice_key.alias("_slice")
        )

    def _carried_totals(
        self,
        sliced_df: DataFrame,
        aggs_by_side: Mapping[int, Mapping[str, RunningAggregate]],
    ) -> DataFrame:
        """Build one carry row per hot slice and side, aggregating the key's slices on that side."""
        slice_totals, carry_columns = [], []
        for side, aggs in aggs_by_side.items():
            for name, (agg_func, _) in aggs.items():
                total = agg_func(F.col(f"_{name}"))
                slice_totals.append(total.alias(f"_{name}"))
                carry_columns.append(
                    total.over(_build_window(self.keys, ["_slice"], side)).alias(
                        f"_{name}"
                    )
                )
        return (
            sliced_df.where(self._is_hot())
            .groupBy(*self.keys, "_slice")
            .agg(*slice_totals)
            .select(*self.keys, "_slice", *carry_columns)
            .withColumn("_side", F.explode(F.lit(list(aggs_by_side))))
        )


def join_nearest_event(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    output_col: str,
    *,
    later: bool,
) -> DataFrame:
    """Add `output_col` with the time of the key's nearest event strictly after or before each row.

    This as-of join unions and sorts rows and events, so it never generates row-event pairs.
    """
    # The tiebreaker sorts events with the same timestamp as a row outside that row's window frame.
    probes_df = df.withColumns({"_time": F.col(row_time_col), "_tie": F.lit(later)})
    event_times_df = events_df.select(
        *keys, F.col(event_time_col).alias("_time"), F.lit(not later).alias("_tie")
    )
    combined_df = probes_df.unionByName(event_times_df, allowMissingColumns=True)
    is_probe = F.col("_tie") == later
    nearest_event_agg = {
        output_col: (F.min if later else F.max, F.when(~is_probe, F.col("_time")))
    }
    timeline = Timeline.fit(combined_df, keys, "_time", tiebreak=["_tie"])
    result_df = (
        timeline.scan(combined_df, after=nearest_event_agg)
        if later
        else timeline.scan(combined_df, before=nearest_event_agg)
    )
    return result_df.where(is_probe).drop("_time", "_tie")


def _to_epoch_seconds(time_col: str) -> Column:
    return seconds_between(timestamp_literal(_EPOCH), F.col(time_col)).cast("double")


def _build_window(
    partition_by: Sequence[str], order_by: Sequence[str], side: int
) -> WindowSpec:
    # Look ahead by sorting in descending order: Spark evaluates a growing frame in linear time,
    # but recomputes a shrinking frame for every row.
    direction = F.asc if side == _BEFORE else F.desc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)
