"""Column expressions for document spans: structs with a `start` and an exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct from `start` and `end`."""
    return F.struct(start.alias("start"), end.alias("end"))


def coalesce_spans(spans: Column) -> Column:
    """Return `spans`, replacing null with an empty array."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `spans` into sorted, maximal runs.

    With starts and ends sorted separately, a run ends wherever the next start exceeds the end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        run_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        run_ends = F.filter(
            ends, lambda end, i: F.nvl(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(run_starts, run_ends, span)

    return _apply_to_sorted_bounds(spans, merge)


def exclusion_span(inner: Column) -> Column:
    """Swap a span's bounds so that `subtract_exclusions` removes it from its enclosing span."""
    return span(inner["end"], inner["start"])


def subtract_exclusions(spans: Column) -> Column:
    """Subtract the exclusion spans in `spans` from the other spans, which must not overlap."""

    def zip_bounds(bounds: Column) -> Column:
        segments = F.zip_with(bounds["start"], bounds["end"], span)
        return F.filter(segments, lambda segment: segment["start"] < segment["end"])

    return _apply_to_sorted_bounds(spans, zip_bounds)


def covered_length(runs: Column) -> Column:
    """Return the total length of `runs`, which must not overlap."""
    return F.aggregate(
        runs, F.lit(0).cast("long"), lambda acc, run: acc + run["end"] - run["start"]
    )


def complement_spans(runs: Column, length: Column) -> Column:
    """Return the possibly empty gaps around sorted `runs` in a sequence of the given `length`."""
    return F.zip_with(
        F.array_prepend(runs["end"], 0), F.array_append(runs["start"], length), span
    )


def _apply_to_sorted_bounds(
    spans: Column, function: Callable[[Column], Column]
) -> Column:
    # Pass the sorted arrays as a lambda argument so they are computed once, not once per element.
    sorted_bounds = span(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return F.transform(F.array(sorted_bounds), function)[0]
