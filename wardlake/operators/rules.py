"""Rule-based row validation that reports every failed rule for each row."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID = "VALID"
INVALID = "INVALID"
ERROR_SEPARATOR = "; "


@dataclass(frozen=True)
class Rule:
    """A validation rule. A row fails if the SQL predicate `broken_when` is true; null passes."""

    name: str
    message: str
    broken_when: str

    def __post_init__(self) -> None:
        if not self.message or ERROR_SEPARATOR in self.message:
            raise ValueError(
                f"rule {self.name} needs a message without {ERROR_SEPARATOR!r}"
            )


def with_validation_result(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `validation_status` and `validation_error` (the failed rules' messages, in order)."""
    messages = [F.when(F.expr(rule.broken_when), rule.message) for rule in rules]
    status = F.when(F.col("validation_error") == "", VALID).otherwise(INVALID)
    with_errors_df = df.withColumn(
        "validation_error", F.concat_ws(ERROR_SEPARATOR, *messages)
    )
    return with_errors_df.select(
        *df.columns, status.alias("validation_status"), "validation_error"
    )


def is_valid() -> Column:
    """Check whether a validated row passed every rule."""
    return F.col("validation_status") == VALID


def error_list() -> Column:
    """Return a validated row's error messages as an array, or null if the row is valid."""
    return F.when(~is_valid(), F.split("validation_error", ERROR_SEPARATOR))


def error_frequency(validated_df: DataFrame) -> DataFrame:
    """Return each `error` with its row `count` and rank (`position`). Ties share a rank."""
    counts_df = (
        validated_df.select(F.explode(error_list()).alias("error"))
        .groupBy("error")
        .count()
    )
    # There is at most one entry per rule, so they are ranked within a single array.
    entries_df = counts_df.agg(
        F.collect_list(F.struct("error", "count")).alias("entries")
    )
    more_frequent = F.filter("entries", lambda entry: entry["count"] > F.col("count"))
    return entries_df.select("entries", F.inline("entries")).select(
        "error", "count", (F.size(more_frequent) + 1).alias("position")
    )
