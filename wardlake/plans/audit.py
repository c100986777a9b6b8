"""Data quality checks run on every load. They report anomalies without rejecting rows."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake import tables
from wardlake.functions.text import has_non_space_chars
from wardlake.operators.dedup import reconcile_dedup_counts, find_duplicate_keys
from wardlake.operators.rules import is_valid
from wardlake.operators.schema_check import ColumnCheck, check_schema
from wardlake.plans import curation, publishing
from wardlake.schemas import CATEGORY_COLUMNS, PATIENT_KEY, STAY_KEY, VALID_SCHEMA
from wardlake.sources.scratch import materialize
from wardlake.sources.warehouse import Table


def tenant_mismatches(raw_df: DataFrame) -> DataFrame:
    """Return rows where the source file's tenant ID differs from the feed's, ignoring case."""
    is_mismatch = F.upper("source_file_tenant_id") != F.upper("tenant_id")
    return raw_df.where(is_mismatch).select(
        "tenant_id", "source_file_tenant_id", "source_path"
    )


def rows_per_file(raw_df: DataFrame) -> DataFrame:
    """Return the `row_count` per tenant and source file."""
    return (
        raw_df.groupBy("tenant_id", "source_path")
        .count()
        .withColumnRenamed("count", "row_count")
    )


def repeated_raw_keys(raw_df: DataFrame) -> DataFrame:
    """Find duplicate stays by exact match on the raw key values."""
    return find_duplicate_keys(raw_df, STAY_KEY)


def find_duplicate_stays(raw_df: DataFrame) -> DataFrame:
    """Find duplicate stays after normalizing key padding and formatting."""
    return find_duplicate_keys(curation.cleanse(raw_df), STAY_KEY)


def summarize_deduplication(raw_df: DataFrame) -> DataFrame:
    """Return the input, retained and removed row counts for deduplication."""
    return reconcile_dedup_counts(curation.cleanse(raw_df), STAY_KEY)


def is_unparseable(column: str) -> Column:
    """Check whether a raw value is non-blank but becomes null after cleansing."""
    return has_non_space_chars(column) & curation.cleansed_columns()[column].isNull()


def find_unparseable_values(raw_df: DataFrame, column: str) -> DataFrame:
    """Return the patient key and raw text of each value in `column` that fails to parse."""
    return raw_df.where(is_unparseable(column)).select(*PATIENT_KEY, column)


def build_schema_report(df: DataFrame) -> DataFrame:
    """Check `df` against the silver schema and count each column's values lost in conversion."""

    def build_check_struct(check: ColumnCheck) -> Column:
        needs_parsing = check.actual_type == "string" and check.status != "ok"
        unparseable_count = F.count_if(
            is_unparseable(check.column_name) if needs_parsing else F.lit(False)
        )
        check_fields = [
            F.lit(value).cast("string").alias(name)
            for name, value in check._asdict().items()
        ]
        return F.struct(*check_fields, unparseable_count.alias("lost_values"))

    checks = F.array(*map(build_check_struct, check_schema(df.schema, VALID_SCHEMA)))
    return df.agg(checks.alias("checks")).select(F.inline("checks"))


def row_counts(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the `row_count` for each `table_name` in a single query."""
    return _union_table_counts(
        {table: df.agg(F.count("*")) for table, df in table_dfs.items()}
    )


def expected_row_counts(raw_df: DataFrame, clock: datetime) -> DataFrame:
    """Compute the `row_counts` of curating and publishing `raw_df`, without building the tables."""
    group_columns = ["validation_status", "tenant_id", "tenant_name", *CATEGORY_COLUMNS]
    group_counts_df = materialize(
        curation.cleanse_and_validate(raw_df, clock).groupBy(*group_columns).count()
    )
    valid_df = group_counts_df.where(is_valid())
    stay_count = F.coalesce(F.sum("count"), F.lit(0))
    return _union_table_counts(
        {
            tables.RAW: raw_df.agg(F.count("*")),
            tables.VALID: valid_df.agg(stay_count),
            tables.QUARANTINE: group_counts_df.where(~is_valid()).agg(stay_count),
            tables.ADMISSIONS: valid_df.agg(stay_count),
            tables.METRICS: publishing.explode_metric_keys(valid_df, carry=())
            .distinct()
            .agg(F.count("*")),
        }
    )


def _union_table_counts(counts: Mapping[Table, DataFrame]) -> DataFrame:
    labeled_dfs = [
        count_df.select(F.lit(str(table)), "*") for table, count_df in counts.items()
    ]
    return reduce(DataFrame.union, labeled_dfs).toDF("table_name", "row_count")
