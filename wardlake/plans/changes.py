"""Track changes to stays across loads: merges, change feeds, SCD2 history and restatements."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.times import month_start
from wardlake.operators.joins import join_lookup, join_null_safe
from wardlake.operators.rules import is_valid
from wardlake.operators.sieve import Sieve
from wardlake.operators.timeline import Timeline
from wardlake.plans import curation, publishing
from wardlake.schemas import PUBLISHED_COLUMNS, RECORD_COLUMNS, STAY_KEY
from wardlake.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
REJECTED = "rejected"
STALE = "stale"
KEPT = "kept"

# The fields that hospitals fill in or correct after first reporting a stay.
TRACKED_COLUMNS = [
    "discharge_datetime",
    "department",
    "attending_provider_id",
    "discharge_diagnosis_code",
    "discharge_disposition",
    "length_of_stay_days",
]


def build_merge_log(existing: DataFrame, validated: DataFrame) -> DataFrame:
    """Add the `merge_action` and the `previous` row from `existing` to each validated row.

    A new stay is inserted, or rejected if invalid. A later delivery of an existing valid stay
    updates it, or deletes it if invalid. Any other delivery is stale.
    """
    previous = existing.select(*STAY_KEY, F.struct(*RECORD_COLUMNS).alias("previous"))
    previous_delivery = F.struct(
        *[f"previous.{name}" for name in curation.DELIVERY_ORDER]
    )
    action = (
        F.when(
            F.col("previous").isNull(), F.when(is_valid(), INSERTED).otherwise(REJECTED)
        )
        .when(F.struct(*curation.DELIVERY_ORDER) <= previous_delivery, STALE)
        .otherwise(F.when(is_valid(), UPDATED).otherwise(DELETED))
    )
    joined = validated.join(previous, STAY_KEY, "left")
    return joined.select(*validated.columns, action.alias("merge_action"), "previous")


def filter_by_action(merge_log: DataFrame, *actions: str) -> DataFrame:
    """Return the merge log entries whose action is one of `actions`."""
    return merge_log.where(F.col("merge_action").isin(*actions))


def get_effective_changes(merge_log: DataFrame) -> DataFrame:
    """Return the merge log entries that change a table, dropping stale deliveries."""
    return merge_log.where(F.col("merge_action") != STALE)


def get_accepted_rows(merge_log: DataFrame) -> DataFrame:
    """Return the rows that a merge upserts into the valid table."""
    return filter_by_action(merge_log, INSERTED, UPDATED).select(*RECORD_COLUMNS)


def get_superseded_rows(merge_log: DataFrame) -> DataFrame:
    """Return the rows that a merge replaces or deletes in the valid table."""
    return filter_by_action(merge_log, UPDATED, DELETED).select("previous.*")


def get_quarantined_rows(merge_log: DataFrame) -> DataFrame:
    """Return the rows that a merge sends to quarantine."""
    return filter_by_action(merge_log, REJECTED, DELETED).drop(
        "merge_action", "previous"
    )


def explain_merge(
    merged: DataFrame, merge_log: DataFrame, existing: DataFrame
) -> DataFrame:
    """Label each merged row with its `merge_action`: inserted, updated or kept.

    The action defaults to inserted if the row's file contained any new stay, and to kept otherwise.
    The only exceptions are updated stays and rows of such a file that were already in `existing`.
    These are found without evaluating the merged table, and only they are joined.
    """
    new_files = filter_by_action(merge_log, INSERTED).select(
        "source_path", F.lit(INSERTED).alias("presumed")
    )
    new_files = materialize(new_files.distinct())
    rows = join_lookup(merged, new_files, ["source_path"], "left")

    existing_keys = join_lookup(
        existing, new_files, ["source_path"], "left_semi"
    ).select(*STAY_KEY)
    updated = filter_by_action(merge_log, UPDATED).select(*STAY_KEY, "merge_action")
    overrides = updated.join(existing_keys.distinct(), STAY_KEY, "full").fillna(
        KEPT, "merge_action"
    )
    overrides = materialize(overrides)
    key_filter = Sieve.of(overrides, STAY_KEY).computed()

    def with_merge_action(df: DataFrame, *action_columns: str) -> DataFrame:
        return df.select(
            *merged.columns,
            F.coalesce(*action_columns, F.lit(KEPT)).alias("merge_action"),
        )

    candidates = join_null_safe(
        key_filter.caught(rows), overrides.hint("merge"), STAY_KEY, "left"
    )
    defaulted = with_merge_action(key_filter.passed(rows), "presumed")
    return defaulted.union(with_merge_action(candidates, "merge_action", "presumed"))


def build_change_feed(merge_log: DataFrame) -> DataFrame:
    """Build the change feed of the published admissions from a merge log, without a table diff.

    Inserts and updates carry the new values; deletes carry the last published ones. Stays that
    were redelivered unchanged are excluded.
    """

    def is_action(action: str) -> Column:
        return F.col("merge_action") == action

    column_diffs = [
        F.when(F.expr(f"{name} IS DISTINCT FROM previous.{name}"), name)
        for name in PUBLISHED_COLUMNS
    ]
    change_type = F.when(is_action(INSERTED), "insert").when(
        is_action(UPDATED), "update"
    )
    changed_columns = F.when(
        is_action(UPDATED), F.concat_ws(",", *column_diffs)
    ).otherwise("")
    values = F.when(is_action(DELETED), F.col("previous")).otherwise(
        F.struct(*RECORD_COLUMNS)
    )
    return (
        filter_by_action(merge_log, INSERTED, UPDATED, DELETED)
        .withColumns(
            {
                "change_type": change_type.otherwise("delete"),
                "changed_columns": changed_columns,
                "values": values,
            }
        )
        .where("change_type <> 'update' OR changed_columns <> ''")
        .select("change_type", "changed_columns", "values.*")
        .select(
            publishing.admission_id(),
            "change_type",
            "changed_columns",
            *PUBLISHED_COLUMNS,
        )
    )


def get_affected_months(merge_log: DataFrame) -> DataFrame:
    """Return the metric groups and admit months in which a merge adds or removes a stay."""
    changed_rows = get_accepted_rows(merge_log).unionByName(
        get_superseded_rows(merge_log)
    )
    return (
        publishing.explode_monthly_keys(changed_rows)
        .select(*publishing.MONTHLY_KEY)
        .distinct()
    )


def build_scd2_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each stay, with validity periods based on load time.

    A new version starts whenever a load changes one of `TRACKED_COLUMNS`. Rows are not validated.
    """
    cleansed = curation.cleanse(raw).where(curation.has_stay_key())
    tracked = F.struct(*TRACKED_COLUMNS).alias("tracked")
    snapshots = curation.deduplicate(cleansed, also_by=["ingest_ts"])
    snapshots = materialize(snapshots.select(*STAY_KEY, "ingest_ts", tracked))
    timeline = Timeline.fit(snapshots, curation.STAY_SORT_KEY, "ingest_ts")
    versions = timeline.scan(
        snapshots, before={"last": (F.max, F.struct("ingest_ts", "tracked"))}
    )
    versions = versions.where(~F.col("tracked").eqNullSafe(F.col("last.tracked"))).drop(
        "last"
    )
    numbered = timeline.scan(
        versions,
        before={"earlier": (F.sum, F.lit(1))},
        after={"valid_to": (F.min, F.col("ingest_ts"))},
    )
    return numbered.select(
        *STAY_KEY,
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version_no"),
        F.col("ingest_ts").alias("valid_from"),
        "valid_to",
        "tracked.*",
    )


def compute_restatements(
    raw: DataFrame, clock: datetime, report_day: int = 11
) -> DataFrame:
    """Compare each month's final valid stays with those in its first report.

    The first report covers loads before `report_day` of the following month. Late-arriving loads
    always take precedence, so a single deduplication by stay and `late` flag yields both the first
    and the final version.
    """
    cutoff_date = F.date_add(F.last_day(F.to_date("admit_datetime")), report_day)
    cleansed = curation.cleanse(raw).withColumn(
        "late", F.to_date("ingest_ts") >= cutoff_date
    )
    versions = curation.validate(
        curation.deduplicate(cleansed, also_by=["late"]), clock
    )

    def aggregate_version(condition: Column, prefix: str) -> list[Column]:
        return [
            F.max(F.when(condition, is_valid())).alias(f"{prefix}_valid"),
            F.max(F.when(condition, F.col("length_of_stay_days"))).alias(
                f"{prefix}_days"
            ),
        ]

    is_late = F.col("late")
    stays = versions.groupBy(*STAY_KEY).agg(
        *aggregate_version(~is_late, "first"), *aggregate_version(is_late, "late")
    )
    in_first = F.coalesce("first_valid", F.lit(False))
    in_final = F.coalesce("late_valid", "first_valid")
    is_revised = F.col("late_valid") & ~F.col("late_days").eqNullSafe(
        F.col("first_days")
    )
    return (
        stays.where(in_first | in_final)
        .groupBy("tenant_id", month_start("admit_datetime").alias("admit_month"))
        .agg(
            F.count_if(in_first).alias("first_count"),
            F.count_if(in_final).alias("final_count"),
            F.count_if(~in_first).alias("added_count"),
            F.count_if(~in_final).alias("withdrawn_count"),
            F.count_if(in_first & is_revised).alias("revised_count"),
        )
    )
