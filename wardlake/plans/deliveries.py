"""File-level audits: ingestion status, malformed lines, and duplicate or misrouted files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.hashing import multiset_fingerprint
from wardlake.functions.lines import count_fields, is_record, second_field_equals
from wardlake.functions.text import file_name, parent_folder, trim_upper
from wardlake.operators.joins import as_lookup, join_lookup, with_group_totals
from wardlake.operators.similar_sets import find_similar_sets
from wardlake.plans import curation
from wardlake.schemas import FILE_FIELDS
from wardlake.sources.landing import (
    FILE_REGEX,
    feed_folder,
    is_active_feed,
    select_feeds,
)
from wardlake.sources.scratch import materialize


def build_file_inventory(config: DataFrame, lines: DataFrame) -> DataFrame:
    """List every archived file with its size and `status`: read, or the reason it is skipped."""
    file_stats = lines.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_record("line_text")).alias("record_count"),
        F.max("landed_ts").alias("landed_ts"),
    )
    folders = config.groupBy(feed_folder().alias("folder")).agg(
        F.count_if(is_active_feed()).alias("active_feeds")
    )
    status = (
        F.when(F.col("active_feeds").isNull(), "no_feed")
        .when(F.col("active_feeds") == 0, "feed_not_selected")
        .when(~_is_admission_file(), "name_skipped")
        .otherwise("read")
    )
    inventory = join_lookup(_with_folder(file_stats), folders, ["folder"], "left")
    return inventory.select(
        "file_path", status.alias("status"), *file_stats.columns[1:]
    )


def compute_feed_volumes(config: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every active feed with its delivered `file_count` and `record_count`."""
    volumes = _with_folder(lines.where(_is_admission_file())).groupBy("folder")
    volumes = volumes.agg(
        F.count_distinct("file_path").alias("file_count"),
        F.count_if(is_record("line_text")).alias("record_count"),
    )
    feeds = select_feeds(config)
    count_columns = ["file_count", "record_count"]
    return (
        feeds.join(volumes, "folder", "left")
        .fillna(0, count_columns)
        .select(*feeds.columns, *count_columns)
    )


def find_malformed_lines(config: DataFrame, lines: DataFrame) -> DataFrame:
    """Find lines that ingestion pads (`short`), truncates (`long`) or reads as data (`header`)."""
    record_lines = _with_folder(
        lines.where(_is_admission_file() & is_record("line_text"))
    )
    folders = select_feeds(config).select("folder").distinct()
    problem = (
        F.when(F.col("field_count") < len(FILE_FIELDS), "short")
        .when(F.col("field_count") > len(FILE_FIELDS), "long")
        .otherwise("header")
    )
    is_header = second_field_equals("line_text", FILE_FIELDS[1])
    return (
        join_lookup(record_lines, folders, ["folder"], "left_semi")
        .withColumn("field_count", count_fields("line_text"))
        .where((F.col("field_count") != len(FILE_FIELDS)) | is_header)
        .select(
            "file_path", "line_no", problem.alias("problem"), "field_count", "line_text"
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with identical records in any order. The first to arrive is the original."""
    record = F.when(is_record("line_text"), F.col("line_text"))
    fingerprints = lines.withColumn("record", record).groupBy("file_path")
    fingerprints = fingerprints.agg(
        multiset_fingerprint("record").alias("fingerprint"),
        F.count("record").alias("record_count"),
        F.max("landed_ts").alias("landed_ts"),
    )
    grouped = with_group_totals(
        fingerprints.where("record_count > 0"),
        ["fingerprint", "record_count"],
        F.min(F.struct("landed_ts", "file_path"))["file_path"].alias("original_path"),
        F.count("*").alias("file_count"),
    )
    duplicates = grouped.where("file_count > 1")
    return duplicates.select("file_path", "original_path", "file_count", "record_count")


def find_overlapping_files(raw: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Find pairs of files that report nearly the same stays, regardless of format or folder."""
    stays = curation.cleanse(raw).where(curation.has_stay_key())
    stay_hashes = stays.select(
        F.col("source_path").alias("member"),
        F.xxhash64("mrn", "admit_datetime").alias("element"),
    )
    pairs = find_similar_sets(stay_hashes, min_similarity).select(
        "member_a", "member_b", "similarity"
    )
    return pairs.toDF("path_a", "path_b", "similarity")


def find_misrouted_files(raw: DataFrame, config: DataFrame) -> DataFrame:
    """Find files whose rows mostly name one other known tenant, and count the rows it also has."""
    file_key = ["tenant_id", "source_path"]
    stay_columns = ["mrn", "admit_datetime"]
    file_owner_key = [*file_key, "owner_tenant_id"]
    rows = raw.select(
        trim_upper("tenant_id").alias("tenant_id"),
        "source_path",
        trim_upper("source_file_tenant_id").alias("owner_tenant_id"),
        *stay_columns,
    )
    majority_owners = (
        rows.groupBy(*file_owner_key)
        .count()
        .groupBy(*file_key)
        .agg(
            F.max_by("owner_tenant_id", "count").alias("owner_tenant_id"),
            F.sum("count").alias("row_count"),
            F.max("count").alias("owner_rows"),
        )
        .where("2 * owner_rows > row_count AND owner_tenant_id <> tenant_id")
    )
    known_tenants = config.select(trim_upper("tenant_id").alias("owner_tenant_id"))
    misrouted_files = as_lookup(
        majority_owners.join(known_tenants, "owner_tenant_id", "left_semi")
    )

    # Misrouted rows are rare, so use their keys as a lookup to avoid shuffling the full table.
    report_columns = [*file_owner_key, "row_count", "owner_rows"]
    join_key = [*stay_columns, "owner_tenant_id"]
    misrouted_stays = materialize(
        rows.join(misrouted_files, file_owner_key)
        .groupBy(*report_columns, *stay_columns)
        .count()
    )
    misrouted_keys = as_lookup(misrouted_stays.select(*join_key).distinct())
    tenant_stays = rows.select(
        *stay_columns, F.col("tenant_id").alias("owner_tenant_id")
    )
    owner_matches = tenant_stays.join(misrouted_keys, join_key, "left_semi").distinct()
    flagged = misrouted_stays.join(
        owner_matches.withColumn("found", F.lit(1)), join_key, "left"
    )
    matched_count = F.sum(F.col("count") * F.coalesce("found", F.lit(0)))
    return flagged.groupBy(*report_columns).agg(
        matched_count.alias("rows_also_at_owner")
    )


def _with_folder(df: DataFrame) -> DataFrame:
    return df.withColumn("folder", parent_folder("file_path"))


def _is_admission_file() -> Column:
    return file_name("file_path").rlike(FILE_REGEX)
