"""Patient identity: master records, conflicts, duplicate detection and entity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import is_non_empty
from wardlake.operators.components import connected_components
from wardlake.operators.edit_distance import find_similar_texts
from wardlake.operators.joins import expand_pairs, with_group_totals
from wardlake.schemas import PATIENT_KEY
from wardlake.sources.scratch import materialize

DEMOGRAPHIC_COLUMNS = [
    "patient_first_name",
    "patient_last_name",
    "date_of_birth",
    "gender",
]
IDENTITY_COLUMNS = ["date_of_birth", "last_name", "first_name"]
UNKNOWN_GENDER = "U"


def with_identity(valid: DataFrame) -> DataFrame:
    """Keep stays with a birth date and full name, adding lowercase names for `IDENTITY_COLUMNS`."""
    has_full_name = is_non_empty("patient_first_name") & is_non_empty(
        "patient_last_name"
    )
    return valid.where(has_full_name & F.col("date_of_birth").isNotNull()).withColumns(
        {
            "first_name": F.lower("patient_first_name"),
            "last_name": F.lower("patient_last_name"),
        }
    )


def master(valid: DataFrame) -> DataFrame:
    """Build one master record per patient, with the latest non-empty value of each demographic."""

    def get_latest_value(column: str) -> Column:
        is_populated = is_non_empty(F.col(column).cast("string"))
        return F.max_by(column, F.when(is_populated, F.col("admit_datetime"))).alias(
            column
        )

    return valid.groupBy(*PATIENT_KEY).agg(
        *map(get_latest_value, DEMOGRAPHIC_COLUMNS),
        F.min("admit_datetime").alias("first_admit"),
        F.max("admit_datetime").alias("last_admit"),
        F.count("*").alias("admission_count"),
    )


def find_identity_conflicts(valid: DataFrame) -> DataFrame:
    """Find MRNs whose stays have more than one birth date, known gender or last name."""
    return (
        valid.groupBy(*PATIENT_KEY)
        .agg(
            F.count("*").alias("admission_count"),
            F.count_distinct("date_of_birth").alias("birth_dates"),
            F.count_distinct(F.nullif("gender", F.lit(UNKNOWN_GENDER))).alias(
                "genders"
            ),
            F.count_distinct(F.lower(F.nullif("patient_last_name", F.lit("")))).alias(
                "last_names"
            ),
        )
        .where("greatest(birth_dates, genders, last_names) > 1")
    )


def find_probable_duplicates(valid: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find pairs of a tenant's patients with the same birth date and names within `max_edits`.

    Each patient is represented by their latest stay with a full name and birth date.
    """
    blocking_key = ["tenant_id", "date_of_birth"]
    full_name = F.concat_ws(" ", "first_name", "last_name").alias("name")
    latest = F.max_by(F.struct("date_of_birth", full_name), "admit_datetime").alias(
        "latest"
    )
    patients = with_identity(valid).groupBy(*PATIENT_KEY).agg(latest)
    patients = materialize(patients.select(*PATIENT_KEY, "latest.*"))

    def group_key(name_column: str) -> Column:
        return F.struct(*blocking_key, F.col(name_column).alias("name"))

    fuzzy_matches = find_similar_texts(patients, blocking_key, "name", max_edits)
    exact_matches = patients.groupBy(*blocking_key, "name").count().where("count > 1")
    pairs = fuzzy_matches.select(
        "tenant_id", group_key("text_a"), group_key("text_b"), "distance"
    ).union(
        exact_matches.select(
            "tenant_id", group_key("name"), group_key("name"), F.lit(0)
        )
    )
    expanded = expand_pairs(
        pairs.toDF("tenant_id", "group_a", "group_b", "name_distance"),
        patients.select(group_key("name").alias("group"), F.col("mrn").alias("member")),
    )
    mrn_pairs = expanded.withColumnsRenamed({"member_a": "mrn_a", "member_b": "mrn_b"})
    return mrn_pairs.select("tenant_id", "mrn_a", "mrn_b", "name_distance")


def resolve_persons(valid: DataFrame) -> DataFrame:
    """Resolve patient records to persons, the connected components of shared identities.

    Records that share an identity are linked to the one with the smallest key rather than
    pairwise, so the number of edges stays linear even for a very common identity.
    """
    record_key = F.struct(*PATIENT_KEY)
    identities = with_identity(valid).select(*IDENTITY_COLUMNS, *PATIENT_KEY).distinct()
    edges = with_group_totals(
        identities, IDENTITY_COLUMNS, F.min(record_key).alias("b")
    )
    return assign_person_ids(
        valid, connected_components(edges.select(record_key.alias("a"), "b"))
    )


def assign_person_ids(valid: DataFrame, components: DataFrame) -> DataFrame:
    """Use each component's smallest patient key as its person id. Unlinked records keep theirs."""
    linked = with_group_totals(
        components.select("node.*", "component"),
        ["component"],
        F.min(F.struct(*PATIENT_KEY)).alias("least"),
        F.count("*").alias("records"),
        F.count_distinct("tenant_id").alias("tenants"),
    )
    records = valid.select(*PATIENT_KEY).distinct()
    return records.join(linked, PATIENT_KEY, "left").select(
        *PATIENT_KEY,
        F.coalesce("least.tenant_id", "tenant_id").alias("person_tenant_id"),
        F.coalesce("least.mrn", "mrn").alias("person_mrn"),
        F.coalesce("records", F.lit(1)).alias("record_count"),
        F.coalesce("tenants", F.lit(1)).alias("tenant_count"),
    )
