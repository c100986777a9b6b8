"""Diagnosis frequencies, admit-to-discharge transitions and co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import diagnosis_category, is_non_empty
from wardlake.operators.dedup import top_per_key
from wardlake.operators.joins import as_lookup, with_group_totals
from wardlake.schemas import PATIENT_KEY
from wardlake.sources.scratch import materialize

_ADMIT_CODE = "admit_diagnosis_code"
_DISCHARGE_CODE = "discharge_diagnosis_code"


def get_top_diagnoses(valid: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top discharge codes per tenant and admit year, with their share of coded stays."""
    year_key = ["tenant_id", "admit_year"]
    code_counts = (
        valid.where(is_non_empty(_DISCHARGE_CODE))
        .groupBy(
            "tenant_id", F.year("admit_datetime").alias("admit_year"), _DISCHARGE_CODE
        )
        .agg(F.count("*").alias("admission_count"))
    )
    order_by = [F.desc("admission_count"), _DISCHARGE_CODE]
    top = top_per_key(
        _with_share(code_counts, year_key), year_key, order_by, top_n, "position"
    )
    return top.select(
        *year_key, "position", _DISCHARGE_CODE, "admission_count", "share"
    )


def shifts(valid: DataFrame) -> DataFrame:
    """Compute the count and share of transitions from each admit to each discharge category."""
    transitions = (
        valid.where(is_non_empty(_ADMIT_CODE) & is_non_empty(_DISCHARGE_CODE))
        .groupBy(
            diagnosis_category(_ADMIT_CODE).alias("admit_category"),
            diagnosis_category(_DISCHARGE_CODE).alias("discharge_category"),
        )
        .agg(
            F.count("*").alias("admission_count"),
            F.count_if(F.col(_ADMIT_CODE) == F.col(_DISCHARGE_CODE)).alias(
                "same_code_count"
            ),
        )
    )
    return _with_share(transitions, ["admit_category"])


def compute_cooccurrence(valid: DataFrame, min_patients: int = 5) -> DataFrame:
    """Return the discharge category pairs shared by at least `min_patients`, with their `lift`.

    Each patient is reduced to a set of categories, which the ICD-10 format limits to 9,360
    regardless of the number of stays. Identical sets are exploded into pairs once. The largest
    sets, caused by placeholder MRNs, are not exploded at all: they have too few patients to reach
    `min_patients` on their own, so they only add to the counts of pairs found in other sets.
    """
    category = diagnosis_category(_DISCHARGE_CODE)
    categories = F.sort_array(F.collect_set(category)).alias("categories")
    per_patient = (
        valid.where(is_non_empty(_DISCHARGE_CODE)).groupBy(*PATIENT_KEY).agg(categories)
    )
    category_sets = materialize(per_patient.groupBy("categories").count())

    set_size = F.size("categories")
    is_outlier = (F.col("count") == 1) & (
        set_size > _nth_largest_size(category_sets, min_patients)
    )
    support = category_sets.withColumn(
        "largest", F.when(is_outlier, F.sha2(F.to_json("categories"), 256))
    )
    support = support.select(
        F.explode("categories").alias("category"), "count", "largest"
    )
    support = support.groupBy("category").agg(
        F.sum("count").alias("n"), F.collect_list("largest")
    )
    frequent_categories = as_lookup(support.where(F.col("n") >= min_patients))

    outlier_count = F.size(F.array_intersect("largest_a", "largest_b"))
    pairs = (
        _count_category_pairs(category_sets.where(~is_outlier))
        .join(
            frequent_categories.toDF("category_a", "patients_a", "largest_a"),
            "category_a",
        )
        .join(
            frequent_categories.toDF("category_b", "patients_b", "largest_b"),
            "category_b",
        )
        .withColumn("patient_count", F.col("count") + outlier_count)
        .where(F.col("patient_count") >= min_patients)
    )
    total_patients = category_sets.agg(F.sum("count")).scalar()
    marginal_product = F.col("patients_a").cast("double") * F.col("patients_b")
    lift = F.col("patient_count").cast("double") * total_patients / marginal_product
    return pairs.select(
        "category_a",
        "category_b",
        "patient_count",
        "patients_a",
        "patients_b",
        lift.alias("lift"),
    )


def _nth_largest_size(category_sets: DataFrame, n: int) -> int:
    """Return the size of the `n`th largest set, or 0 if there are fewer than `n` sets."""
    sizes = category_sets.select(F.size("categories").alias("size"))
    largest = sizes.orderBy(F.desc("size")).take(n)
    return largest[-1].size if len(largest) == n else 0


def _count_category_pairs(category_sets: DataFrame) -> DataFrame:
    """Count patients per category pair. A shuffle first spreads each set over many tasks."""
    remaining_categories = F.slice(
        "categories", F.col("place") + 2, F.size("categories")
    )
    return (
        category_sets.select(
            "*", F.posexplode("categories").alias("place", "category_a")
        )
        .groupBy("category_a", remaining_categories.alias("following"))
        .agg(F.sum("count").alias("count"))
        .withColumn("category_b", F.explode("following"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("count"))
    )


def _with_share(counts: DataFrame, group_key: list[str]) -> DataFrame:
    with_totals = with_group_totals(
        counts, group_key, F.sum("admission_count").alias("total")
    )
    return with_totals.withColumn(
        "share", F.col("admission_count") / F.col("total")
    ).drop("total")
