"""Map tenant-specific category values to a shared vocabulary.

No reference dictionary is needed. The shared categories are the terms that are common across
tenants. Every other term is matched to one of them by string similarity, falling back to the
feature statistics of the stays that use it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import normalize_category, is_non_empty, strip_note
from wardlake.functions.times import age_in_years
from wardlake.operators.joins import as_lookup, join_lookup, with_group_totals
from wardlake.schemas import CATEGORY_COLUMNS
from wardlake.sources.scratch import materialize

# A shared category covers at least MIN_STAY_SHARE of a column's stays, so there are at most 1,000.
# Its tenant count must also exceed MIN_TENANT_SHARE of that of the most widely used term.
MIN_STAY_SHARE = 0.001
MIN_TENANT_SHARE = 0.5

MIN_SPELLING_SCORE = 0.75

# A term matches a category by usage if its features' squared z-scores sum to less than this
# chi-squared threshold (p ~ 0.001). Samples below the minimum stay count would match anything.
_MAX_USAGE_DISTANCE = 18.5
_MIN_USAGE_STAYS = 50

_USAGE_FEATURES = ["log_days", "age", "at_night", "on_weekend"]


def build_category_mapping(valid_df: DataFrame) -> DataFrame:
    """Return the `shared_category` for every value that a tenant uses in a category column.

    `method` records the match type: `wording` for the same normalized term, `spelling` for an
    abbreviation or typo, `usage` for similar stays, or `unmatched`, with a null category.
    """
    occurrences_df = _extract_category_values(valid_df)
    value_stats_df = occurrences_df.groupBy("tenant_id", "column_name", "value").agg(
        F.count("*").alias("stay_count"), *map(_moments, _USAGE_FEATURES)
    )
    value_stats_df = materialize(
        value_stats_df.withColumn("term", normalize_category("value"))
    )
    matches_df = join_lookup(
        value_stats_df,
        _match_terms(_summarize_terms(value_stats_df)),
        ["column_name", "term"],
    )
    return matches_df.select(
        "tenant_id", "column_name", "value", "shared_category", "method", "stay_count"
    )


def harmonize(valid_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace tenant-specific values with shared categories, leaving unmatched values unchanged."""
    join_keys = ["tenant_id", "column_name", "value"]
    replacements_df = as_lookup(
        mapping_df.where("value <> shared_category").select(
            *join_keys, "shared_category"
        )
    )
    harmonized_df = valid_df
    for column in CATEGORY_COLUMNS:
        harmonized_df = (
            harmonized_df.withColumns(
                {"column_name": F.lit(column), "value": F.col(column)}
            )
            .join(replacements_df, join_keys, "left")
            .withColumn(column, F.coalesce("shared_category", column))
            .select(*valid_df.columns)
        )
    return harmonized_df


def _extract_category_values(valid_df: DataFrame) -> DataFrame:
    admit_date = F.to_date("admit_datetime")
    stay_days = F.col("length_of_stay_days")
    features = {
        "log_days": F.log1p(F.when(stay_days >= 0, stay_days)),
        "age": age_in_years("date_of_birth", admit_date),
        "at_night": ~F.hour("admit_datetime").between(7, 18),
        "on_weekend": F.weekday(admit_date) >= 5,
    }
    features_df = valid_df.withColumns(
        {name: features[name].cast("double") for name in _USAGE_FEATURES}
    )
    occurrences_df = features_df.unpivot(
        ["tenant_id", *_USAGE_FEATURES], CATEGORY_COLUMNS, "column_name", "value"
    )
    return occurrences_df.where(is_non_empty("value"))


def _moments(trait: str) -> Column:
    value = F.col(trait)
    sums = {
        "count": F.count(value),
        "sum": F.sum(value),
        "squares": F.sum(value * value),
    }
    return F.struct(*[total.alias(name) for name, total in sums.items()]).alias(trait)


def _summarize_terms(value_stats_df: DataFrame) -> DataFrame:
    """Return each term's most common wording (`label`), feature statistics and `is_shared` flag."""

    def summarize_feature(trait: str) -> Column:
        count, total, sum_squares = (
            F.sum(f"{trait}.{stat}") for stat in ("count", "sum", "squares")
        )
        mean = F.try_divide(total, count)
        variance = F.try_divide(sum_squares, count) - mean * mean
        sampling_variance = F.try_divide(variance, count)
        return F.struct(mean.alias("mean"), sampling_variance.alias("noise")).alias(
            trait
        )

    terms_df = (
        value_stats_df.withColumn("label", F.trim(strip_note("value")))
        .groupBy("column_name", "term")
        .agg(
            F.max(F.struct("stay_count", "label"))["label"].alias("label"),
            F.sum("stay_count").alias("stays"),
            F.count_distinct("tenant_id").alias("tenants"),
            *map(summarize_feature, _USAGE_FEATURES),
        )
    )
    totals = [F.sum("stays").alias("all_stays"), F.max("tenants").alias("most_tenants")]
    is_frequent = F.col("stays") >= MIN_STAY_SHARE * F.col("all_stays")
    is_widespread = F.col("tenants") > MIN_TENANT_SHARE * F.col("most_tenants")
    with_totals_df = with_group_totals(terms_df, ["column_name"], *totals)
    return with_totals_df.withColumn(
        "is_shared", is_non_empty("term") & is_frequent & is_widespread
    )


def _match_terms(terms_df: DataFrame) -> DataFrame:
    category = F.struct("term", "label", *_USAGE_FEATURES)
    shared_by_column = terms_df.where("is_shared").groupBy("column_name")
    vocabularies_df = shared_by_column.agg(F.collect_list(category).alias("vocabulary"))

    def score_candidate(candidate: Column) -> Column:
        return F.struct(
            _spelling_score(F.col("term"), candidate["term"]).alias("spelling"),
            (-_usage_distance(candidate)).alias("usage"),
            candidate["label"].alias("label"),
        )

    best_match = F.array_max("ratings")
    usage_matches = F.filter(
        "ratings", lambda score: score["usage"] > -_MAX_USAGE_DISTANCE
    )
    has_reliable_usage_match = (F.col("stays") >= _MIN_USAGE_STAYS) & (
        F.size(usage_matches) == 1
    )
    labels_by_method = {
        "wording": F.when(F.col("is_shared"), F.col("label")),
        "spelling": F.when(
            best_match["spelling"] >= MIN_SPELLING_SCORE, best_match["label"]
        ),
        "usage": F.when(has_reliable_usage_match, usage_matches[0]["label"]),
    }
    methods = [
        F.when(label.isNotNull(), method) for method, label in labels_by_method.items()
    ]
    return (
        join_lookup(terms_df, vocabularies_df, ["column_name"], "left")
        .withColumn("ratings", F.transform("vocabulary", score_candidate))
        .select(
            "column_name",
            "term",
            F.coalesce(*labels_by_method.values()).alias("shared_category"),
            F.coalesce(*methods, F.lit("unmatched")).alias("method"),
        )
    )


def _spelling_score(term: Column, shared_term: Column) -> Column:
    """Score `term` from 0 to 1 as a typo, abbreviation or suffix of `shared_term`."""
    edit_similarity = 1 - F.levenshtein(term, shared_term) / F.greatest(
        F.length(term), F.length(shared_term)
    )
    subsequence_pattern = F.regexp_replace(term, "(.)", "$1%")
    abbreviation_score = F.when(shared_term.startswith(term), 0.9).when(
        F.like(shared_term, subsequence_pattern), 0.8
    )
    suffix_score = F.when(
        shared_term.endswith(F.substr(term, F.lit(2))), MIN_SPELLING_SCORE
    )
    length = F.length(term)
    return F.greatest(
        edit_similarity,
        F.when(length >= 2, abbreviation_score),
        F.when(length >= 4, suffix_score),
    )


def _usage_distance(candidate: Column) -> Column:
    def squared_z_score(trait: str) -> Column:
        term_stats = F.col(trait)
        candidate_stats = candidate[trait]
        variance = F.greatest(
            term_stats["noise"] + candidate_stats["noise"], F.lit(1e-9)
        )
        return F.coalesce(
            (term_stats["mean"] - candidate_stats["mean"]) ** 2 / variance, F.lit(0.0)
        )

    return sum(map(squared_z_score, _USAGE_FEATURES))
