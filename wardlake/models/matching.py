"""Unsupervised probabilistic record linkage for patient records that may contain errors.

Implements the Fellegi-Sunter model, comparing record pairs field by field. Agreement rates for
non-matches (u-probabilities) come from value frequencies and random pairs; those for matches
(m-probabilities) are estimated by expectation maximisation. Agreement on a rare name is therefore
strong evidence, while agreement on a placeholder carries no weight.

Identities are compared within blocks that agree on two of their three fields. Small blocks are
compared exhaustively and used for training. In large blocks, the model first prunes identities that
cannot reach `REVIEW_PROBABILITY` even in the best case, and all remaining pairs are compared. Match
odds fall at least quadratically with block size, so hot blocks are pruned entirely.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wardlake.functions.text import normalize_text
from wardlake.operators.components import connected_components
from wardlake.operators.edit_distance import find_similar_texts
from wardlake.operators.joins import as_lookup, join_lookup
from wardlake.plans import patients
from wardlake.plans.patients import IDENTITY_COLUMNS
from wardlake.schemas import PATIENT_KEY
from wardlake.sources.scratch import materialize

MATCH_FIELDS = [*IDENTITY_COLUMNS, "gender"]
AGREEMENT_LEVELS = ("same", "close", "different")

# Every pair in a block with at least this match probability is scored.
REVIEW_PROBABILITY = 0.05

_MAX_NAME_EDITS = 2
_MAX_BIRTH_ERROR_DAYS = 366
_SMALL_BLOCK = 8
_RECORDS_PER_BUCKET = 1_000
_EM_ITERATIONS = 50


@dataclass(frozen=True)
class MatchModel:
    """The `prior` match probability and the m-probabilities (`shares`) per field and level."""

    prior: float
    shares: dict[str, dict[str, float]]

    def probability(self) -> Column:
        """Compute a pair's match probability from its agreement levels and `log_chance`."""
        log_likelihood = sum(
            _log_share(field, self.shares[field]) for field in MATCH_FIELDS
        )
        log_odds = (
            math.log(self.prior / (1 - self.prior))
            + log_likelihood
            - F.col("log_chance")
        )
        return 1 / (1 + F.exp(-log_odds))


def score_links(valid: DataFrame) -> tuple[DataFrame, MatchModel]:
    """Return the scored candidate pairs and the fitted model.

    Each pair of records `a` and `b` has an agreement level per field and a `match_probability`.
    """
    records_df = materialize(_build_record_profiles(valid))
    record_count = records_df.count()
    non_match_model = _Chances.measure(records_df, record_count)
    representative = F.min(F.struct("record", "gender")).alias("least")
    groups_df = materialize(
        records_df.groupBy(*IDENTITY_COLUMNS).agg(
            representative, F.count("*").alias("records")
        )
    )
    identities_df = groups_df.select(*IDENTITY_COLUMNS, "least.*", "records")
    blocks_df = _assign_blocks(identities_df)

    # Links are transitive, so each exact duplicate only needs a link to its representative record.
    shared_identities_df = identities_df.where("records > 1").select(
        *IDENTITY_COLUMNS, _profile_struct().alias("b")
    )
    duplicates_df = join_lookup(
        records_df, shared_identities_df, IDENTITY_COLUMNS
    ).where("record <> b.record")
    exact_pairs_df = duplicates_df.select(_profile_struct().alias("a"), "b")
    similar_pairs_df = materialize(
        exact_pairs_df.union(_find_similar_name_pairs(identities_df)).withColumn(
            "rivals", F.lit(1)
        )
    )
    small_block_pairs_df = _filter_by_block_level(
        blocks_df.withColumn("b", F.explode("partners"))
    )
    training_pairs_df = materialize(
        _deduplicate_pairs(similar_pairs_df.union(small_block_pairs_df))
    )

    # Safe to collect: there are few combinations of agreement levels and rounded `log_chance`,
    # regardless of the number of pairs.
    rounded_log_chance = F.round("log_chance").alias("log_chance")
    patterns_df = (
        non_match_model.attach(_compare_fields(training_pairs_df))
        .groupBy(*MATCH_FIELDS, rounded_log_chance)
        .count()
    )
    model = _fit_match_model(
        patterns_df.collect(), pair_count=math.comb(record_count, 2)
    )

    large_blocks_df = blocks_df.where(F.col("size") > _SMALL_BLOCK).drop("partners")
    large_block_pairs_df = _generate_block_pairs(
        _hopeful(large_blocks_df, non_match_model, model)
    )
    compared_df = non_match_model.attach(
        _compare_fields(
            _deduplicate_pairs(training_pairs_df.union(large_block_pairs_df))
        )
    )
    record_keys = [F.col(f"{side}.record").alias(side) for side in "ab"]
    return (
        compared_df.select(
            *record_keys, *MATCH_FIELDS, model.probability().alias("match_probability")
        ),
        model,
    )


def resolve_persons(
    valid: DataFrame, links_df: DataFrame, min_probability: float = 0.8
) -> DataFrame:
    """Assign each record to a person, with the `match_probability` of its best accepted link."""
    accepted_df = links_df.where(F.col("match_probability") >= min_probability)
    best_scores_df = (
        accepted_df.select(F.inline(F.array("a", "b")), "match_probability")
        .groupBy(*PATIENT_KEY)
        .agg(F.max("match_probability").alias("match_probability"))
    )
    resolved_df = patients.assign_person_ids(valid, connected_components(accepted_df))
    return resolved_df.join(best_scores_df, PATIENT_KEY, "left")


def _build_record_profiles(valid: DataFrame) -> DataFrame:
    """Return each record's most frequent identity, as some stays carry another person's details."""

    def normalize_name(column: str) -> Column:
        return normalize_text(F.regexp_replace(column, r'(?s)(?:,| ").*', ""))

    gender = F.nullif("gender", F.lit(patients.UNKNOWN_GENDER))
    variants_df = (
        patients.with_identity(valid)
        .withColumns(
            {
                "first_name": normalize_name("first_name"),
                "last_name": normalize_name("last_name"),
            }
        )
        .groupBy(*PATIENT_KEY, *IDENTITY_COLUMNS)
        .agg(
            F.struct(F.count("*"), F.max("admit_datetime")).alias("support"),
            F.max_by(gender, F.when(gender.isNotNull(), F.col("admit_datetime"))).alias(
                "gender"
            ),
        )
    )
    profiles_df = variants_df.groupBy(*PATIENT_KEY).agg(
        F.max_by(F.struct(*MATCH_FIELDS), "support").alias("of")
    )
    return profiles_df.select(F.struct(*PATIENT_KEY).alias("record"), "of.*")


def _assign_blocks(identities_df: DataFrame) -> DataFrame:
    """Return one row per identity `a` and non-singleton `block`, with the block's `size`.

    A block's members agree on all but one `field`, and the block targets pairs with a given
    agreement `level` on that field. `rivals` counts the equally plausible match candidates.
    In a small block, `partners` lists the members that sort after `a`.

    Identities are shuffled once per field. They are distinct, so however many records share a
    placeholder, a block has at most one member for each value of its field.
    """

    def build_subkey(level: str, period: Column) -> Column:
        return F.struct(
            F.lit(level).alias("level"), period.cast("long").alias("period")
        )

    def build_field_blocks(field: str) -> DataFrame:
        blocking_columns = [name for name in IDENTITY_COLUMNS if name != field]
        subkeys = [build_subkey("different", F.lit(0))]
        if field == "date_of_birth":
            # Two close birth dates fall in the same period or in adjacent periods.
            period = F.floor(F.unix_date(field) / _MAX_BIRTH_ERROR_DAYS)
            subkeys += [build_subkey("close", period + offset) for offset in (0, 1)]
        size = F.col("size")
        block_window = Window.partitionBy(*blocking_columns, "level", "period")
        blocking_values = F.array(
            *[F.col(name).cast("string") for name in blocking_columns]
        ).alias("others")
        return (
            identities_df.repartition(*blocking_columns)
            .select("record", *MATCH_FIELDS, F.inline(F.array(*subkeys)))
            .withColumn("size", F.count("*").over(block_window))
            .where(size > 1)
            .withColumn(
                "few",
                F.collect_list(F.when(size <= _SMALL_BLOCK, _profile_struct())).over(
                    block_window
                ),
            )
            .select(
                _profile_struct().alias("a"),
                F.struct(
                    F.lit(field).alias("field"), "level", blocking_values, "period"
                ).alias("block"),
                size,
                F.when(F.col("level") == "close", 1)
                .otherwise(size - 1)
                .alias("rivals"),
                F.filter("few", lambda other: other["record"] > F.col("record")).alias(
                    "partners"
                ),
            )
        )

    return materialize(
        reduce(DataFrame.union, map(build_field_blocks, IDENTITY_COLUMNS))
    )


def _hopeful(
    blocks_df: DataFrame, non_match_model: "_Chances", model: MatchModel
) -> DataFrame:
    """Keep block members that could reach `REVIEW_PROBABILITY` at some gender agreement level."""
    levels = {
        field: F.when(F.col("block.field") == field, F.col("block.level")).otherwise(
            "same"
        )
        for field in IDENTITY_COLUMNS
    }
    scenarios_df = blocks_df.withColumns(levels).withColumn(
        "gender", F.explode(F.lit([*AGREEMENT_LEVELS, None]))
    )
    candidates_df = non_match_model.attach(scenarios_df).where(
        model.probability() >= REVIEW_PROBABILITY
    )
    return materialize(candidates_df.select(*blocks_df.columns).distinct())


def _generate_block_pairs(blocks_df: DataFrame) -> DataFrame:
    right_df = blocks_df.select("block", F.col("a").alias("b"))
    return _filter_by_block_level(
        blocks_df.join(right_df, "block").where("a.record < b.record")
    )


def _filter_by_block_level(pairs_df: DataFrame) -> DataFrame:
    filtered_df = pairs_df.where(
        (F.col("block.level") == "different") | _are_birth_dates_close()
    )
    return filtered_df.select("a", "b", "rivals")


def _deduplicate_pairs(pairs_df: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the minimum `rivals`.

    Only pairs that are close in both name and birth date can have duplicates.
    """
    ordered_pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    may_be_duplicate = _are_birth_dates_close() & (
        F.levenshtein(_full_name("a"), _full_name("b"), _MAX_NAME_EDITS) >= 0
    )
    deduplicated_df = (
        pairs_df.where(may_be_duplicate)
        .groupBy(*ordered_pair)
        .agg(F.min("rivals").alias("rivals"))
    )
    return deduplicated_df.union(
        pairs_df.where(~may_be_duplicate).select(*ordered_pair, "rivals")
    )


def _are_birth_dates_close() -> Column:
    return (
        F.abs(F.datediff("a.date_of_birth", "b.date_of_birth")) <= _MAX_BIRTH_ERROR_DAYS
    )


def _full_name(side: str) -> Column:
    return F.concat_ws("/", f"{side}.first_name", f"{side}.last_name")


def _find_similar_name_pairs(identities_df: DataFrame) -> DataFrame:
    profiles_df = identities_df.select("date_of_birth", _profile_struct().alias("a"))
    names_df = profiles_df.select("date_of_birth", _full_name("a").alias("name"), "a")
    return (
        find_similar_texts(names_df, ["date_of_birth"], "name", _MAX_NAME_EDITS)
        .join(
            names_df.toDF("date_of_birth", "text_a", "a"), ["date_of_birth", "text_a"]
        )
        .join(
            names_df.toDF("date_of_birth", "text_b", "b"), ["date_of_birth", "text_b"]
        )
        .select("a", "b")
    )


def _compare_fields(pairs_df: DataFrame) -> DataFrame:
    """Add each field's agreement level, which is null if either value is null."""

    def get_agreement_level(field: str) -> Column:
        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        if field == "date_of_birth":
            is_close = F.abs(F.datediff(a, b)) <= _MAX_BIRTH_ERROR_DAYS
        else:
            edit_distance = F.levenshtein(a, b, _MAX_NAME_EDITS)
            is_close = edit_distance.between(
                1, F.greatest(F.length(a), F.length(b)) / 4
            )
        return F.when(a == b, "same").when(is_close, "close").when(a != b, "different")

    return pairs_df.withColumns(
        {field: get_agreement_level(field) for field in MATCH_FIELDS}
    )


@dataclass(frozen=True)
class _Chances:
    """Non-match model: value `frequencies` and u-probabilities (`shares`) per field and level."""

    record_count: int
    frequencies: DataFrame
    shares: dict[str, dict[str, float]]

    @classmethod
    def measure(cls, records: DataFrame, record_count: int) -> "_Chances":
        """Count values and estimate u-probabilities by pairing adjacent records in hash order."""
        values_df = records.select(
            *[F.col(field).cast("string") for field in MATCH_FIELDS]
        )
        frequencies_df = (
            values_df.unpivot([], MATCH_FIELDS, "field", "value")
            .groupBy("field", "value")
            .count()
        )

        record_hash = F.xxhash64("record")
        bucket_window = Window.partitionBy(
            F.pmod(record_hash, F.lit(record_count // _RECORDS_PER_BUCKET + 1))
        )
        previous_profile = F.lag(_profile_struct()).over(
            bucket_window.orderBy(record_hash)
        )
        random_pairs_df = records.select(
            _profile_struct().alias("a"), previous_profile.alias("b")
        ).dropna(subset="b")
        patterns = (
            _compare_fields(random_pairs_df).groupBy(*MATCH_FIELDS).count().collect()
        )
        u_probabilities = _level_shares(
            patterns, [pattern["count"] for pattern in patterns]
        )
        return cls(
            record_count, as_lookup(frequencies_df.where("count > 1")), u_probabilities
        )

    def attach(self, compared_df: DataFrame) -> DataFrame:
        """Add `log_chance`, the log probability of the agreement pattern given a non-match."""
        result_df = compared_df.withColumn("log_chance", F.log("rivals"))
        for field in MATCH_FIELDS:
            lookup_columns = {
                "field": F.lit(field),
                "value": F.col(f"a.{field}").cast("string"),
            }
            exact_match_term = F.when(
                F.col(field) == "same", F.log(F.col("count") / self.record_count)
            )
            log_u = exact_match_term.otherwise(_log_share(field, self.shares[field]))
            result_df = (
                result_df.withColumns(lookup_columns)
                .join(self.frequencies, ["field", "value"], "left")
                .select(
                    *compared_df.columns,
                    (F.col("log_chance") + log_u).alias("log_chance"),
                )
            )
        return result_df


def _fit_match_model(patterns: list[Row], pair_count: int) -> MatchModel:
    """Fit the model to agreement pattern counts by EM, treating all other pairs as non-matches."""

    def estimate_matches(pattern: Row, model: MatchModel) -> float:
        m_probabilities = (
            model.shares[field].get(pattern[field], 1.0) for field in MATCH_FIELDS
        )
        p_match = model.prior * math.prod(m_probabilities)
        p_non_match = (1 - model.prior) * math.exp(pattern["log_chance"])
        return pattern["count"] * p_match / (p_match + p_non_match)

    match_counts = [
        pattern["count"] * ("different" not in tuple(pattern)) for pattern in patterns
    ]
    for _ in range(_EM_ITERATIONS):
        model = MatchModel(
            (sum(match_counts) + 1) / (pair_count + 2),
            _level_shares(patterns, match_counts),
        )
        match_counts = [estimate_matches(pattern, model) for pattern in patterns]
    return model


def _level_shares(
    patterns: list[Row], weights: list[float]
) -> dict[str, dict[str, float]]:
    shares = {}
    for field in MATCH_FIELDS:
        level_weights = defaultdict(lambda: 1.0)
        for pattern, weight in zip(patterns, weights):
            level_weights[pattern[field]] += weight
        total_weight = sum(level_weights[level] for level in AGREEMENT_LEVELS)
        shares[field] = {
            level: level_weights[level] / total_weight for level in AGREEMENT_LEVELS
        }
    return shares


def _log_share(field: str, shares: dict[str, float]) -> Column:
    terms = [
        F.when(F.col(field) == level, math.log(share))
        for level, share in shares.items()
    ]
    return F.coalesce(*terms, F.lit(0.0))


def _profile_struct() -> Column:
    return F.struct("record", *MATCH_FIELDS)
