"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous stage and reads its other inputs (`labels` and
`benchmark`) from `sf_dir`. Intermediate results are materialized as Parquet in shared storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import queries
from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.frames import store
from wardlake.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from wardlake.llm.packing import assign_pieces_to_sequences
from wardlake.llm.repeats import remove_repeats
from wardlake.llm.toxicity import drop_flagged
from wardlake.sources import scratch

# Fifty words exceed this threshold even if they are short; a single sentence rarely does.
MIN_REPEAT_BYTES = 250


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier chain on the labelled documents and drop documents flagged as toxic."""
    return drop_flagged(docs, queries.fit_toxicity_chain(docs, sf_dir), ["toxic"])


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated passages and drop documents that become empty."""
    return remove_repeats(docs, MIN_REPEAT_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and assign each piece to a training sequence."""
    return assign_pieces_to_sequences(
        queries.training_pieces(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


@scratch.scope()
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed pieces."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        with scratch.scope():
            result = scratch.promote_to_parent_scope(store(stage(spark, docs, sf_dir)))
        if stage_index:
            scratch.release(docs)
        docs = result
    return scratch.promote_to_parent_scope(docs)
