"""Predefined queries that apply each corpus operator to a whole table.

Each query reads from a folder containing `documents`, `labels`, `benchmark`, `embeddings` and
`pages` as `<name>.parquet`. Where an operator outputs text or token ids, the query returns digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.times import utc_now
from wardlake.llm import neighbours, spans, toxicity, warc
from wardlake.llm.decontamination import find_contamination
from wardlake.llm.frames import text_bytes
from wardlake.llm.language import fit_identifier, identify_languages
from wardlake.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from wardlake.llm.packing import split_into_pieces, assign_pieces_to_sequences
from wardlake.llm.repeats import find_repeats
from wardlake.llm.token_store import read_tokens, write_tokens
from wardlake.llm.tokenizing import Vocabulary
from wardlake.sources import scratch

END_ID = 2
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_toxicity_chain(docs: DataFrame, data_dir: str) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the `labels` table: first junk (low quality), then toxic."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    categories = labels.select("doc_id", (F.col("quality") == 0).alias("junk"), "toxic")
    return toxicity.fit_chain(docs, categories, ["junk", "toxic"])


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE into pieces that fit in a training sequence."""
    vocabulary = Vocabulary.load(docs.sparkSession, "byte_bpe_50k.json", END_ID)
    return split_into_pieces(docs, vocabulary, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, and a `toxic` flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, fit_toxicity_chain(docs, data_dir))
    return scored.select(
        "doc_id", (F.col("p_toxic") > 0.5).alias("toxic"), "p_toxic", "p_junk"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write entropy-coded tokens and read back each document's location, length and checksum."""
    folder = scratch.create_scratch_folder(spark, "tokens")
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json", END_ID)
    write_tokens(read_table(spark, data_dir, "documents"), vocabulary, folder)
    return (
        read_tokens(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what removing all repeated 400-byte substrings drops and keeps in each document."""
    with_repeats = find_repeats(read_table(spark, data_dir, "documents"), min_bytes=400)
    return with_repeats.select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        spans.covered_length(F.col("repeat_spans")).alias("n_removed"),
        F.size("repeat_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in benchmark 10-grams, and the items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token training sequences."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents that share 85% of their shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(docs, fit_identifier(docs.where("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, with duplicates as revisits, and read back each page's record."""
    folder = scratch.create_scratch_folder(spark, "archives")
    warc.write_warc(
        read_table(spark, data_dir, "pages"), folder, utc_now(), min_revisit_bytes=100
    )
    return warc.index_pages(warc.read_warc(spark, folder)).drop("url")
