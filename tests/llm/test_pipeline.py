"""Test the corpus pipeline end to end on synthetic documents. The "toxic" word is made up."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_tokens import load_reference_tokenizer
from wardlake.sources.frames import create_local_dataframe

QUESTION = generate_text("question", 20)


def write_tables(spark, sf_dir, texts_by_id):
    docs = make_documents_df(spark, list(texts_by_id.values()), texts_by_id)
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )
    docs.write.parquet(f"{sf_dir}/documents.parquet")
    labels_df = docs.selectExpr(
        "doc_id", "1 AS quality", "int(contains(text, 'q0x')) AS toxic"
    )
    labels_df.where("doc_id >= 100").write.parquet(f"{sf_dir}/labels.parquet")
    benchmark_df = create_local_dataframe(
        spark, [(0, QUESTION)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.dtypes


def test_removes_only_toxic_duplicate_and_contaminated_content(
    spark, tmp_path, monkeypatch
):
    passage = generate_text("passage", 51)
    original = generate_text("original", 900)
    clean_texts = {
        **dict(enumerate(EDGE_CASE_TEXTS, 20)),
        **{n: generate_text(n, 30) for n in range(130, 200)},
    }
    texts_by_id = {
        1: original,
        2: original,
        3: replace_random_words(original, 0, 5),
        4: f"{generate_text(4, 40)}<{passage}>one",
        5: f"{generate_text(5, 40)}[{passage}]two",
        6: f"{generate_text(6, 40)} {QUESTION.upper()}",
        **{n: f"{generate_text(n, 30)} q0x" for n in [7, *range(100, 130)]},
        **clean_texts,
    }
    input_schema = write_tables(spark, tmp_path, texts_by_id)
    stage_schemas = []

    def record_input_schema(stage):
        return lambda spark, docs, sf_dir: stage_schemas.append(docs.dtypes) or stage(
            spark, docs, sf_dir
        )

    stages = [
        (name, record_input_schema(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect()
    assert stage_schemas == [input_schema] * 5
    count_gapless_sequences(pieces, 1024)

    token_ids_by_doc = defaultdict(list)
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    for piece in pieces:
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    actual = {
        doc_id: tokenizer.decode(token_ids[:-1], False)
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    expected = {
        1: original,
        4: f"{generate_text(4, 40)}<>one",
        5: f"{generate_text(5, 40)}[]two",
        **clean_texts,
    }
    assert actual == {doc_id: text or "" for doc_id, text in expected.items()}


def test_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
