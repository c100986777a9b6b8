"""Test benchmark decontamination against brute-force and SQL reference implementations."""

import re
from collections import Counter
from functools import partial

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from wardlake.llm import decontamination, queries
from wardlake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from wardlake.llm.expected import BENCHMARK_OVERLAP_SQL
from wardlake.llm.frames import store
from wardlake.operators.joins import as_lookup
from wardlake.session import overridden
from wardlake.sources.frames import create_local_dataframe


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id long, text string")
    )


def words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        ngram_size = min(len(item := words(item)), 10)
        ngrams = {
            item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1)
        } - {()}
        for i in range(len(doc_words) - ngram_size + 1):
            if doc_words[i : i + ngram_size] in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def test_contamination_matches_brute_force(spark):
    question = generate_text("question", 30)
    items = [
        (2, question),
        (10, generate_text("question", 12)),
        (10, "École DU soir"),
        (3, "one"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "no id"),
        (6, generate_text("question", 5).split(" ", 3)[3]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("question", 9),
        generate_text("question", 10).upper().replace(" ", "_\n"),
        f"{question} {question} gap {question}",
        "École du soir, école du soir; no ID",
        f"{generate_text('long', 50_000)} {question}",
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    rows = (
        find_contamination(docs, make_benchmark_df(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    actual = [(row.n_words, row.n_hit, row["items"], row.contaminated) for row in rows]
    assert actual == [brute_force_contamination(text, items) for text in texts]
    assert_conflicting_columns_preserved(rows)


def test_removes_contaminated_spans_or_documents(spark):
    texts = [
        "> Keep, TWO words! this: two-words",
        "two words",
        "two words",
        "clean",
        None,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None, 1, 1, 1, None])
    )
    benchmark_df = make_benchmark_df(spark, [(0, "two words")])

    redacted_rows = remove_contaminated_spans(docs, benchmark_df).collect()
    clean_rows = drop_contaminated(docs, benchmark_df).collect()
    assert Counter(row.text for row in redacted_rows) == Counter(
        ["> Keep, this: ", "", "", "clean", None]
    )
    assert Counter(row[:2] for row in clean_rows) == Counter(
        [(1, "clean"), (None, None)]
    )
    assert_conflicting_columns_preserved(redacted_rows + clean_rows)


@pytest.mark.parametrize("max_bytes, is_shuffled", [(10_000, False), (0, True)])
def test_shuffles_corpus_only_when_hits_exceed_broadcast_limit(
    spark, monkeypatch, max_bytes, is_shuffled
):
    monkeypatch.setattr(
        decontamination, "as_lookup", partial(as_lookup, max_bytes=max_bytes)
    )
    docs = make_documents_df(spark, ["two words", "clean"])
    benchmark_df = make_benchmark_df(spark, [(0, "two words")])
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clean_df = drop_contaminated(docs, benchmark_df)
        assert (
            "Exchange hashpartitioning" in get_physical_plan(clean_df)
        ) == is_shuffled
        assert [row.text for row in clean_df.collect()] == ["clean"]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(0, "a")])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])


def test_query_matches_sql_and_uses_broadcast_join_without_python_udfs(
    spark, data_root, monkeypatch
):
    plans, sf_dir = [], str(data_root / "sf0.001")

    def record_plan_and_store(df):
        plans.append(get_physical_plan(df))
        return store(df)

    monkeypatch.setattr(decontamination, "store", record_plan_and_store)
    result = queries.benchmark_overlap(spark, sf_dir)
    assert_matches_sql(result, BENCHMARK_OVERLAP_SQL, sf_dir)
    assert re.search(r"BroadcastHashJoin \[hash.*LeftSemi", plans[-1])
    assert not re.search(r"Filter .*slice\(", plans[-1])
    assert not re.search(
        "Python|Arrow|Pandas", "".join(plans) + get_physical_plan(result)
    )
