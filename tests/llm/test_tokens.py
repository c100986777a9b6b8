"""Tests for tokenization, entropy-coded token files and the separator scan."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wardlake.llm import queries, tokenizing
from wardlake.llm.rans import CorruptDataError, FrequencyTable
from wardlake.llm.token_counts import count_tokens
from wardlake.llm.token_store import FREQUENCY_TABLE_FILE, read_tokens, write_tokens
from wardlake.llm.tokenizing import Vocabulary

TEXT_FRAGMENTS = [*"  \n\t\r\x1c\x85\xa0\u2003\u3000\u0301aBé漢1.'\x01\x02"]
TEXT_FRAGMENTS += ["'s", "'l", "l,", "<|endoftext|>", "Σ"]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_with_vocabulary(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, "word_bpe_49k.json", 2)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("parse_special_tokens", [True, False])
def test_per_word_encoding_matches_full_text_encoding(
    spark, name, parse_special_tokens
):
    vocabulary = Vocabulary.load(
        spark, name, 2, parse_special_tokens=parse_special_tokens
    )
    tokenizer = load_reference_tokenizer(name)
    tokenizer.encode_special_tokens = not parse_special_tokens

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    @example(["\n\n", "a", "\n\n<|endoftext|>"])
    def assert_matches_reference(texts):
        assert encode_with_vocabulary(vocabulary, texts) == [
            encode_with_reference(tokenizer, text) for text in texts
        ]

    assert_matches_reference()


def test_latin_character_encoding_matches_reference(vocabulary):
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    texts = [f"{c} A{c}b\n{c}{c} x{c}\u030c {c}\n" for c in map(chr, range(0x250))]
    assert encode_with_vocabulary(vocabulary, texts) == [
        encode_with_reference(tokenizer, text) for text in texts
    ]


def test_full_word_cache_preserves_ids_and_stays_bounded(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 100)
    monkeypatch.setattr(tokenizing, "_CACHE_CHUNKS", 2)
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    for text in [generate_text(seed % 7, 40) for seed in range(20)] + [""]:
        assert encode_with_vocabulary(vocabulary, [text]) == [
            encode_with_reference(tokenizer, text)
        ]
    assert (
        len(tokenizing._create_encoder(vocabulary.definition.value, True).known) <= 140
    )


def test_context_dependent_tokenizer_falls_back_to_full_text(spark, tmp_path):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    vocabulary = Vocabulary.load(spark, "prefixed.json", 2, folder=str(tmp_path))
    assert encode_with_vocabulary(vocabulary, ["a\nb", ""]) == [
        encode_with_reference(tokenizer, "a\nb"),
        [2],
    ]


@pytest.mark.parametrize("count", [0, 1, 1023, 1025, 200_003])
@pytest.mark.parametrize("symbols", [1, 2, 70_000])
def test_rans_round_trips_and_compresses_near_entropy(count, symbols):
    data = (np.random.default_rng(0).zipf(1.3, count) % symbols).astype(np.uint32)
    counts = np.bincount(data, minlength=symbols)
    table = FrequencyTable.from_bytes(FrequencyTable.from_counts(counts).to_bytes())
    states, words = table.encode(data)
    assert table.decode(states, words, count).tolist() == data.tolist()
    entropy_bytes = -np.log2(counts[data] / max(count, 1)).sum() / 8
    assert words.nbytes <= 1.01 * entropy_bytes


def test_rans_rejects_unknown_symbols_and_truncated_data():
    table = FrequencyTable.from_counts(np.array([1, 1, 0]))
    with pytest.raises(ValueError, match="no frequency"):
        table.encode(np.array([2]))
    states, words = table.encode(np.arange(500) % 2)
    with pytest.raises(CorruptDataError):
        table.decode(states, words[:-1], 500)


def test_token_files_store_all_rows_in_doc_id_order(spark, vocabulary, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 20_000),
        *[generate_text(n, n) for n in range(80)],
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(50, 50 - len(texts) + 3, -1), 99, 99]
    output_dir = str(tmp_path / "a b%20[1]")
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    docs_df = with_conflicting_columns(make_documents_df(spark, texts, doc_ids))
    tokens_written = write_tokens(
        docs_df, vocabulary, output_dir, block_tokens=200, shard_tokens=700
    )

    sorted_docs = sorted(
        zip(doc_ids, texts), key=lambda row: (row[0] is not None, row[0])
    )
    tokens = [encode_with_reference(tokenizer, text) for _, text in sorted_docs]
    offsets = list(accumulate(map(len, tokens), initial=0))
    rows = read_tokens(spark, output_dir).orderBy("start").collect()
    assert [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in rows] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(sorted_docs, offsets, tokens)
    ]
    assert (
        tokens_written == offsets[-1] and len(list(Path(output_dir).glob("*.rans"))) > 5
    )
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, vocabulary, output_dir)


def test_read_tokens_detects_corruption(spark, vocabulary, tmp_path):
    write_tokens(
        make_documents_df(spark, [generate_text(0, 200)]), vocabulary, str(tmp_path)
    )
    (shard,) = tmp_path.glob("*.rans")
    original = shard.read_bytes()
    table_path = tmp_path / FREQUENCY_TABLE_FILE
    # The files are corrupted on purpose.
    for offset, message in [
        (40, "fails its checksum"),
        (-30, "checkpoints"),
        (-2, "trailer"),
    ]:
        shard.write_bytes(
            original[:offset] + bytes([original[offset] ^ 1]) + original[offset + 1 :]
        )
        with pytest.raises(PySparkException, match=message):
            read_tokens(spark, str(tmp_path)).collect()
    shard.write_bytes(original)
    table_path.write_bytes(
        np.frombuffer(table_path.read_bytes(), "<u4")[::-1].tobytes()
    )
    with pytest.raises(PySparkException, match="another frequency table"):
        read_tokens(spark, str(tmp_path)).collect()


def test_empty_table_round_trips(spark, vocabulary, tmp_path):
    assert write_tokens(make_documents_df(spark, []), vocabulary, str(tmp_path)) == 0
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_stored_tokens_query(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    docs = queries.read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    tokens = [
        np.array(encode_with_reference(tokenizer, doc.text), "<u4") for doc in docs
    ]
    offsets = accumulate(map(len, tokens), initial=0)
    assert sorted(map(tuple, queries.stored_tokens(spark, data_dir).collect())) == [
        (doc.doc_id, start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, offsets, tokens)
    ]


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 10_000)]
)
def test_separator_scan_handles_documents_spanning_blocks(
    spark, tmp_path, id_type, block_tokens
):
    # The separator's bytes, 0x0101, also appear across the boundary between the two other IDs.
    separator_id = 0x0101
    filler_ids = [0x0100, 0x0001]
    lengths_by_file = {
        "a.bin": [1, 1, 7, 5, 14, 1, 300, 2],
        "deep/b c.bin": [7, 30],
        "open.bin": [20],
    }
    expected = []
    for name, lengths in lengths_by_file.items():
        ids = [
            token
            for length in lengths
            for token in [*(filler_ids * length)[: length - 1], separator_id]
        ]
        ids[-1] = separator_id if name == "a.bin" else filler_ids[0]
        (tmp_path / name).parent.mkdir(exist_ok=True)
        np.array(ids, id_type).tofile(tmp_path / name)
        for ordinal, (start, length) in enumerate(
            zip(accumulate(lengths, initial=0), lengths)
        ):
            uri = (tmp_path / name).as_uri().removeprefix("file://")
            expected.append(
                (uri, ordinal, start, length, ids[start + length - 1] == separator_id)
            )
    (tmp_path / "empty.bin").touch()
    (tmp_path / "notes.txt").write_text("odd")

    counts_df = count_tokens(
        spark, str(tmp_path), separator_id, id_type=id_type, block_tokens=block_tokens
    )
    rows = [
        ("/" + row.file.removeprefix("file:").lstrip("/"), *row[1:])
        for row in counts_df.collect()
    ]
    assert sorted(rows) == sorted(expected)


def test_separator_scan_handles_empty_directory_and_rejects_truncated_file(
    spark, tmp_path
):
    assert count_tokens(spark, str(tmp_path), 0).collect() == []
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="ends within an id"):
        count_tokens(spark, str(tmp_path), 0)
