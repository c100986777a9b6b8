"""Convert text to token IDs using a tokenizer file from the `tokenizers` library.

Token IDs are passed between steps as binary values of packed little-endian unsigned integers,
which are much cheaper for Spark to transfer than arrays.
"""

import json
import os
import re
import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from wardlake.llm.arrays import lengths_to_offsets
from wardlake.llm.batches import (
    Columns,
    build_binary_array,
    unpack_binary_array,
    map_chunks,
)
from wardlake.llm.frames import to_valid_text

TEXT_BATCH_BYTES = 8 * 2**20

# Each cache entry (a word and its token IDs) takes about 40 bytes.
_CACHED_WORDS = 2_000_000
_CACHE_CHUNKS = 64
_WORDS_PER_CALL = 256

# Latin-1 letters are already NFC-normalized, and each lowercases to a single character.
_PLAIN_WORD_REGEX = r"\A[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"

# The separator cannot occur in a word (it would be split at the space) or overlap itself.
_WORD_SEPARATOR = "\x01 \x02"

# Leading UTF-8 bytes of all whitespace, and of special tokens, which end the preceding text.
_MAY_START_SPACE = np.isin(
    np.arange(256), list(b"\t\n\v\f\r\x1c\x1d\x1e\x1f <\xc2\xe1\xe2\xe3")
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Tokenizer steps that never depend on context across a word boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACE_DROPPING_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token ID."""

    definition: Broadcast
    size: int
    end_id: int
    parse_special_tokens: bool

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        file: str,
        end_id: int,
        *,
        folder: str | None = None,
        parse_special_tokens: bool = True,
    ) -> "Vocabulary":
        """Load a tokenizer `file`, resolving relative paths against `folder` or `$TOKENIZER_DIR`.

        If `parse_special_tokens` is false, special token strings are encoded as ordinary text.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        definition = path.read_text(encoding="utf-8")
        size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(
            spark.sparkContext.broadcast(definition), size, end_id, parse_special_tokens
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype (uint16 or uint32) that fits every token ID."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated uint32 token IDs, with `end_id` after each text, and text offsets."""
        ids, offsets = _create_encoder(
            self.definition.value, self.parse_special_tokens
        ).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` in the format expected by `Vocabulary.encode`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_valid_text().alias("text")
    )


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per document with `doc_id` and token `ids` packed as `vocabulary.id_type`.

    Every document ends with the end-of-document token. Null or empty text yields only that token.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = vocabulary.encode(batch["text"])
        packed_ids = build_binary_array(ids.astype(vocabulary.id_type), offsets)
        return {"doc_id": batch["doc_id"], "ids": packed_ids}

    return map_chunks(
        select_texts(docs), encode_batch, "doc_id long, ids binary", TEXT_BATCH_BYTES
    )


class _TextEncoder:
    """Encoder that runs the tokenizer on each full text."""

    def __init__(self, definition: str, parse_special_tokens: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = not parse_special_tokens

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.ids_of(text) for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, "<u4")


class _WordEncoder(_TextEncoder):
    """Encoder that caches token IDs per distinct word, producing the same output much faster."""

    def __init__(self, definition: str, parse_special_tokens: bool):
        super().__init__(definition, parse_special_tokens)
        self.tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        self.separator = self.tokenizer.token_to_id(_WORD_SEPARATOR)
        self.known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack_binary_array(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._look_up(words.dictionary.cast(pa.string()))
        id_bytes, byte_offsets = unpack_binary_array(ids_per_word.take(words.indices))
        return (
            id_bytes.view("<u4"),
            byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word as a binary value."""
        id_chunks = [np.empty(0, "<u4")]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(False)
            id_chunks.append(self.ids_of(_WORD_SEPARATOR.join(batch) + _WORD_SEPARATOR))
        ids = np.concatenate(id_chunks)
        sep_indices = np.flatnonzero(ids == self.separator)
        return build_binary_array(
            np.delete(ids, sep_indices),
            lengths_to_offsets(np.diff(sep_indices, prepend=-1) - 1),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self.known["word"], value_set=words)
        cached_indices = match_indices.drop_null().to_numpy()
        cached_ids = self.known["ids"].filter(match_indices.is_valid()).combine_chunks()
        new_indices = np.delete(np.arange(len(words)), cached_indices)
        new_words = words.take(new_indices)
        new_ids = self.encode_words(new_words)

        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        cache = (
            self.known[: _CACHED_WORDS // 2]
            if len(self.known) > _CACHED_WORDS
            else self.known
        )
        if len(new_indices):
            cache = pa.concat_tables(
                [cache, pa.table([new_words, new_ids], schema=cache.schema)]
            )
        self.known = (
            cache.combine_chunks()
            if cache["word"].num_chunks > _CACHE_CHUNKS
            else cache
        )
        return _merge_by_position((cached_indices, cached_ids), (new_indices, new_ids))


class _LowerCaseWordEncoder(_WordEncoder):
    """Word encoder that bypasses preprocessing for plain words, which only need lowercasing."""

    def __init__(self, definition: str, parse_special_tokens: bool):
        super().__init__(definition, parse_special_tokens)
        spec = json.loads(definition)
        minimal_spec = {
            **spec,
            "normalizer": None,
            "pre_tokenizer": _get_preprocessing_steps(spec)[1][-1],
        }
        self.bare = _WordEncoder(json.dumps(minimal_spec), parse_special_tokens)

    def encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_REGEX).to_numpy(False)
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        lowercased = pc.utf8_lower(
            pc.utf8_ltrim(words.take(plain_indices), " \n")
        ).dictionary_encode()
        plain_ids = self.bare.encode_words(lowercased.dictionary).take(
            lowercased.indices
        )
        return _merge_by_position(
            (plain_indices, plain_ids),
            (other_indices, super().encode_words(words.take(other_indices))),
        )


def _merge_by_position(*parts: tuple[np.ndarray, pa.Array]) -> pa.Array:
    """Merge `(positions, values)` pairs into a single array ordered by position."""
    positions, values = zip(*parts)
    return pa.concat_arrays(values).take(np.argsort(np.concatenate(positions)))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all word and text boundaries.

    A word starts at a space or newline before a visible character, or at punctuation (`!` to `/`)
    after an ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[
        spaces[~_MAY_START_SPACE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
    ] = True
    before_punctuation = np.flatnonzero((data[1:] >= ord("!")) & (data[1:] <= ord("/")))
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _create_encoder(definition: str, parse_special_tokens: bool) -> _TextEncoder:
    spec = json.loads(definition)
    if not _supports_per_word_encoding(spec):
        return _TextEncoder(definition, parse_special_tokens)
    normalizers, pre_tokenizers = _get_preprocessing_steps(spec)
    if {"type": "Lowercase"} in normalizers and _SPACE_DROPPING_SPLIT in pre_tokenizers:
        return _LowerCaseWordEncoder(definition, parse_special_tokens)
    return _WordEncoder(definition, parse_special_tokens)


def _get_preprocessing_steps(spec: dict) -> tuple[list[dict], list[dict]]:
    """Return the tokenizer's normalizers and pre-tokenizers in execution order."""
    normalizer = spec["normalizer"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return normalizers, pre_tokenizer.get("pretokenizers") or [pre_tokenizer]


def _supports_per_word_encoding(spec: dict) -> bool:
    """Return whether the tokenizer is known to encode each word independently of its context."""
    normalizers, (*split_steps, last_step) = _get_preprocessing_steps(spec)
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps
        == ([] if last_step.get("use_regex", True) else [_SPACE_DROPPING_SPLIT])
        and not spec["model"].get("dropout")
        and all(token["content"].startswith("<") for token in spec["added_tokens"])
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(r"[\s!-/]", token["content"])
            for token in spec["added_tokens"]
        )
    )
