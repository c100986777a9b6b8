"""Word shingles of UTF-8 texts. Words are split on ASCII whitespace, and only A-Z is lowercased.

A text with fewer words than the shingle width yields one shingle of all its words. A text with no
words yields none.
"""

from collections.abc import Sequence

import numpy as np

from wardlake.llm.arrays import (
    lengths_to_offsets,
    distinct,
    splitmix64,
    positional_hashes,
    find_true_runs,
    sum_ranges,
)

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b"\t\n\v\f\r "))


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct `width`-word shingles as tuples of words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    data = np.frombuffer(b" ".join(texts).lower(), np.uint8)
    word_mask = _IS_WORD_BYTE[data]
    starts, lengths = find_true_runs(word_mask)
    word_hashes = splitmix64(
        sum_ranges(
            positional_hashes(data[word_mask], lengths),
            lengths_to_offsets(lengths)[:-1],
            lengths,
        )
    )
    text_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    weights = splitmix64(np.arange(width)) | np.uint64(1)
    return [
        (
            distinct(np.convolve(hashes, weights[: len(hashes)], "valid"))
            if len(hashes)
            else hashes
        )
        for hashes in np.split(word_hashes, text_offsets[1:-1])
    ]
