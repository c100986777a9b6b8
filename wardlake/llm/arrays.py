"""NumPy helpers for variable-length sequences concatenated into one flat array."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct `values` in sorted order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `queries` found in the sorted `keys`, and their indices in `keys`."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def positional_hashes(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each character with its position in its word. Summing these gives the word's hash."""
    return splitmix64((places(lengths) << 21) + code_points)


def sum_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum `values` over each of the given ranges, wrapping around on overflow."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return prefix_sums[starts + lengths] - prefix_sums[starts]


def to_code_points(text: str) -> np.ndarray:
    """Convert `text` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_classes() -> np.ndarray:
    """Return the first letter of each code point's Unicode category, as a byte lookup table."""
    letters = "".join(
        unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)
    )
    return np.frombuffer(letters.encode(), np.uint8)


@cache
def class_table(classes: str) -> np.ndarray:
    """Return a mask of the code points whose Unicode category starts with a letter in `classes`."""
    return np.isin(character_classes(), list(classes.encode()))
