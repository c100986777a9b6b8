"""Select the suffixes to sort when searching for long repeats (winnowing, Schleimer 2003).

In each window of `spacing` consecutive n-grams of `gram` bytes, the n-gram with the minimum hash is
an anchor. Selection depends only on nearby bytes, so all copies of a passage have anchors at the
same relative offsets. A phrase spans from one anchor to the end of the next anchor's n-gram.

Each substring of `length` bytes is assigned to the anchor of its first window. All substrings of an
anchor contain the `reach` phrases starting there, and equal substrings share those phrases.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_CHUNK_BYTES = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Anchors(NamedTuple):
    """Anchors that start a phrase in a buffer of concatenated texts. End offsets are exclusive."""

    text: np.ndarray
    index: np.ndarray
    reach: np.ndarray
    position: np.ndarray
    phrase_end: np.ndarray
    strings_start: np.ndarray
    strings_end: np.ndarray


@dataclass(frozen=True)
class Winnowing:
    """Anchor selection for repeated substrings of at least `length` bytes."""

    length: int

    @property
    def gram(self) -> int:
        """Size in bytes of the n-gram hashed at each position."""
        return max(self.length // 8, 1)

    @property
    def spacing(self) -> int:
        """Maximum distance between consecutive anchors; the mean is about half of this."""
        return max(self.length // 4, 1)

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> Anchors:
        """Return the anchors of each text delimited by `offsets`, independent of adjacent texts."""
        window_bytes = self.spacing + self.gram - 1
        positions, window_starts = self._minimizers(data)
        text_ids = np.searchsorted(offsets, positions[:-1], "right") - 1
        in_bounds = (window_starts[1:] > offsets[text_ids]) & (
            window_starts[1:] <= offsets[text_ids + 1] - window_bytes
        )
        anchor_idx = np.flatnonzero(in_bounds)
        text_ids = text_ids[in_bounds]

        guaranteed_end = np.minimum(
            positions[anchor_idx] + self.length - self.spacing + 1,
            offsets[text_ids + 1],
        )
        last_anchor_idx = (
            np.searchsorted(window_starts, guaranteed_end - window_bytes, "right") - 1
        )
        return Anchors(
            text=text_ids,
            index=np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids),
            reach=last_anchor_idx - anchor_idx,
            position=positions[anchor_idx],
            phrase_end=positions[anchor_idx + 1] + self.gram,
            strings_start=np.maximum(window_starts[anchor_idx], offsets[text_ids]),
            strings_end=np.minimum(
                window_starts[anchor_idx + 1] - 1 + self.length, offsets[text_ids + 1]
            ),
        )

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Return each anchor's position and the start of the first window that selects it."""
        overlap = self.spacing + self.gram - 2
        chunk_results = [np.empty((2, 0), np.int64)]
        for chunk_start in range(0, len(data) - overlap, _CHUNK_BYTES):
            chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + overlap].astype(
                np.uint32
            )
            hashes = (
                _reduce_sliding_windows(chunk, self.gram, _combine_hashes)
                * _HASH_MULTIPLIER
            ).astype(np.int64)
            minima = _reduce_sliding_windows(
                hashes << 32 | np.arange(len(hashes)), self.spacing, np.minimum
            )
            window_starts = np.concatenate(
                [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1]
            )
            chunk_results.append(
                chunk_start
                + np.stack([minima[window_starts] & 0xFFFFFFFF, window_starts])
            )
        minimizers = np.concatenate(chunk_results, axis=1)
        return minimizers[:, np.diff(minimizers[0], prepend=-1) != 0]


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint32(15))) + right
