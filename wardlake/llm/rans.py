"""Static, interleaved range asymmetric numeral system (rANS) coding (Duda 2013; Giesen 2014).

Symbol i of a block goes to lane i mod lanes. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words, so each step codes one symbol per lane in a few vectorized operations.
"""

from functools import cached_property

import numpy as np

from wardlake.llm.arrays import lengths_to_offsets

# Keeps the overhead of a lane's 8-byte final state below 1% of its encoded data.
SYMBOLS_PER_LANE = 1024

_MIN_STATE = np.uint64(2**31)
_WORD_BITS = np.uint64(32)


class CorruptDataError(ValueError):
    """Raised when stored token data fails an integrity check."""


class FrequencyTable:
    """An rANS coder defined by symbol frequencies that sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        total = int(frequencies.sum())
        if total.bit_count() != 1 or total > _MIN_STATE:
            raise CorruptDataError(f"the frequencies add up to {total}")
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = lengths_to_offsets(frequencies.astype(np.int64))[:-1].astype(
            np.uint64
        )
        self.bits = np.uint64(total.bit_length() - 1)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize `counts` to a table size of at least 16 slots per symbol.

        Every observed symbol gets at least one slot.
        """
        total = 16 << len(counts).bit_length()
        is_present = counts > 0
        probabilities = counts / max(counts.sum(), 1)
        frequencies = (probabilities * (total - is_present.sum())).astype(
            np.int64
        ) + is_present
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        """Deserialize a table written by `to_bytes`."""
        return cls(np.frombuffer(data, "<u4"))

    def to_bytes(self) -> bytes:
        """Serialize the frequencies as little-endian 32-bit integers."""
        return self.frequencies.astype("<u4").tobytes()

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the final lane states, from which decoding starts, and the words in read order."""
        num_lanes = len(symbols) // SYMBOLS_PER_LANE + 1
        states = np.full(num_lanes, _MIN_STATE, "<u8")
        word_chunks = [np.empty(0, "<u4")]
        for offset in reversed(range(0, len(symbols), num_lanes)):
            batch = symbols[offset : offset + num_lanes].astype(np.intp)
            state = states[: len(batch)]
            frequency = self.frequencies[batch]
            if not frequency.all():
                raise ValueError("a symbol has no frequency in the table")
            (overflow,) = np.nonzero(state >= frequency << (np.uint64(63) - self.bits))
            word_chunks.append(state[overflow].astype("<u4"))
            state[overflow] >>= _WORD_BITS
            quotient = state // frequency
            state += (quotient << self.bits) - quotient * frequency + self.starts[batch]
        return states, np.concatenate(word_chunks[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode `count` symbols from the `states` and `words` returned by `encode`."""
        states = states.copy()
        symbols = np.empty(count, "<u4")
        cursor = 0
        slot_mask = (np.uint64(1) << self.bits) - np.uint64(1)
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & slot_mask
            batch = self._symbol_of_slot[slot.view(np.int64)].astype(np.intp)
            symbols[offset : offset + len(batch)] = batch
            state[:] = (
                self.frequencies[batch] * (state >> self.bits)
                + slot
                - self.starts[batch]
            )
            (underflow,) = np.nonzero(state < _MIN_STATE)
            if cursor + len(underflow) > len(words):
                raise CorruptDataError("the coded words end too early")
            state[underflow] = (state[underflow] << _WORD_BITS) | words[
                cursor : cursor + len(underflow)
            ]
            cursor += len(underflow)
        if cursor != len(words) or (states != _MIN_STATE).any():
            raise CorruptDataError("decoding did not return to the initial state")
        return symbols

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))
