"""Words and word windows of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

All functions work on a *block*: the bytes of several texts laid end to end.  Words never cross from
one text into the next.  A word is known by a 64-bit hash, a window of words by a hash over those.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vaultweave.llm.frames import value_offsets

_RANDOM = np.random.default_rng(20240101)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
WINDOW_BASE = np.uint64(0xC2B2AE3D27D4EB4F | 1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


SPACED = ~byte_class((0x20, 0x20), (0x09, 0x0D))  # anything between white space
PLAIN = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))  # digits, lower-case letters, all beyond ASCII


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(n - 1, 0), base), dtype=np.uint64)])[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end and the offset of each text (one more than texts); null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = value_offsets(column)
    first = np.frombuffer(column.buffers()[1], np.int64)[column.offset] if len(column) else 0
    data = column.buffers()[2] if len(column) else None
    return np.frombuffer(data, np.uint8, int(offsets[-1]), int(first)) if data else np.zeros(0, np.uint8), offsets


@dataclass
class Words:
    """Words of a block: hashes, byte ranges, and for each text the index of its first word (one more than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Words are the longest runs of bytes for which ``inside`` holds, after lower-casing A-Z."""
    data = LOWER[data]
    is_word = inside[data]
    if not is_word.any():
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = is_word[cuts]
    starts = np.flatnonzero(begins)
    letters = np.flatnonzero(is_word)
    heads = np.searchsorted(letters, starts)
    lengths = np.diff(np.append(heads, len(letters)))
    place = np.arange(len(letters)) - np.repeat(heads, lengths)
    values = BYTE_VALUES[data[letters]] * powers(WORD_BASE, int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(values, heads) + lengths.astype(np.uint64))
    return Words(hashes, starts, starts + lengths, np.searchsorted(starts, offsets))


def windows(words: Words, size: int, whole_if_shorter: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and each window's first word.

    A text of fewer words (but not none) gives its whole sequence as one window, if asked for.
    """
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(WINDOW_BASE, size)):
        total[:n - k] += words.hashes[k:] * factor if k < n else np.uint64(0)
    left = np.repeat(words.first[1:], words.counts) - np.arange(n)  # words from here to the text's end
    at = np.flatnonzero(left >= size)
    hashes = total[at] + np.uint64(size)
    if whole_if_shorter:
        short = np.flatnonzero((words.counts > 0) & (words.counts < size))
        alone = np.array([sequence_hash(words.hashes[words.first[i]:words.first[i + 1]]) for i in short], np.uint64)
        at, hashes = np.concatenate([at, words.first[short]]), np.concatenate([hashes, alone])
        order = np.argsort(at, kind="stable")
        at, hashes = at[order], hashes[order]
    return mix(hashes), at


def sequence_hash(hashes: np.ndarray) -> np.uint64:
    """Hash of one whole word sequence, before mixing; equals that of a window of the same words."""
    return (hashes * powers(WINDOW_BASE, len(hashes))).sum(dtype=np.uint64) + np.uint64(len(hashes))
