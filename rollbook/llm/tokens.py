"""Tokenise batches of texts into characters, words and shingles, stored as flat NumPy arrays.

In every class, the slice ``bounds[i]:bounds[i + 1]`` holds the items of text ``i``. The result for
a text is independent of the other texts in the batch and of how long texts are chunked.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
# Chunk size, which caps the length of intermediate arrays regardless of text length.
_PIECE_CHARACTERS = 1 << 18


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return well-distributed 64-bit hashes of 64-bit values, using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return fixed pseudo-random odd 64-bit multipliers, each defining a distinct hash function."""
    return splitmix64(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_HASH_BASE)
    ) | np.uint64(1)


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band along the last axis. Equal values in different bands hash differently."""
    hashes = splitmix64(signatures * odd_multipliers(signatures.shape[-1]))
    return hashes.reshape(*signatures.shape[:-1], -1, rows_per_band).sum(axis=-1)


def bands_needed(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the fewest LSH bands keeping false negatives within ``miss_rate`` at ``similarity``."""
    collision_prob = similarity**rows_per_band
    return (
        1
        if collision_prob >= 1
        else int(np.ceil(np.log(miss_rate) / np.log1p(-collision_prob)))
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, keys)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != keys] = len(sorted_keys)
    return indices


def _casefold_code(character: str) -> int:
    return ord(character.casefold()[0]) + 1


def letters(character: str) -> int:
    """Case-insensitive tokenisation rule matching letters and combining marks."""
    return (
        _casefold_code(character) if unicodedata.category(character)[0] in "LM" else 0
    )


def letters_and_digits(character: str) -> int:
    """Case-insensitive tokenisation rule matching letters, combining marks and digits."""
    return (
        _casefold_code(character) if unicodedata.category(character)[0] in "LMN" else 0
    )


def all_but_space(character: str) -> int:
    """Case-insensitive tokenisation rule matching any non-whitespace character."""
    return 0 if character.isspace() else _casefold_code(character)


def map_code_points(
    code_points: np.ndarray, rule: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each code point through ``rule``, calling it only once per distinct code point."""
    code_points = code_points.astype(np.intp)
    counts = np.bincount(code_points)
    distinct_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_points] = [rule(chr(point)) for point in distinct_points]
    return lookup_table[code_points]


@dataclass(frozen=True)
class Characters:
    """Code points of a batch of texts. Each text's bounds include one appended line feed."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Characters:
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        return cls(
            np.frombuffer(encoded, "<u4"),
            sizes_to_offsets([len(text) + 1 for text in texts]),
        )

    def pieces(self) -> Iterator[tuple[int, int]]:
        """Return the start and end offsets of each chunk. There is always at least one chunk."""
        size = len(self.points)
        return pairwise([0, *range(_PIECE_CHARACTERS, size, _PIECE_CHARACTERS), size])


@cache
def _powers(count: int, exponent: int) -> np.ndarray:
    return np.cumprod(np.full(count, pow(_HASH_BASE, exponent, 1 << 64), np.uint64))


def _hash_word_fragments(
    values: np.ndarray, origin: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the polynomial hash, start and end of each run of non-zero values in a chunk."""
    boundaries = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    # Hash each run at its offset in the chunk, then shift it to offset 0 with the inverse power.
    raw_hashes = np.add.reduceat(
        values * _powers(_PIECE_CHARACTERS, 1)[: len(values)], starts
    )
    return (
        raw_hashes * _powers(_PIECE_CHARACTERS, -1)[starts],
        origin + starts,
        origin + ends,
    )


def _merge_word_fragments(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the fragments of words that were split across chunk boundaries."""
    splits = np.flatnonzero(ends[:-1] == starts[1:])
    for i in splits[::-1]:
        shift = pow(_HASH_BASE, int(ends[i] - starts[i]), 1 << 64)
        hashes[i] = (int(hashes[i]) + shift * int(hashes[i + 1])) % (1 << 64)
    return (
        np.delete(hashes, splits + 1),
        np.delete(starts, splits + 1),
        np.delete(ends, splits),
    )


@dataclass(frozen=True)
class Words:
    """64-bit word hashes, with each word's start and end offsets in ``characters``."""

    characters: Characters
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], rule: Callable[[str], int]) -> Words:
        """Split texts where ``rule`` returns 0. Characters with the same code are equivalent."""
        characters = Characters.of(texts)
        fragments = (
            _hash_word_fragments(
                map_code_points(characters.points[start:end], rule, np.uint64), start
            )
            for start, end in characters.pieces()
        )
        hashes, starts, ends = _merge_word_fragments(
            *map(np.concatenate, zip(*fragments))
        )
        bounds = np.searchsorted(starts, characters.bounds)
        return cls(characters, splitmix64(hashes), starts, ends, bounds)

    def span(self, text_index: int, first: int, last: int) -> tuple[int, int]:
        """Return the code point offsets of words ``first`` to ``last`` in a text, end exclusive."""
        word_offset = self.bounds[text_index]
        origin = self.characters.bounds[text_index]
        return int(self.starts[word_offset + first] - origin), int(
            self.ends[word_offset + last] - origin
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and bounds of ``width``-word shingles. A shorter text forms one shingle."""
        word_counts = np.diff(self.bounds)
        remaining = np.repeat(self.bounds[1:], word_counts) - np.arange(
            len(self.hashes)
        )
        hashes = np.zeros_like(self.hashes)
        for offset in range(width):
            hashes = hashes * np.uint64(_HASH_BASE) + np.roll(self.hashes, -offset) * (
                remaining > offset
            )
        is_complete = remaining >= np.repeat(
            np.minimum(word_counts, width), word_counts
        )
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        return splitmix64(hashes[is_complete]), sizes_to_offsets(shingle_counts)


@dataclass(frozen=True)
class SparseVectors:
    """One sparse vector per text, stored as sorted distinct keys and their values."""

    keys: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counted(cls, keys: np.ndarray, bounds: np.ndarray) -> SparseVectors:
        """Count the occurrences of each key in each text."""
        keys = keys.copy()
        for start, end in pairwise(bounds.tolist()):
            keys[start:end].sort()
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        is_boundary[bounds] = True
        run_offsets = np.flatnonzero(is_boundary)
        return cls(
            keys[run_offsets[:-1]],
            np.diff(run_offsets),
            np.searchsorted(run_offsets, bounds),
        )

    @classmethod
    def of(cls, vectors: Sequence[tuple[np.ndarray, np.ndarray]]) -> SparseVectors:
        """Build sparse vectors from one ``(keys, values)`` pair per text."""
        keys, values = map(np.concatenate, zip(*vectors))
        return cls(
            keys, values, sizes_to_offsets([len(text_keys) for text_keys, _ in vectors])
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(self.bounds.tolist()):
            yield self.keys[start:end], self.values[start:end]

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def part(self, start: int, end: int) -> SparseVectors:
        """Slice the flat key and value arrays to ``start:end``, keeping one vector per text."""
        bounds = self.bounds.clip(start, end) - start
        return SparseVectors(self.keys[start:end], self.values[start:end], bounds)

    def with_values(self, values: np.ndarray) -> SparseVectors:
        return SparseVectors(self.keys, values, self.bounds)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text. The array must have one element per key."""
        totals = np.zeros(len(self))
        is_nonempty = self.sizes() > 0
        totals[is_nonempty] = np.add.reduceat(values, self.bounds[:-1][is_nonempty])
        return totals

    def normalised(self) -> SparseVectors:
        """Return the vectors scaled to unit L2 norm."""
        norms = np.sqrt(self.totals(self.values**2)).astype(self.values.dtype)
        return self.with_values(self.values / np.repeat(norms, self.sizes()))
