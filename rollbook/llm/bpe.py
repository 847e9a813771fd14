"""Byte-level BPE encoding and decoding, with a vocabulary in the ``tokenizers`` JSON format.

A short word is stored as a contiguous array of parts, along with the ranks of adjacent pairs.
Each step scans for the lowest rank, merges that pair, and recomputes the two neighbouring ranks.
The step is vectorized over all distinct words in a batch that have the same number of parts.
Repeatedly scanning a long word would take quadratic time, so long words use a min-heap of ranks.
Each task caches the tokens of previously seen words in a fixed-size hash table.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.normalizers import Replace

from rollbook.functions.columns import named
from rollbook.llm.batches import prepare_python_tasks, iter_text_chunks
from rollbook.llm.tokens import (
    Characters,
    sizes_to_offsets,
    odd_multipliers,
    lookup_indices,
)

# In scripts without spaces, a whole clause is one word. This limit covers most such clauses.
_SHORT_WORD_BYTES = 256
_CHUNK_CHARACTERS = 1 << 19
_PAIR_SLOT_BITS, _WORD_SLOT_BITS = 19, 20
# A word is cached if it fits in a key with one length byte and has at most _KEPT_TOKENS tokens.
_KEY_BYTES, _KEPT_TOKENS = 24, 8
_SHARED_SLOT = -1
_SYMBOL, _LETTER, _NUMBER, _SPACE, _END = range(5)
# Suffixes that are split from a word along with their leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _build_character_classes() -> np.ndarray:
    """Map each code point to its character class, using the same Unicode version as ``tokenizers``."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    for char_class, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        classes[
            list(map(ord, Replace(Regex(exclude_pattern), "").normalize_str(all_chars)))
        ] = char_class
    return classes


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: itself if visible, otherwise one from U+0100 onward."""
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


def _validate_vocabulary_format(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE vocabularies are supported")


def _hash_slots(bits: int, *columns: np.ndarray) -> np.ndarray:
    """Hash each row of the 64-bit ``columns`` to a slot index that is ``bits`` bits wide."""
    multipliers = odd_multipliers(len(columns))
    hashes = sum(
        column.view(np.uint64) * multiplier
        for column, multiplier in zip(columns, multipliers)
    )
    return (hashes >> (64 - bits)).view(np.int64)


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Merges:
    """BPE merge table: sorted token ID pairs, their ranks, and the merged ID for each rank.

    The sentinel rank ``len(merged)`` marks pairs that have no merge rule.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, rules: Sequence[tuple[int, int, int]]) -> Merges:
        """Build the table from ``(left, right, merged)`` ID triples in rank order."""
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        pairs, ranks = np.unique(left << 32 | right, return_index=True)
        return cls(
            pairs,
            np.append(ranks, len(merged)).astype(np.int32),
            merged.astype(np.int32),
        )

    @cached_property
    def _pair_table(self) -> tuple[np.ndarray, np.ndarray]:
        """The pair index for each hash slot (``_SHARED_SLOT`` on collision), and the pairs by index."""
        slots = _hash_slots(_PAIR_SLOT_BITS, self.pairs)
        index_by_slot = np.full(1 << _PAIR_SLOT_BITS, len(self.pairs), np.int32)
        index_by_slot[slots] = np.arange(len(slots))
        index_by_slot[np.bincount(slots, minlength=len(index_by_slot)) > 1] = (
            _SHARED_SLOT
        )
        return index_by_slot, np.append(self.pairs, 0)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        (index_by_slot, pairs), keys = (
            self._pair_table,
            (left.astype(np.int64) << 32 | right).ravel(),
        )
        indices = index_by_slot.take(_hash_slots(_PAIR_SLOT_BITS, keys)).astype(np.intp)
        collisions = np.flatnonzero(indices == _SHARED_SLOT)
        indices[collisions] = lookup_indices(self.pairs, keys[collisions])
        ranks = np.where(
            pairs.take(indices) == keys, self.ranks.take(indices), self.ranks[-1]
        )
        return ranks.reshape(left.shape)

    def apply(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge the byte-level ``ids`` into tokens for each word delimited by ``offsets``."""
        tokens = np.full(len(ids), -1, np.int32)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        is_short = sizes <= _SHORT_WORD_BYTES
        self._merge_short(ids, starts[is_short], sizes[is_short], tokens)
        for start, size in zip(starts[~is_short], sizes[~is_short]):
            word_tokens = self._merge_long(ids[start : start + size])
            tokens[start : start + len(word_tokens)] = word_tokens
        token_indices = np.flatnonzero(tokens >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_indices, offsets), tokens[token_indices]
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Merge short words, writing each result to ``tokens`` at the word's start offset.

        Each word is a matrix column that ends with the sentinel -1, which never merges.
        """
        no_merge_rank = len(self.merged)
        active_starts = starts[:0]
        width = sizes.max(initial=0)
        while width:
            if not len(active_starts):
                parts = np.empty((width + 1, 0), np.int32)
                ranks = np.empty((width, 0), np.int32)
            positions = np.arange(width, dtype=np.int32)[:, None]
            if len(new_starts := starts[sizes == width]):
                new_parts = np.full((width + 1, len(new_starts)), -1, np.int32)
                new_parts[:-1] = ids.take(new_starts + positions)
                active_starts = np.append(active_starts, new_starts)
                parts = np.hstack([parts, new_parts])
                ranks = np.hstack([ranks, self._rank(new_parts[:-1], new_parts[1:])])

            min_ranks = ranks.min(axis=0)
            if len(finished := np.flatnonzero(min_ranks == no_merge_rank)):
                tokens[active_starts[finished] + positions] = parts[:-1].take(
                    finished, axis=1
                )
                remaining = np.flatnonzero(min_ranks != no_merge_rank)
                active_starts = active_starts[remaining]
                min_ranks = min_ranks[remaining]
                parts = parts.take(remaining, axis=1)
                ranks = ranks.take(remaining, axis=1)
            if not len(active_starts):
                width = sizes.max(initial=0, where=sizes < width)
                continue

            merge_pos = width - ((ranks == min_ranks) * (width - positions)).max(axis=0)
            is_before = positions < merge_pos
            parts = parts[1:] + is_before * (parts[:-1] - parts[1:])
            ranks = ranks[1:] + is_before[:-1] * (ranks[:-1] - ranks[1:])
            parts[merge_pos, np.arange(len(merge_pos))] = self.merged[min_ranks]
            flat_idx = merge_pos * len(merge_pos) + np.arange(len(merge_pos))
            flat_idx = np.append(
                flat_idx[merge_pos > 0] - len(merge_pos),
                flat_idx[merge_pos < width - 1],
            )
            ranks.put(
                flat_idx,
                self._rank(parts.take(flat_idx), parts.take(flat_idx + len(merge_pos))),
            )
            width -= 1

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        """Ranks keyed by packed pair. For single lookups, a dict is much faster than a NumPy search."""
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def _merge_long(self, ids: np.ndarray) -> list[int]:
        """Merge one long word using a min-heap.

        Each heap entry packs the pair's rank in the high bits and its position in the low 32 bits.
        """
        parts = [*ids.tolist(), -1]
        no_merge_rank = len(self.merged)
        get_rank = self._rank_by_pair.get
        ranks = [*self._rank(ids[:-1], ids[1:]).tolist(), no_merge_rank, no_merge_rank]
        prev_pos = array("i", range(-1, len(ids)))
        next_pos = array("i", [*range(1, len(parts)), 0])
        heap = sorted(
            rank << 32 | pos for pos, rank in enumerate(ranks) if rank != no_merge_rank
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank != ranks[pos]:
                continue
            right_pos = next_pos[pos]
            parts[pos], parts[right_pos], ranks[right_pos] = (
                self.merged.item(rank),
                -1,
                no_merge_rank,
            )
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for pair_pos in (prev_pos[pos], pos):
                ranks[pair_pos] = rank = get_rank(
                    parts[pair_pos] << 32 | parts[next_pos[pair_pos]], no_merge_rank
                )
                if rank != no_merge_rank:
                    heapq.heappush(heap, rank << 32 | pair_pos)
        return [part for part in parts if part >= 0]


class _CachedWordEncoder:
    """Word encoder with a direct-mapped cache. A new word evicts the entry in its hash slot.

    Keys store the word's bytes rather than a hash, so collisions never affect the result.
    """

    def __init__(
        self, byte_ids: np.ndarray, merges: Merges, bits: int = _WORD_SLOT_BITS
    ) -> None:
        self._byte_ids = byte_ids
        self._merges = merges
        self._bits = bits
        self._keys = np.zeros((1 << bits, _KEY_BYTES // 8), np.uint64)
        self._counts = np.zeros(1 << bits, np.uint8)
        self._tokens = np.zeros(_KEPT_TOKENS << bits, np.int32)

    def encode(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets``, returning tokens and per-word token offsets."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        keys = self._keys_of(data, starts, sizes)
        slots = _hash_slots(self._bits, *keys.T)
        misses = np.flatnonzero(
            reduce(np.bitwise_or, (self._keys.take(slots, axis=0) ^ keys).T)
        )
        distinct_tokens, inverse_indices = self._merged(data, offsets, misses)
        merged = distinct_tokens.take(inverse_indices)
        counts = self._counts.take(slots).astype(np.int64)
        counts[misses] = merged.value_lengths().to_numpy()
        tokens = self._tokens.take(
            _expand_ranges(slots * _KEPT_TOKENS, counts), mode="clip"
        )
        token_offsets = sizes_to_offsets(counts)
        tokens[_expand_ranges(token_offsets[misses], counts[misses])] = (
            merged.flatten().to_numpy()
        )

        cacheable = misses[
            (sizes[misses] < _KEY_BYTES) & (counts[misses] <= _KEPT_TOKENS)
        ]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        cacheable = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[cacheable],
            counts[cacheable],
        )
        tokens_to_cache = tokens.take(
            _expand_ranges(token_offsets[cacheable], counts[cacheable])
        )
        self._tokens[_expand_ranges(target_slots * _KEPT_TOKENS, counts[cacheable])] = (
            tokens_to_cache
        )
        return tokens, token_offsets

    @staticmethod
    def _keys_of(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Build cache keys from each word's zero-padded bytes and a trailing length byte.

        Keys of long words are truncated, but these are never stored in the cache.
        """
        sizes = np.minimum(sizes, _KEY_BYTES)
        windows = np.ndarray(
            len(data), f"V{_KEY_BYTES}", data + bytes(_KEY_BYTES), strides=(1,)
        )
        keys = windows[starts].view(np.uint8).reshape(-1, _KEY_BYTES)
        keys *= np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8).take(sizes, axis=0)
        keys[:, -1] = sizes
        return keys.view(np.uint64)

    def _merged(
        self, data: bytes, offsets: np.ndarray, word_indices: np.ndarray
    ) -> tuple[pa.ListArray, pa.Array]:
        """Deduplicate and encode the selected words, returning token lists and inverse indices."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        all_words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        words = all_words.take(word_indices).dictionary_encode()
        offsets = sizes_to_offsets(pc.binary_length(words.dictionary).to_numpy())
        word_bytes = np.frombuffer(words.dictionary.buffers()[2], np.uint8, offsets[-1])
        return (
            self._merges.apply(self._byte_ids.take(word_bytes), offsets),
            words.indices,
        )


@dataclass(frozen=True)
class BytePairCodec:
    """Byte-level BPE tokenizer: ``load`` a vocabulary, then ``encode`` texts and ``decode`` IDs.

    Each row is processed independently and in full, so duplicate rows give identical results and
    empty input gives empty output. The output column replaces any column with the same name.
    """

    kinds: np.ndarray
    byte_ids: np.ndarray
    merges: Merges
    special_ids: dict[str, int]
    spellings: pa.BinaryArray

    @classmethod
    def load(cls, path: str | Path) -> BytePairCodec:
        """Load a vocabulary from a local file. Its lookup tables are shipped to executors."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_vocabulary_format(spec)
        vocab = spec["model"]["vocab"]
        symbols = _byte_symbols()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(symbols)}
        token_bytes = [b""] * (max([*vocab.values(), *special_ids.values()]) + 1)
        for token, token_id in (vocab | special_ids).items():
            is_byte_level = set(token) <= symbol_to_byte.keys()
            token_bytes[token_id] = (
                bytes(map(symbol_to_byte.get, token))
                if is_byte_level
                else token.encode()
            )
        return cls(
            _build_character_classes(),
            np.array([vocab[symbol] for symbol in symbols], np.int32),
            Merges.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            ),
            special_ids,
            pa.array(token_bytes, pa.binary()),
        )

    def _word_starts(self, characters: Characters) -> np.ndarray:
        """Pre-tokenize the text and return the start index of each word.

        A word is a contraction suffix, or a run of one character class with an optional leading space.
        """
        code_points = characters.points
        classes = self.kinds.take(characters.points)
        classes[characters.bounds[1:] - 1] = _END
        is_start = (classes != np.roll(classes, 1)) | (classes == _END)
        # Split off the last character of a whitespace run. If it is a space, it prefixes the next word.
        last_spaces = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
        is_start[last_spaces] = True
        is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return np.flatnonzero(is_start)

    def _encode_ordinary(
        self, texts: Sequence[str], word_encoder: _CachedWordEncoder
    ) -> list[np.ndarray]:
        characters = Characters.of(texts)
        data = "\n".join([*texts, ""]).encode()
        starts = self._word_starts(characters)
        byte_offsets = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        tokens, token_offsets = word_encoder.encode(
            data, np.append(byte_offsets[starts], len(data))
        )
        split_indices = token_offsets[np.searchsorted(starts, characters.bounds[1:-1])]
        # Drop the newline separator after each text, which is encoded as its own word and token.
        return [text_tokens[:-1] for text_tokens in np.split(tokens, split_indices)]

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode each batch like :meth:`encode_texts`, sharing one word cache across batches."""
        word_encoder = _CachedWordEncoder(self.byte_ids, self.merges)
        return (self._encode_batch(texts, word_encoder) for texts in batches)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs. See :meth:`encode`."""
        bits = min(_WORD_SLOT_BITS, (texts.nbytes // 8 + 1).bit_length())
        return self._encode_batch(
            texts, _CachedWordEncoder(self.byte_ids, self.merges, bits)
        )

    def _encode_batch(
        self, texts: pa.Array, word_encoder: _CachedWordEncoder
    ) -> pa.ListArray:
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        encoded = []
        for chunk in iter_text_chunks(texts, _CHUNK_CHARACTERS):
            split_texts = [special_pattern.split(text) for text in chunk]
            ordinary_segments = [
                segment for segments in split_texts for segment in segments[::2]
            ]
            ordinary_ids = iter(self._encode_ordinary(ordinary_segments, word_encoder))
            for segments in split_texts:
                segments[::2] = [next(ordinary_ids) for _ in segments[::2]]
                segments[1::2] = [[self.special_ids[token]] for token in segments[1::2]]
                encoded.append(np.concatenate(segments, dtype=np.int32))
        return pa.array(encoded, pa.list_(pa.int32()))

    def decode_ids(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to text. See :meth:`decode`."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes.fill_null(b"")), b""
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.tolist()], pa.string()
        )

    def encode(
        self, docs: DataFrame, text_column: str = "text", ids_column: str = "ids"
    ) -> DataFrame:
        """Add a column of token IDs. Null or empty text produces an empty array.

        Special tokens that appear in the text map to their own IDs; none are inserted
        automatically. When pairs tie in rank, the leftmost merges first.
        """

        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.encode_batches(batches)

        prepare_python_tasks(docs.sparkSession)
        # Mark as nondeterministic so Spark does not re-encode for each Python UDF that reads the IDs.
        encode_udf = arrow_udf(tokenize, "array<int>")
        return docs.withColumn(
            ids_column, encode_udf.asNondeterministic()(named(text_column))
        )

    def decode(
        self, df: DataFrame, ids_column: str = "ids", text_column: str = "text"
    ) -> DataFrame:
        """Add a column of decoded text, including special tokens. Null arrays give empty strings.

        Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        prepare_python_tasks(df.sparkSession)
        decode_udf = arrow_udf(lambda ids: self.decode_ids(ids), "string")
        return df.withColumn(text_column, decode_udf(named(ids_column)))
