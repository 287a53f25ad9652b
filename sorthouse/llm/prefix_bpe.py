"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

A token sequence is the encoding of its text if and only if each adjacent pair is the encoding of
that pair's concatenated text. Of the pieces ending at a position, only one can therefore follow the
last token of the preceding prefix. That piece is the last token of the current prefix, whose count
is the shorter prefix's count plus one. Pair compatibility is checked with SentencePiece and cached.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from sorthouse.arrays import take_unchecked
from sorthouse.llm.batches import lengths_to_offsets, positions_in_runs

_SPACE = "▁"
# Symbols 1 to 4 represent characters that never merge; the symbol value is their token count.
_FIRST_LETTER = 5
# The first code point of each UTF-8 byte length.
_UTF8_STARTS = (0, 0x80, 0x800, 0x10000)
# A prime size distributes piece pairs evenly across cache slots.
_PAIR_CACHE_SIZE = 4_194_301
# Below this many remaining segments, a Python loop is faster than vectorised steps.
_MIN_SEGMENTS_PER_STEP = 16


class PrefixTokenCounter:
    """Count prefix tokens for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.vocab_size())
        if processor.normalize(" ﬁ  A\n") != "▁▁ﬁ▁▁A\n" or not any(
            map(processor.is_byte, ids)
        ):
            raise ValueError(
                "The model must have byte fallback and leave its input unnormalised."
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(i): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        alphabet = sorted({char for piece in vocab if len(piece) > 1 for char in piece})
        char_to_symbol = {
            char: symbol for symbol, char in enumerate(alphabet, _FIRST_LETTER)
        }

        # Piece 0 is an empty sentinel that precedes every segment.
        self._pieces = ["", *(piece for piece in vocab if piece[0] in char_to_symbol)]
        self._ids = [[], *([vocab[piece]] for piece in self._pieces[1:])]
        self._separator = next(
            c for c in map(chr, itertools.count(10)) if c not in char_to_symbol
        )
        self._answers = np.zeros(_PAIR_CACHE_SIZE, np.int64)

        code_points = np.arange(sys.maxunicode + 1)
        self._symbols = np.searchsorted(_UTF8_STARTS, code_points, side="right").astype(
            np.uint16
        )
        for piece in vocab:
            if len(piece) == 1:
                self._symbols[ord(piece)] = char_to_symbol.get(piece, 1)
        self._symbols[ord(" ")] = self._symbols[ord(_SPACE)]
        self._width = _FIRST_LETTER + len(alphabet)
        self._index_pieces(
            [[char_to_symbol[char] for char in piece] for piece in self._pieces]
        )

    def _index_pieces(self, piece_symbols: list[list[int]]) -> None:
        """Build a trie of reversed pieces and record which symbols are adjacent in any piece."""
        self._may_join = np.zeros((self._width, self._width), bool)
        edges: dict[int, int] = {}
        terminal_nodes = []
        for symbols in piece_symbols:
            self._may_join[symbols[:-1], symbols[1:]] = True
            node = 0
            for symbol in reversed(symbols):
                node = edges.setdefault(node * self._width + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._piece_at = np.zeros(
            len(edges) + 1, np.min_scalar_type(len(piece_symbols))
        )
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        self._longest = max(map(len, piece_symbols))

    def tables(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return one array per text, where entry n is the token count of its first n code points."""
        # The model prepends a space to each text.
        joined = "".join(f" {text}" for text in texts).encode("utf-32-le")
        symbols = take_unchecked(self._symbols, np.frombuffer(joined, np.uint32))
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])

        # Split between symbols that no token can span, then process each distinct segment once.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~take_unchecked(
            self._may_join, symbols[:-1] * np.intp(self._width) + symbols[1:]
        )
        is_boundary[text_offsets] = True
        segment_ids, segment_symbols, offsets = _distinct_segments(
            symbols, np.flatnonzero(is_boundary)
        )
        deltas = pa.LargeListArray.from_arrays(
            offsets, self._count_steps(segment_symbols, offsets)
        )
        all_deltas = deltas.take(segment_ids).flatten().to_numpy()

        tables = [
            np.cumsum(part, dtype=np.int32)
            for part in np.split(all_deltas, text_offsets[1:-1])
        ]
        for table in tables:
            table[0] = 0
        return tables

    def _count_steps(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count delta at each symbol, vectorised across segments."""
        lengths = np.diff(offsets)
        depths = positions_in_runs(lengths)
        candidates = self._pieces_ending(symbols, depths)
        last_piece = np.zeros(len(symbols), np.int64)
        counts = np.where(symbols < _FIRST_LETTER, symbols, 0).astype(np.int32)
        positions, ends = offsets[:-1], offsets[1:]
        for depth in range(lengths.max()):
            rows, lookback = np.nonzero(candidates[positions, : depth + 1])
            pos = positions[rows]
            piece = candidates[pos, lookback]
            prev_pos = pos - lookback - 1
            has_prev = lookback < depth
            is_valid = self._can_follow(last_piece[prev_pos] * has_prev, piece)
            last_piece[pos[is_valid]] = piece[is_valid]
            counts[pos[is_valid]] = (counts[prev_pos] * has_prev)[is_valid] + 1
            unfinished = positions + 1 < ends
            positions = positions[unfinished] + 1
            ends = ends[unfinished]
            if depth >= self._longest and len(positions) < _MIN_SEGMENTS_PER_STEP:
                break
        for pos, end in zip(positions, ends):
            tail = slice(pos - self._longest, end)
            counts[tail] = self._count_tail(
                candidates[tail], last_piece[tail], counts[tail]
            )
        return (counts - np.roll(counts, 1) * (depths > 0)).astype(np.int16)

    def _count_tail(
        self, candidates: np.ndarray, pieces: np.ndarray, counts: np.ndarray
    ) -> list[int]:
        """Finish counting a long segment, given results for the first ``_longest`` positions."""
        pieces, counts = pieces.tolist(), counts.tolist()
        can_follow = cache(lambda *pair: self._can_follow(*np.array(pair)[:, None])[0])
        for pos in range(self._longest, len(counts)):
            for length, piece in enumerate(candidates[pos].tolist(), start=1):
                if piece and can_follow(pieces[pos - length], piece):
                    pieces[pos], counts[pos] = piece, counts[pos - length] + 1
                    break
        return counts

    def _pieces_ending(self, symbols: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return a matrix where (i, n) is the piece of n + 1 symbols ending at position i, or 0."""
        candidates = np.zeros((len(symbols), self._longest), self._piece_at.dtype)
        positions = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        for lookback in range(self._longest):
            nodes = (
                self._edges.get_indexer(
                    nodes * self._width + symbols[positions - lookback]
                )
                + 1
            )
            candidates[positions, lookback] = self._piece_at[nodes]
            active = (nodes > 0) & (depths[positions] > lookback)
            positions = positions[active]
            nodes = nodes[active]
        return candidates

    def _can_follow(
        self, left_pieces: np.ndarray, right_pieces: np.ndarray
    ) -> np.ndarray:
        """Return whether each right piece can follow the corresponding left piece.

        Each cache slot stores its most recent pair key, negated if the pair is incompatible.
        """
        pair_keys = left_pieces * len(self._pieces) + right_pieces
        entries = self._answers[pair_keys % _PAIR_CACHE_SIZE]
        is_miss = np.abs(entries) != pair_keys
        if is_miss.any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_entries = np.where(self._ask_library(new_keys), new_keys, -new_keys)
            self._answers[new_keys % _PAIR_CACHE_SIZE] = new_entries
            entries[is_miss] = new_entries[inverse]
        return entries > 0

    def _ask_library(self, pair_keys: np.ndarray) -> list[bool]:
        pairs = [divmod(key, len(self._pieces)) for key in pair_keys.tolist()]
        texts = [self._separator + self._pieces[a] + self._pieces[b] for a, b in pairs]
        expected = (self._ids[a] + self._ids[b] for a, b in pairs)
        encoded = self._library.encode(texts, num_threads=1)
        return [ids[-len(pair) :] == pair for ids, pair in zip(encoded, expected)]


def _distinct_segments(
    symbols: np.ndarray, boundaries: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode segments; return their indices and the dictionary's symbols and offsets."""
    buffers = [None, pa.py_buffer(boundaries * symbols.itemsize), pa.py_buffer(symbols)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    _, byte_offsets, data = encoded.dictionary.buffers()
    offsets = (
        np.frombuffer(byte_offsets, np.int64, len(encoded.dictionary) + 1)
        // symbols.itemsize
    )
    return encoded.indices, np.frombuffer(data, symbols.dtype, offsets[-1]), offsets
