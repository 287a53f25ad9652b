"""Weighted word shingles, ProbMinHash signatures and probability Jaccard similarity.

The similarity is defined by Moulton and Jiang (2018) and reduces to the standard Jaccard index when
all weights are equal. Signatures follow Ertl, "ProbMinHash" (2020).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from sorthouse.llm.batches import lengths_to_offsets, positions_in_runs, text_slices

# The text index and shingle hash are packed into one 64-bit sort key.
_HASH_BITS = 52
MAX_TEXTS = 2 ** (64 - _HASH_BITS)

# Counting shingles needs about twenty times the input size in working memory.
_BYTES_PER_COUNT = 2**20

# SplitMix64 generator constants.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_COLUMNS_PER_PRODUCT = 2048


def _splitmix64(states: np.ndarray) -> np.ndarray:
    states = (states ^ (states >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    states = (states ^ (states >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return states ^ (states >> 31)


class Shingles(NamedTuple):
    """The distinct shingles of each text in a batch, sorted by text index and then hash."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def text_count(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(self.text_count), np.diff(self.offsets))

    def shares(self) -> np.ndarray:
        """Return shingle weights normalised to sum to 1 within each text."""
        text_ids = self.owners()
        return self.weights / np.bincount(text_ids, self.weights)[text_ids]

    def of(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[span], self.weights[span]


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of ``width`` lowercased words, weighted by 1 + ln(frequency in the text).

    A text with fewer than ``width`` words, including an empty one, produces a single shingle.
    """
    slices = text_slices(texts, _BYTES_PER_COUNT, MAX_TEXTS)
    batch_results = [_count_shingles(texts[rows], width) for rows in slices]
    hashes, counts, sizes = map(np.concatenate, zip(*batch_results))
    return Shingles(hashes, 1 + np.log(counts), lengths_to_offsets(sizes))


def _count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.utf8_lower(texts))
    )
    words = word_lists.values.dictionary_encode()
    vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    offsets = word_lists.offsets.to_numpy()

    padding = np.maximum(width - np.diff(offsets), 0)
    padded = np.insert(
        word_hashes[words.indices.to_numpy()], np.repeat(offsets[1:], padding), 0
    )
    lengths = np.diff(offsets) + padding
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        window_hashes *= _SPLITMIX_INCREMENT
        window_hashes += padded[i : i + len(window_hashes)]

    sizes = lengths - width + 1
    valid_starts = np.repeat(
        lengths_to_offsets(lengths)[:-1], sizes
    ) + positions_in_runs(sizes)
    key_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << _HASH_BITS, sizes
    )
    keys = key_prefixes | (
        _splitmix64(window_hashes[valid_starts]) >> (64 - _HASH_BITS)
    )
    keys, counts = np.unique(keys, return_counts=True)
    return (
        keys & (2**_HASH_BITS - 1),
        counts,
        np.bincount((keys >> _HASH_BITS).astype(np.intp)),
    )


def minhash_signatures(shingles: Shingles, slots: int) -> np.ndarray:
    """Compute ProbMinHash signatures with one byte per text and slot.

    The probability that two texts match in a slot approximates their similarity. Each shingle is a
    Poisson process with its weight as the rate, and each arrival is assigned to a random slot. A
    slot keeps the shingle with the earliest arrival. Sampling stops for a shingle once it can no
    longer improve any slot of its text, so most shingles in a long text need only one draw.
    """
    min_times = np.full(shingles.text_count * slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint8)
    hashes, weights, text_ids = shingles.hashes, shingles.weights, shingles.owners()
    last_times = np.zeros(len(hashes))
    num_draws = 0
    while len(hashes):
        # Short texts need many arrivals, so draw a larger batch on each pass.
        draw_indices = np.arange(
            num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64
        )
        bits = _splitmix64(hashes + (draw_indices[:, None] + 1) * _SPLITMIX_INCREMENT)
        interarrival_times = -np.log(((bits >> 24) + 1) * 2.0**-40) / weights
        times = last_times + np.cumsum(interarrival_times, axis=0)
        slot_indices = text_ids * slots + (((bits & 0xFFFFFF) * slots) >> 24).astype(
            np.intp
        )
        np.minimum.at(min_times, slot_indices.ravel(), times.ravel())
        draw, shingle = np.nonzero(times == min_times[slot_indices])
        signatures[slot_indices[draw, shingle]] = _splitmix64(
            bits[draw, shingle]
        ).astype(np.uint8)

        active = times[-1] < min_times.reshape(-1, slots).max(axis=1)[text_ids]
        hashes, weights, text_ids, last_times = (
            a[active] for a in (hashes, weights, text_ids, times[-1])
        )
        num_draws += len(draw_indices)
    return signatures.reshape(-1, slots)


def probability_jaccard(shingles: Shingles, first: int, second: int) -> float:
    """Return the sum over shared shingles i of 1 / Σ_j max(x_j / x_i, y_j / y_i)."""
    (x_hashes, x_weights), (y_hashes, y_weights) = shingles.of(first), shingles.of(
        second
    )
    y_indices = np.searchsorted(y_hashes, x_hashes).clip(max=len(y_hashes) - 1)
    is_shared = y_hashes[y_indices] == x_hashes
    x = x_weights[is_shared]
    y = y_weights[y_indices[is_shared]]
    # After sorting by x / y, the maximum is the y term up to i and the x term after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_terms = x_weights.sum() - np.cumsum(x)
    y_terms = y_weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_terms / x + y_terms / y)))


def similarity_bounds(shingles: Shingles) -> np.ndarray:
    """Return an upper bound on the similarity of each pair of texts, up to rounding error.

    If shared shingles account for fractions a and b of the two texts' weights, the bound is
    1 / (1/a + 1/b - 1). It is exact when all weights are equal.
    """
    text_ids = shingles.owners()
    num_texts = shingles.text_count
    norm_weights = shingles.shares()
    order = np.argsort(shingles.hashes)
    _, doc_freqs = np.unique(shingles.hashes[order], return_counts=True)
    shared_indices = order[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)

    overlap = np.zeros((num_texts, num_texts), np.float32)
    for start in range(0, len(doc_freqs), _COLUMNS_PER_PRODUCT):
        sizes = doc_freqs[start : start + _COLUMNS_PER_PRODUCT]
        block = shared_indices[offsets[start] : offsets[start + len(sizes)]]
        matrix = np.zeros((num_texts, len(sizes)), np.float32)
        matrix[text_ids[block], np.repeat(np.arange(len(sizes)), sizes)] = norm_weights[
            block
        ]
        overlap += matrix @ np.sign(matrix).T
    with np.errstate(divide="ignore"):
        return 1 / (1 / overlap + 1 / overlap.T - 1)
