"""Word n-gram hashing and MinHash LSH banding (Broder, 1997; Indyk and Motwani, 1998)."""

from __future__ import annotations

import math

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of n-grams permuted at a time, so the working set for a long text fits in the CPU cache.
_CHUNK_SIZE = 1024


def ngram_hashes(text: str, size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of `size` lowercased words, split on ASCII whitespace.

    A text with fewer words, including an empty one, is padded to a single n-gram.
    """
    words = text.lower().encode().split()
    words += [b""] * (size - len(words))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    ngram_count = len(words) - size + 1
    hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(size):
        hashes = _mix_bits(hashes + word_hashes[offset : offset + ngram_count])
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


class LshBanding:
    """An LSH scheme with `bands` bands of `rows` MinHash values each.

    Two sets with Jaccard similarity s collide in a given band with probability s^rows.
    """

    def __init__(self, bands: int, rows: int) -> None:
        self.bands = bands
        self.rows = rows
        seeds = range(bands * rows)
        self._factors = np.array(
            [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in seeds], "u8"
        )
        self._permutations = self._factors.astype(np.uint32)[:, None]

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 192
    ) -> LshBanding:
        """Choose the most selective banding that reaches `recall` at similarity `threshold`.

        More rows per band reduce false positives, but need more bands for the same recall.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if _recall(threshold, bands, rows) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} minima cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in any band."""
        return _recall(similarity, self.bands, self.rows)

    def band_hashes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit hash per band. Each band is hashed independently."""
        odd_hashes = ngrams.astype(np.uint32) | np.uint32(1)
        signature = np.full(len(self._factors), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(odd_hashes), _CHUNK_SIZE):
            permuted = self._permutations * odd_hashes[start : start + _CHUNK_SIZE]
            signature = np.minimum(signature, permuted.min(axis=1))
        by_band = _mix_bits(signature * self._factors).reshape(self.bands, self.rows)
        return by_band.sum(axis=1).view(np.int64)


def _recall(similarity: float, bands: int, rows: int) -> float:
    return 1 - math.pow(1 - similarity**rows, bands)
