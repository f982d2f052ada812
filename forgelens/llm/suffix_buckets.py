"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

# Initial buckets are keyed on a prefix that fits in one machine word.
_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A q-gram's position is packed into the low bits of its hash, so one minimum yields both.
_POSITION_MASK = np.uint64((1 << 20) - 1)

MAX_ANCHORED_BYTES = int(_POSITION_MASK)


def sort_suffixes(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `text`, sorted by the first `depth` bytes, and bucket pointers.

    A suffix's pointer is the array index where its bucket starts. Two suffixes of at least `depth`
    bytes have the same pointer if and only if their first `depth` bytes are equal.

    Suffixes are first bucketed by their leading q-gram. Each bucket with multiple suffixes is then
    sorted by the pointers of later suffixes, offset by up to the known common prefix length. The
    updated pointers become the next sort keys, so each refinement doubles the sorted depth.
    """
    size = len(text)
    suffixes = np.arange(size)
    pointers = np.full(size + depth, -1)

    def split_buckets(
        slots: np.ndarray, keys: np.ndarray, order: np.ndarray
    ) -> np.ndarray:
        """Reorder the suffixes in `slots`, and return the slots that still share a bucket."""
        reordered = suffixes[slots] = suffixes[slots[order]]
        keys = keys[order]
        is_bucket_start = np.ones(len(slots) + 1, bool)
        is_bucket_start[1:-1] = keys[1:] != keys[:-1]
        pointers[reordered] = np.maximum.accumulate(slots * is_bucket_start[:-1])
        return slots[~(is_bucket_start[:-1] & is_bucket_start[1:])]

    def refine(slots: np.ndarray, prefix_len: int) -> None:
        if prefix_len < depth and len(slots):
            offset = min(prefix_len, depth - prefix_len)
            unsorted = suffixes[slots]
            keys = pointers[unsorted] * (size + 1) + pointers[unsorted + offset]
            # Buckets are already in order, which speeds up the stable sort.
            refine(
                split_buckets(slots, keys, np.argsort(keys, kind="stable")),
                prefix_len + offset,
            )

    gram_size = min(_GRAM_BYTES, depth)
    grams = _pack_byte_ngrams(text, gram_size)
    refine(split_buckets(np.arange(size), grams, np.argsort(grams)), gram_size)
    return suffixes, pointers[:size]


def find_anchor_runs(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes of at least `depth` bytes into runs that share an anchor.

    A suffix's anchor is its minimizer: the q-gram of half the depth with the smallest hash in its
    first `depth` bytes. Suffixes that match to that depth therefore have equal anchors, and
    consecutive suffixes usually share one. Returns each run's start offset and anchor hash.
    """
    gram_size = max(1, depth // 2)
    window_size = min(_GRAM_BYTES, gram_size)
    hashes = (
        _pack_byte_ngrams(text, window_size)[: len(text) - window_size + 1]
        * _HASH_MULTIPLIER
    )
    while window_size < gram_size:
        step = min(window_size, gram_size - window_size)
        hashes = (
            (hashes[:-step] >> np.uint64(29))
            + hashes[:-step] * _HASH_MULTIPLIER
            + hashes[step:]
        ) * _HASH_MULTIPLIER
        window_size += step

    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    while window_size < depth:
        step = min(window_size - gram_size + 1, depth - window_size)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_size += step

    starts = np.flatnonzero(np.concatenate([[True], minimizers[1:] != minimizers[:-1]]))
    return starts, hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)


def _pack_byte_ngrams(text: bytes, size: int) -> np.ndarray:
    """Pack the `size` bytes at each position into an integer, zero-padding past the end."""
    words = np.ndarray(len(text), ">u8", text + bytes(_GRAM_BYTES), strides=1)
    return words >> np.uint64(8 * (_GRAM_BYTES - size))
