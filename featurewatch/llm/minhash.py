"""Text shingling and MinHash sketches for LSH with tensored banding."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from featurewatch.llm.batches import (
    list_array,
    map_chunks,
    offsets_from_lengths,
    segment_ids,
    concat_ranges,
    reduce_segments,
    split_words,
)

PARITY_WORDS = 16


class SimilarityConfig(NamedTuple):
    """Similarity threshold and recall settings for near-duplicate detection.

    A text's shingles are its distinct n-grams of ``shingle_words`` words; a shorter text forms a single
    shingle. Words are split on ASCII whitespace, and A-Z is lowercased. Two sets match if their Jaccard
    similarity is at least ``min_percent`` percent.

    A sketch is a small collection of half keys, each combining ``half_key_hashes`` minhashes. Every pair of half
    keys forms the key of one hash table. Enough are used to keep the false-negative rate at the threshold within
    ``miss_rate``: 24 by default, so 72 minhashes key 276 tables that would otherwise need 1,656.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_key_hashes: int = 3
    miss_rate: float = 1e-6

    def half_keys(self) -> int:
        """Return the number of half keys per sketch. A pair is missed if fewer than two half keys match."""
        if not (
            0 < self.min_percent <= 100
            and min(self.shingle_words, self.half_key_hashes, self.miss_rate) > 0
        ):
            raise ValueError(
                f"all settings must be positive, and min_percent at most 100: {self}"
            )
        p_match = (self.min_percent / 100) ** self.half_key_hashes
        return next(
            m
            for m in itertools.count(2)
            if (1 - p_match) ** (m - 1) * (1 + (m - 1) * p_match) <= self.miss_rate
        )


def sketch(text: Column, similarity: SimilarityConfig) -> Column:
    """Compute the ``size``, 128-bit ``digest`` and MinHash half keys (``halves``) of a text's shingle set."""
    shape = (similarity.half_keys(), similarity.half_key_hashes)
    multipliers = _splitmix64_finalize(
        np.arange(1, np.prod(shape) + 1, dtype=np.uint64)
    ).reshape(shape) | np.uint64(1)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, similarity.shingle_words)
        half_keys = np.zeros((len(multipliers), len(texts)), np.uint64)
        for half_key, key_multipliers in zip(half_keys, multipliers):
            for multiplier in key_multipliers:
                half_key[:] = _splitmix64_finalize(
                    half_key
                    + reduce_segments(np.minimum, shingles * multiplier, offsets)
                )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        fields = [
            np.diff(offsets),
            pa.array(digests),
            list_array(half_keys.T.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "halves"])

    return map_chunks(
        text, compute_sketches, "size long, digest binary, halves array<long>"
    )


def shingle_set(text: Column, similarity: SimilarityConfig) -> Column:
    """Compute a text's full set of ``shingles`` as 64-bit hashes, with its ``size`` and ``parity`` bitmap.

    Each shingle flips one bit, so the Hamming distance of two bitmaps is at most the sets' symmetric difference size.
    """

    def compute_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, similarity.shingle_words)
        parity = np.zeros((len(texts), PARITY_WORDS), np.uint64)
        np.bitwise_xor.at(
            parity,
            (segment_ids(offsets), shingles // 64 % PARITY_WORDS),
            np.uint64(1) << shingles % 64,
        )
        shingle_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )
        fields = [np.diff(offsets), list_array(parity.view(np.int64)), shingle_lists]
        return pa.StructArray.from_arrays(fields, ["size", "parity", "shingles"])

    return map_chunks(
        text, compute_sets, "size long, parity array<long>, shingles array<long>"
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)

    shingles = np.zeros(len(starts), np.uint64)
    for step in range(shingle_words):
        shingles = _splitmix64_finalize(
            shingles + hashes.take(starts + step, mode="clip") * (starts + step < ends)
        )
    offsets = offsets_from_lengths(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    distinct_mask = np.ones(len(shingles), bool)
    distinct_mask[1:] = (shingles[1:] != shingles[:-1]) | (ends[1:] != ends[:-1])
    return shingles[distinct_mask], offsets_from_lengths(distinct_mask)[offsets]


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer with its published constants."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
