"""The gap-weighted subsequence kernel on words (Lodhi, Saunders, Shawe-Taylor, Cristianini and Watkins, 2002).

A word's features are all its three-character subsequences, including start and end markers, each weighted by
a factor of ``DECAY`` per skipped character. Inserting a character therefore down-weights features but removes
none. The kernel is the cosine similarity between two words' feature vectors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featurewatch.llm.batches import flatten_bytes, offsets_from_lengths

DECAY = 0.5
MAX_ALPHABET = 127
BLOCK_VALUES = 2**18


class Landmarks:
    """Reference words for the kernel. Characters outside their ``MAX_ALPHABET`` most frequent share one code."""

    def __init__(self, words: Sequence[str]) -> None:
        self.words = pa.array(words, pa.string())
        alphabet = [
            ord(char) for char, _ in Counter("".join(words)).most_common(MAX_ALPHABET)
        ]
        # Code 0 is for out-of-vocabulary characters, followed by the start and end markers.
        self._codes = np.zeros(max(alphabet, default=1) + 2, np.int32)
        self._codes[[0, 1, *alphabet]] = np.arange(1, len(alphabet) + 3)
        self._base = len(alphabet) + 3

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        result = np.zeros((len(words), len(self.words)))
        for start in range(0, len(self.words), 64):
            block = self.words[start : start + 64]
            batches = list(self._subsequences(block))
            unique_keys = np.unique(
                np.concatenate([keys.ravel() for _, keys, _ in batches])
            )
            key_to_row = np.zeros(self._base**3, np.int32)
            key_to_row[unique_keys] = np.arange(1, len(unique_keys) + 1)
            features = np.zeros((len(unique_keys) + 1, len(block)), np.float32)
            for word_indices, keys, weights in batches:
                np.add.at(features, (key_to_row[keys], word_indices), weights[:, None])
            for word_indices, keys, weights in self._subsequences(
                words, BLOCK_VALUES // 16
            ):
                result[word_indices, start : start + 64] = np.tensordot(
                    weights, features[key_to_row[keys]], 1
                )
        return result / np.outer(_norms(words), _norms(self.words))

    def combine(self, coefficients: np.ndarray) -> np.ndarray:
        """Build the subsequence weight table that :meth:`evaluate` uses to compute ``kernel(words) @ coefficients``."""
        weight_table = np.zeros(self._base**3)
        scaled_coefficients = coefficients / _norms(self.words)
        for word_indices, keys, weights in self._subsequences(self.words):
            np.add.at(
                weight_table, keys, np.outer(weights, scaled_coefficients[word_indices])
            )
        return weight_table.astype(np.float32)

    def evaluate(self, words: pa.Array, weight_table: np.ndarray) -> np.ndarray:
        """Evaluate a linear combination of landmark kernels, at a cost independent of the number of landmarks."""
        sums = np.zeros(len(words))
        for word_indices, keys, weights in self._subsequences(words):
            sums[word_indices] = weights @ weight_table.take(keys)
        return sums / _norms(words)

    def _subsequences(
        self, words: pa.Array, block_size: int = BLOCK_VALUES
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield word indices, subsequence keys (one column per word) and weights for batches of equal-length words."""
        for word_indices, code_points in _group_by_length(words):
            codes = self._codes.take(code_points, mode="clip")
            positions = np.arange(len(code_points))
            first, middle, last = np.nonzero(
                (positions[:, None, None] < positions[:, None])
                & (positions[:, None] < positions)
            )
            weights = (DECAY ** (last - first - 2)).astype(np.float32)
            batch_size = block_size // len(first) + 1
            for start in range(0, len(word_indices), batch_size):
                batch = codes[:, start : start + batch_size]
                keys = (
                    (batch * self._base**2)[first]
                    + (batch * self._base)[middle]
                    + batch[last]
                )
                yield word_indices[start : start + batch_size], keys, weights


def _group_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and code points for each word length, one column per word, padded with markers 0 and 1."""
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    offsets = offsets_from_lengths(lengths)
    for length in np.flatnonzero(np.bincount(lengths)[1:]) + 1:
        word_indices = np.flatnonzero(lengths == length)
        chars = code_points[offsets[word_indices] + np.arange(length)[:, None]]
        yield word_indices, np.pad(chars, ((1, 1), (0, 0)), constant_values=(0, 1))


def _norms(words: pa.Array) -> np.ndarray:
    """Compute feature norms. Each pair of equal characters adds the product of decayed matches before and after it."""
    squared_norms = np.ones(len(words))
    for word_indices, code_points in _group_by_length(words):
        positions = np.arange(len(code_points))
        batch_size = BLOCK_VALUES // 4 // len(code_points) ** 2 + 1
        decay_matrix = np.tril(
            DECAY ** np.abs(positions[:, None] - positions - 1), -1
        ).astype(np.float32)
        for start in range(0, len(word_indices), batch_size):
            batch = code_points[:, start : start + batch_size]
            matches = (batch[:, None] == batch).astype(np.float32)
            before, after = (
                decay @ np.tensordot(decay, matches, 1)
                for decay in (decay_matrix, decay_matrix.T.copy())
            )
            squared_norms[word_indices[start : start + batch_size]] = np.einsum(
                "ijw,ijw,ijw->w", matches, before, after
            )
    return np.sqrt(squared_norms)
