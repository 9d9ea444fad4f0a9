"""Apply the ranked merges of a BPE vocabulary to words."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd

from featurewatch.llm.batches import concat_ranges

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap.
MAX_SHORT_WORD_LENGTH = 96
NO_MERGE = np.iinfo(np.uint32).max


class MergeTable:
    """Lookup table of BPE merges. ``merges`` maps adjacent token id pairs to a merged id, lowest rank first."""

    def __init__(self, merges: Mapping[tuple[int, int], int]) -> None:
        self.pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        self.results = np.array(list(merges.values()), np.uint32)

    def merge_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge each word ``tokens[offsets[i]:offsets[i + 1]]`` in place and return the new lengths."""
        lengths = np.diff(offsets)
        for word_indices, merged in self._merge_short(tokens, offsets):
            width = merged.shape[1]
            tokens[offsets[word_indices, None] + np.arange(width)] = merged
            lengths[word_indices] = width
        for word_idx in np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH):
            merged = self._merge_long(tokens[offsets[word_idx] : offsets[word_idx + 1]])
            tokens[offsets[word_idx] : offsets[word_idx] + len(merged)] = merged
            lengths[word_idx] = len(merged)
        return lengths

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _merge_short(
        self, flat_tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and tokens of fully merged words, batched by descending token count.

        Words with the same token count share two contiguous arrays: their tokens, and the rank of each
        adjacent pair. Each iteration applies one merge per word, then extends the batch with the words
        whose original length equals the new token count.
        """
        lengths = np.diff(offsets)
        max_width = lengths[lengths <= MAX_SHORT_WORD_LENGTH].max(initial=1)
        word_indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.uint32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = flat_tokens[
                concat_ranges(offsets[new_indices], lengths[new_indices])
            ].reshape(-1, width)
            word_indices = np.concatenate([word_indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(word_indices)), merge_pos] != NO_MERGE
            yield word_indices[~can_merge], tokens[~can_merge]
            word_indices = word_indices[can_merge]
            tokens, ranks = self._delete_boundary(
                tokens[can_merge], ranks[can_merge], merge_pos[can_merge]
            )
        yield word_indices, tokens

    def _delete_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the token pair at ``merge_pos`` in each word and recompute the adjacent ranks."""
        n_words, width = ranks.shape
        rows = np.arange(n_words)
        tokens[rows, merge_pos + 1] = self.results[ranks[rows, merge_pos]]
        tokens = np.delete(tokens.ravel(), rows * (width + 1) + merge_pos).reshape(
            n_words, width
        )
        ranks = np.delete(ranks.ravel(), rows * width + merge_pos).reshape(
            n_words, width - 1
        )
        for boundary in (merge_pos - 1, merge_pos):
            valid_rows = np.flatnonzero((boundary >= 0) & (boundary < width - 1))
            pos = boundary[valid_rows]
            ranks[valid_rows, pos] = self._ranks(
                tokens[valid_rows, pos], tokens[valid_rows, pos + 1]
            )
        return tokens, ranks

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Merge a long word using a heap and a linked list of tokens, in the same order as ``_merge_short``."""
        tokens, end = word.tolist(), len(word)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        ranks = self._ranks(word[:-1], word[1:]).tolist()
        heap = [
            (rank, left, tokens[left], tokens[left + 1])
            for left, rank in enumerate(ranks)
            if rank != NO_MERGE
        ]
        heapq.heapify(heap)
        while heap:
            rank, left, *expected = heapq.heappop(heap)
            right = next_idx[left]
            if right == end or [tokens[left], tokens[right]] != expected:
                continue
            tokens[left], tokens[right] = int(self.results[rank]), None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for first, second in ((prev_idx[left], left), (left, next_idx[left])):
                if (
                    first >= 0
                    and second < end
                    and (key := tokens[first] << 32 | tokens[second]) in self.pairs
                ):
                    heapq.heappush(
                        heap,
                        (self.pairs.get_loc(key), first, tokens[first], tokens[second]),
                    )
        return [token for token in tokens if token is not None]
