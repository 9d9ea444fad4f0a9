"""Batch scoring and exact path-dependent TreeSHAP values for tree ensembles.

TreeSHAP (Lundberg, Erion and Lee, 2018) evaluates a coalition of features by following the row's branch at splits
on those features and averaging both children, weighted by training row count, at all other splits. The result
is a sum over leaves, where each leaf contributes a product with one factor per feature on its path: ``o`` if the
feature is in the coalition (1 if the row satisfies all the path's conditions on it, else 0) and ``z`` otherwise
(the cover fraction, i.e. the fraction of training rows that satisfy them). The Shapley value of such a product is

    (o[j] - z[j]) * integral over t from 0 to 1 of the product over k != j of (z[k] + t * (o[k] - z[k]))

and Gauss-Legendre quadrature evaluates this polynomial integral exactly. It depends on the row only through
the bits ``o``, so it is computed once per bit pattern and then looked up for each row.

This module runs on executors and imports nothing else from the package.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# A path's feature bitmask must fit in a 64-bit integer.
MAX_PATH_FEATURES = 63
# Maximum splits per lookup table. A tree of depth 4 needs two tables and a tree of depth 6 needs eight.
MAX_TABLE_SPLITS = 10
MAX_TABLE_DEPTH = 6
# Per-task memory budget for a model's lookup tables. Trees over budget fall back to per-leaf computation.
MAX_TABLE_BYTES = 2**25


class Leaf(NamedTuple):
    """A leaf node with one weighted value per model output."""

    values: tuple[float, ...]


class Split(NamedTuple):
    """A split node testing ``feature <= threshold``. ``left_share`` is the fraction of its training rows sent left.

    With a NaN threshold the test is false for every number, even -Infinity, so only missing values can go left.
    """

    feature: int
    threshold: float
    missing_left: bool
    left: int
    right: int
    left_share: float


class Ensemble(NamedTuple):
    """An additive tree ensemble producing ``n_outputs`` scores. Each tree is a tuple of nodes, root first."""

    features: tuple[str, ...]
    trees: tuple[tuple[Split | Leaf, ...], ...]
    n_outputs: int = 1

    def output(self, output_index: int) -> Ensemble:
        """Return the model for a single output, such as the probability of one class."""
        trees = tuple(
            tuple(
                Leaf((node.values[output_index],)) if isinstance(node, Leaf) else node
                for node in tree
            )
            for tree in self.trees
        )
        return Ensemble(self.features, trees)

    def base_values(self) -> np.ndarray:
        """Return the expected scores when no features are known."""
        expected = np.zeros(self.n_outputs)
        for leaf, fractions, _ in self._paths(np.empty((len(self.features), 0))):
            expected += np.multiply(leaf.values, np.prod(list(fractions.values())))
        return expected

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Return scores of shape (outputs, rows) for ``values`` of shape (features, rows), with NaN as missing."""
        scores = np.zeros((self.n_outputs, values.shape[1]))
        for tree in self.trees:
            stack = [(tree[0], np.arange(values.shape[1]))]
            while stack:
                node, rows = stack.pop()
                if isinstance(node, Leaf):
                    scores[:, rows] += np.array(node.values)[:, None]
                elif rows.size:
                    left = _goes_left(node, values[node.feature][rows])
                    stack += [
                        (tree[node.left], rows[left]),
                        (tree[node.right], rows[~left]),
                    ]
        return scores

    def shap_values(self, values: np.ndarray) -> np.ndarray:
        """Return SHAP values of shape (outputs, features, rows)."""
        shap = np.zeros((self.n_outputs, *values.shape))
        _accumulate_shap(shap, self._paths(values), {})
        return shap

    def explain(self, values: np.ndarray) -> np.ndarray:
        """Return a single-output model's scores stacked above its SHAP values, with shape (1 + features, rows)."""
        return np.vstack([self.scores(values), self.shap_values(values)[0]])

    def _paths(
        self, values: np.ndarray
    ) -> Iterator[tuple[Leaf, dict[int, float], np.ndarray]]:
        """Yield each leaf, its path's cover fractions ``z``, and a per-row bitmask of features failing the path."""
        for tree in self.trees:
            yield from _tree_paths(tree, range(len(tree)), values, _evaluate_split)


class _LookupTable(NamedTuple):
    """A subtree's contributions to ``scores`` and per-feature ``shap``, indexed by the outcomes of ``splits``."""

    splits: list[Split]
    scores: np.ndarray
    shap: dict[int, np.ndarray]


class Explainer:
    """Compute an ensemble's SHAP values over many batches using cached lookup tables.

    A small subtree's contribution depends only on its own splits and its ancestors. It is precomputed on first use
    for every outcome of those splits, so each row needs one lookup per subtree instead of one per leaf.
    """

    def __init__(self, model: Ensemble) -> None:
        self.model = model
        self._tables: list[_LookupTable] = []
        self._rest: Ensemble | None = None

    def scores(self, values: np.ndarray) -> np.ndarray:
        """See :meth:`Ensemble.scores`."""
        return self.model.scores(values)

    def shap_values(self, values: np.ndarray) -> np.ndarray:
        """See :meth:`Ensemble.shap_values`."""
        return self._look_up(values)[1]

    def explain(self, values: np.ndarray) -> np.ndarray:
        """See :meth:`Ensemble.explain`."""
        scores, shap = self._look_up(values)
        return np.vstack([scores + self._rest.scores(values), shap[0]])

    def _look_up(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return scores for the trees that have lookup tables, and SHAP values for all trees."""
        if self._rest is None:
            self._tabulate()
        scores = np.zeros((values.shape[1], self.model.n_outputs))
        shap = np.zeros((len(values), *scores.shape))
        for table in self._tables:
            outcomes = np.zeros(len(scores), np.uint16)
            for split in reversed(table.splits):
                outcomes += outcomes
                outcomes |= _evaluate_split(split, values)
            outcomes = outcomes.astype(np.intp)
            scores += table.scores.take(outcomes, axis=0)
            for feature, shap_by_outcome in table.shap.items():
                shap[feature] += shap_by_outcome.take(outcomes, axis=0)
        return scores.T, self._rest.shap_values(values) + shap.transpose(2, 0, 1)

    def _tabulate(self) -> None:
        fallback_trees = []
        remaining_bytes = MAX_TABLE_BYTES
        quadratures = {}
        for tree in self.model.trees:
            if remaining_bytes <= 0 or not _is_within_depth(tree, 0, MAX_TABLE_DEPTH):
                fallback_trees.append(tree)
                continue
            for node_ids in _find_small_subtrees(tree, 0, []):
                table = _build_lookup_table(tree, node_ids, self.model, quadratures)
                self._tables.append(table)
                remaining_bytes -= table.scores.nbytes * (1 + len(table.shap))
        self._rest = self.model._replace(trees=tuple(fallback_trees))


def _is_within_depth(
    tree: Sequence[Split | Leaf], node_id: int, max_depth: int
) -> bool:
    if isinstance(node := tree[node_id], Leaf):
        return True
    return max_depth > 0 and all(
        _is_within_depth(tree, child, max_depth - 1)
        for child in (node.left, node.right)
    )


def _find_small_subtrees(
    tree: Sequence[Split | Leaf], root_id: int, ancestors: list[int]
) -> Iterator[list[int]]:
    """Yield the node ids, including ancestors, of each maximal subtree that fits in a lookup table."""
    subtree = [root_id]
    for node_id in subtree:
        if isinstance(node := tree[node_id], Split):
            subtree += [node.left, node.right]
    if len(ancestors) + len(subtree) // 2 <= MAX_TABLE_SPLITS:
        yield ancestors + subtree
    else:
        for child in subtree[1:3]:
            yield from _find_small_subtrees(tree, child, [*ancestors, root_id])


def _build_lookup_table(
    tree: Sequence[Split | Leaf],
    node_ids: list[int],
    model: Ensemble,
    quadratures: dict,
) -> _LookupTable:
    splits = [tree[node_id] for node_id in node_ids if isinstance(tree[node_id], Split)]
    bits = (np.arange(2 ** len(splits)) >> np.arange(len(splits))[:, None] & 1).astype(
        bool
    )
    paths = list(
        _tree_paths(
            tree, node_ids, bits, lambda split, outcomes: outcomes[splits.index(split)]
        )
    )
    scores = np.zeros((bits.shape[1], model.n_outputs))
    for leaf, _, fail_mask in paths:
        scores[fail_mask == 0] = leaf.values
    shap = np.zeros((model.n_outputs, len(model.features), bits.shape[1]))
    _accumulate_shap(shap, paths, quadratures)
    return _LookupTable(
        splits,
        scores,
        {split.feature: shap[:, split.feature].T.copy() for split in splits},
    )


def _tree_paths(
    tree: Sequence[Split | Leaf],
    node_ids: Container[int],
    values: np.ndarray,
    goes_left: Callable[[Split, np.ndarray], np.ndarray],
) -> Iterator[tuple[Leaf, dict[int, float], np.ndarray]]:
    """Yield the paths of one tree that stay within ``node_ids``, in the format of :meth:`Ensemble._paths`."""
    stack = [(tree[0], {}, np.zeros(values.shape[1], dtype=np.int64))]
    while stack:
        node, fractions, fail_mask = stack.pop()
        if isinstance(node, Leaf):
            yield node, fractions, fail_mask
            continue
        left = goes_left(node, values)
        bit = 1 << [*fractions, node.feature].index(node.feature)
        cumulative = fractions.get(node.feature, 1.0)
        for child, fraction, fails in (
            (node.left, node.left_share, ~left),
            (node.right, 1 - node.left_share, left),
        ):
            if child in node_ids:
                stack.append(
                    (
                        tree[child],
                        fractions | {node.feature: cumulative * fraction},
                        fail_mask | fails * bit,
                    )
                )


def _accumulate_shap(
    shap: np.ndarray, paths: Iterable[tuple], quadratures: dict
) -> None:
    """Add each leaf's contribution in place to ``shap``, which has shape (outputs, features, rows)."""
    for leaf, fractions, fail_mask in paths:
        depth = len(fractions)
        if depth not in quadratures:
            points, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
            quadratures[depth] = (points + 1) / 2, weights / 2
        if 2**depth <= fail_mask.size:
            patterns = np.arange(2**depth)
            pattern_indices = fail_mask
        else:
            patterns, pattern_indices = np.unique(fail_mask, return_inverse=True)
        unit_shap = _path_credit(
            np.array(list(fractions.values())), patterns, *quadratures[depth]
        )
        for output, value in enumerate(leaf.values):
            for feature, shap_by_pattern in zip(fractions, unit_shap * value):
                shap[output, feature] += shap_by_pattern[pattern_indices]


def _evaluate_split(split: Split, values: np.ndarray) -> np.ndarray:
    return _goes_left(split, values[split.feature])


def _goes_left(split: Split, values: np.ndarray) -> np.ndarray:
    passes = values <= split.threshold
    return passes | np.isnan(values) if split.missing_left else passes


def _path_credit(
    fractions: np.ndarray, patterns: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the Shapley value of each path feature per bit pattern, assuming a leaf value of 1."""
    passes = 1 - (patterns >> np.arange(len(fractions))[:, None] & 1)
    delta = passes - fractions[:, None]
    factors = fractions[:, None, None] + delta[:, :, None] * points
    # A factor is 0 only where its delta is also 0, so the placeholder divisor does not affect the result.
    leave_one_out = factors.prod(axis=0) / np.where(factors > 0, factors, 1.0)
    return delta * (leave_one_out * weights).sum(axis=2)
