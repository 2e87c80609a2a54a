"""Array-backed regression trees and the NumPy kernels that gradient boosting tasks run on each block of rows.

``derivatives`` arrays stack the gradients and hessians of the log loss along the first axis (Chen and Guestrin,
2016). Histograms store the gradient sum, hessian sum and row count for each node, feature and bin.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

GRADIENT, HESSIAN, N_ROWS = range(3)
# Up to this block size, the row count and hessian sum can be packed into one double without loss of precision.
BLOCK_ROWS = 2**16

_MIN_GAIN = 1e-6
# Derivatives are quantized to multiples of 1 / scale so that their sums are exact. This makes trees independent of
# partitioning, and histogram subtraction gives the same result as direct accumulation.
_QUANTIZATION_SCALE = 2.0**20
_CELLS_IN_CACHE = 2**14
# A node's rows are stored as a boolean mask if they cover at least this fraction of the block, otherwise as indices.
_MIN_MASKED_FRACTION = 1 / 24
# Nodes with fewer rows than this finish their traversal in a single vectorized batch to reduce call overhead.
_MIN_JOINT_BIN_ROWS = 600
_ROWS_PER_JOINT_CELL = 2
_DENSE_FILL_RATIO = 0.75


def _cache_sized_slices(n_items: int, cells_per_item: int) -> Iterator[slice]:
    """Yield slices small enough for each chunk's working arrays to fit in the CPU cache."""
    step = max(1, _CELLS_IN_CACHE // cells_per_item)
    return (slice(start, start + step) for start in range(0, n_items, step))


def _scatter_add(totals: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add doubles in place. NumPy's fast path needs its canonical dtype object, which unpickled arrays lack."""
    np.add.at(totals.view(np.float64), indices, values.view(np.float64))


class Trees(NamedTuple):
    """The nodes of multiple trees, stored as parallel arrays.

    A row moves from node n to the left child ``child[n]``, or to the right child ``child[n] + 1`` if its value of
    ``feature[n]`` exceeds ``cut[n]``. A leaf points to itself and has an infinite threshold, so rows stay there.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int) -> Trees:
        """Create ``n_trees`` single-leaf trees."""
        nodes = np.arange(n_trees)
        return cls(
            nodes,
            np.zeros_like(nodes),
            np.full(n_trees, np.inf),
            nodes.copy(),
            *np.zeros((2, n_trees)),
        )

    @classmethod
    def concatenate(cls, groups: Sequence[Trees]) -> Trees:
        """Concatenate groups of trees in order, offsetting their node indices."""
        offsets = np.cumsum([0, *(len(group.child) for group in groups)])
        shifted = (
            g._replace(roots=g.roots + offset, child=g.child + offset)
            for g, offset in zip(groups, offsets)
        )
        return cls(*map(np.concatenate, zip(*shifted)))

    def grafted(self, leaves: np.ndarray, subtrees: Trees) -> Trees:
        """Return a copy with ``leaves`` replaced by the corresponding ``subtrees``, renumbered breadth-first."""
        merged = Trees.concatenate([self, subtrees])
        n_trees = len(self.roots)
        node_map = np.arange(len(merged.child))
        is_internal = np.isfinite(merged.cut)
        node_map[leaves] = merged.roots[n_trees:]
        levels = [node_map[self.roots]]
        while (parents := levels[-1][is_internal[levels[-1]]]).size:
            levels.append(node_map[merged.child[parents, None] + [0, 1]].ravel())
        order = np.concatenate(levels)
        child = np.where(
            is_internal[order],
            n_trees + 2 * (np.cumsum(is_internal[order]) - 1),
            np.arange(len(order)),
        )
        return Trees(
            np.arange(n_trees),
            merged.feature[order],
            merged.cut[order],
            child,
            merged.value[order],
            merged.gain[order],
        )

    def descend(
        self, block: np.ndarray, rows: np.ndarray, nodes: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the nodes that ``rows`` reach ``depth`` levels below ``nodes``. The two arrays are broadcast."""
        values = block.ravel()
        offsets = rows * block.shape[1]
        for _ in range(depth):
            nodes = self.child.take(nodes) + (
                values.take(self.feature.take(nodes) + offsets) > self.cut.take(nodes)
            )
        return nodes

    def margins(self, block: np.ndarray, depth: int, n_margins: int) -> np.ndarray:
        """Sum the leaf values per margin and row. Trees are assigned to margins round-robin."""
        roots = self.roots.reshape(-1, n_margins, 1)
        rows = np.arange(len(block))
        totals = np.zeros((n_margins, len(block)))
        for row_slice in _cache_sized_slices(len(block), n_margins * 4):
            for root_slice in _cache_sized_slices(
                len(roots), n_margins * len(rows[row_slice])
            ):
                leaves = self.descend(block, rows[row_slice], roots[root_slice], depth)
                totals[:, row_slice] += self.value.take(leaves).sum(axis=0)
        return totals

    def arrivals(
        self, bins: np.ndarray, row_mask: np.ndarray, node_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the tree, leaf and row indices for each row in ``row_mask`` that reaches a leaf in ``node_mask``.

        Large nodes are split with one vectorized comparison on a byte column, which is much cheaper than per-row
        traversal and keeps their rows contiguous. ``node_mask`` must include all ancestors of the selected leaves.
        """
        stack = [
            (tree, root, row_mask)
            for tree, root in enumerate(self.roots)
            if node_mask[root]
        ]
        finished, deferred = [], []
        while stack:
            tree, node, rows = stack.pop()
            child = self.child[node]
            n_rows = np.count_nonzero(rows) if rows.dtype == bool else len(rows)
            should_stop = child == node or n_rows < _MIN_JOINT_BIN_ROWS
            if rows.dtype == bool and (
                should_stop or n_rows < _MIN_MASKED_FRACTION * len(rows)
            ):
                rows = rows.nonzero()[0]
            if should_stop:
                (finished if child == node else deferred).append((tree, node, rows))
                continue
            column = bins[:, self.feature[node]]
            is_mask = rows.dtype == bool
            goes_right = (column if is_mask else column.take(rows)) > int(
                self.cut[node]
            )
            for next_node, branch_mask in (
                (child, ~goes_right),
                (child + 1, goes_right),
            ):
                if node_mask[next_node]:
                    stack.append(
                        (
                            tree,
                            next_node,
                            (
                                rows & branch_mask
                                if is_mask
                                else rows.compress(branch_mask)
                            ),
                        )
                    )

        trees, nodes, row_groups = zip(*finished, *deferred)
        lengths = list(map(len, row_groups))
        trees, nodes, rows = (
            np.repeat(trees, lengths),
            np.repeat(nodes, lengths),
            np.concatenate(row_groups),
        )
        n_finished = sum(lengths[: len(finished)])
        active = np.arange(n_finished, len(rows))
        flat_bins = bins.T.ravel()
        should_descend = node_mask & np.isfinite(self.cut)
        while active.size:
            current = nodes.take(active)
            goes_right = flat_bins.take(
                self.feature.take(current) * len(bins) + rows.take(active)
            ) > self.cut.take(current)
            nodes[active] = current = self.child.take(current) + goes_right
            active = active.compress(should_descend.take(current))
        selected = n_finished + np.flatnonzero(node_mask.take(nodes[n_finished:]))
        for array in (trees, nodes, rows):
            array[n_finished : n_finished + len(selected)] = array.take(selected)
        return tuple(
            array[: n_finished + len(selected)] for array in (trees, nodes, rows)
        )

    def leading_to(self, leaves: np.ndarray, depth: int) -> np.ndarray:
        """Return a node mask selecting ``leaves`` and their ancestors up to ``depth`` levels above."""
        node_mask = np.zeros(len(self.child), bool)
        internal = np.flatnonzero(np.isfinite(self.cut))
        node_mask[leaves] = True
        for _ in range(depth):
            node_mask[internal] = (
                node_mask[self.child[internal]] | node_mask[self.child[internal] + 1]
            )
        return node_mask

    def added_to(self, margins: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return ``margins`` plus the leaf values of the binned rows. Trees are assigned to margins round-robin."""
        trees, leaves, rows = self.arrivals(
            bins, np.ones(len(bins), bool), np.ones(len(self.child), bool)
        )
        totals = margins.copy()
        margin_offsets = np.arange(len(self.roots)) % len(margins) * len(bins)
        _scatter_add(
            totals.ravel(), margin_offsets.take(trees) + rows, self.value.take(leaves)
        )
        return totals


class HistogramEntries(NamedTuple):
    """One block's histogram inputs: gradient-hessian pairs, each with a row index into ``bins`` and a node slot."""

    bins: np.ndarray
    rows: np.ndarray
    slots: np.ndarray
    derivatives: np.ndarray


class NodeRows(NamedTuple):
    """Format for shuffling rows by node: binned columns, node IDs and derivatives, with rows on the last axis."""

    columns: np.ndarray
    nodes: np.ndarray
    derivatives: np.ndarray

    def entries(self, node_to_slot: np.ndarray) -> Iterator[HistogramEntries]:
        """Yield batches of histogram entries, sorted by slot, for the rows whose node has a slot."""
        rows = np.flatnonzero((node_to_slot >= 0).take(self.nodes))
        slots = node_to_slot.take(self.nodes.take(rows))
        sort_order = np.argsort(
            slots.astype(np.min_scalar_type(len(node_to_slot))), kind="stable"
        )
        for start in range(0, len(rows), BLOCK_ROWS):
            batch_rows, batch_slots = (
                array.take(sort_order[start : start + BLOCK_ROWS])
                for array in (rows, slots)
            )
            yield HistogramEntries(
                self.columns.T,
                batch_rows,
                batch_slots,
                self.derivatives.take(batch_rows, axis=1).astype(float),
            )

    def one_level_down(self, trees: Trees) -> NodeRows:
        """Return a copy with each row advanced to its child node in ``trees``."""
        flat_indices = trees.feature.take(self.nodes) * len(self.nodes) + np.arange(
            len(self.nodes)
        )
        goes_right = self.columns.take(flat_indices) > trees.cut.take(self.nodes)
        return self._replace(nodes=trees.child.take(self.nodes) + goes_right)


class SparseHistograms(NamedTuple):
    """Format for shuffling histograms that stores only non-empty cells, since deep nodes have few of them."""

    shape: tuple[int, ...]
    places: np.ndarray | None
    values: np.ndarray

    @classmethod
    def of(cls, histograms: np.ndarray) -> SparseHistograms:
        """Convert histograms to sparse form, keeping them dense if most cells are non-empty."""
        values = histograms.reshape(len(histograms), -1)
        indices = np.flatnonzero(histograms[N_ROWS] > 0)
        if len(indices) > _DENSE_FILL_RATIO * values.shape[1]:
            return cls(histograms.shape, None, values)
        return cls(
            histograms.shape,
            indices.astype(np.min_scalar_type(values.shape[1])),
            values.take(indices, axis=1),
        )

    def add_to(self, totals: np.ndarray) -> None:
        """Add these histograms to ``totals`` in place. It must be contiguous and have the same ``shape``."""
        for total, values in zip(totals.reshape(len(totals), -1), self.values):
            if self.places is None:
                total += values
            else:
                _scatter_add(total, self.places, values)


class Splits(NamedTuple):
    """The best split for each node.

    ``sides`` holds the gradient sum, hessian sum and row count of both children. ``gain`` is 0 if no split exceeds
    the minimum gain.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


def to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Apply softmax along the first axis. A single margin is treated as the log odds of the positive class."""
    if len(margins) == 1:
        margins = np.vstack([np.zeros_like(margins), margins])
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def compute_loss_derivatives(
    margins: np.ndarray, labels: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return the quantized gradients and hessians at flat ``indices`` into ``margins``.

    The softmax hessian is doubled to give an upper bound.
    """
    if len(margins) == 1:
        margins = margins.take(indices, axis=1)
        labels = labels.take(indices)
        indices = np.arange(len(indices))
    probabilities = to_probabilities(margins)
    one_hot = (
        labels
        == np.arange(len(probabilities), dtype=labels.dtype)[-len(margins) :, None]
    )
    selected_probs = probabilities[-len(margins) :].take(indices)
    derivatives = np.stack(
        [selected_probs - one_hot.take(indices), selected_probs * (1 - selected_probs)]
    )
    derivatives *= [
        [_QUANTIZATION_SCALE],
        [_QUANTIZATION_SCALE if len(margins) == 1 else 2 * _QUANTIZATION_SCALE],
    ]
    return np.multiply(
        np.rint(derivatives, out=derivatives), 1 / _QUANTIZATION_SCALE, out=derivatives
    )


def build_histograms(
    parts: Iterable[HistogramEntries], n_slots: int, n_features: int, n_bins: int
) -> np.ndarray:
    """Aggregate all entries into histograms. Each part must have at most ``BLOCK_ROWS`` entries per slot."""
    histograms = np.zeros((3, n_slots, n_features, n_bins))
    for bins, rows, slots, (gradients, hessians) in parts:
        # Pack all three statistics into a complex number so one scatter-add sums them. The real part is the gradient.
        # The imaginary part is the hessian, with the row count in high bits that a block's hessian sum cannot reach.
        weights = np.empty(len(rows), complex)
        weights.real, weights.imag = gradients, hessians + BLOCK_ROWS
        packed = _accumulate_histograms(
            bins.T, rows, slots, weights, n_slots, n_bins
        ).swapaxes(0, 1)
        for chunk in _cache_sized_slices(n_slots, n_features * n_bins):
            counts = np.floor(packed[chunk].imag * (1 / BLOCK_ROWS))
            histograms[GRADIENT, chunk] += packed[chunk].real
            histograms[HESSIAN, chunk] += packed[chunk].imag - counts * BLOCK_ROWS
            histograms[N_ROWS, chunk] += counts
    return histograms


def _accumulate_histograms(
    columns: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    weights: np.ndarray,
    n_slots: int,
    n_bins: int,
) -> np.ndarray:
    """Sum ``weights`` per feature, slot and bin.

    Long runs of the same slot use a joint histogram for each pair of features, which halves the scatter-adds.
    """
    sums = np.zeros((len(columns), n_slots, n_bins), complex)
    run_bounds = np.concatenate(
        [[0], np.flatnonzero(slots[1:] != slots[:-1]) + 1, [len(slots)]]
    )
    is_long_run = np.diff(run_bounds) >= _ROWS_PER_JOINT_CELL * n_bins**2
    if is_long_run.any():
        n_pairs = len(columns) // 2
        joint_bins = np.multiply(columns[::2], n_bins, dtype=np.uint16)
        joint_bins[:n_pairs] += columns[1::2]
        for start, end in zip(
            run_bounds[:-1][is_long_run], run_bounds[1:][is_long_run]
        ):
            joint_sums = np.zeros((len(joint_bins), n_bins, n_bins), complex)
            batch_rows = rows[start:end]
            batch_weights = weights[start:end]
            for histogram, column in zip(
                joint_sums.reshape(len(joint_sums), -1), joint_bins
            ):
                np.add.at(
                    histogram,
                    column.take(batch_rows, mode="wrap").astype(np.intp),
                    batch_weights,
                )
            sums[::2, slots[start]] += joint_sums.sum(axis=2)
            sums[1::2, slots[start]] += joint_sums[:n_pairs].sum(axis=1)
        remaining = np.flatnonzero(np.repeat(~is_long_run, np.diff(run_bounds)))
        rows = rows[remaining]
        slots = slots[remaining]
        weights = weights[remaining]
    for chunk in _cache_sized_slices(len(rows), 1):
        batch_rows = rows[chunk]
        slot_offsets = slots[chunk] * n_bins
        batch_weights = weights[chunk]
        for histogram, column in zip(sums.reshape(len(sums), -1), columns):
            np.add.at(
                histogram,
                slot_offsets + column.take(batch_rows, mode="wrap"),
                batch_weights,
            )
    return sums


def find_best_splits(
    histograms: np.ndarray, l2: float, min_child_weight: float
) -> Splits:
    """Find the split that most reduces the regularized loss for each node.

    ``histograms`` must be fully aggregated. Ties go to the first candidate split.
    """

    def score(stats: np.ndarray) -> np.ndarray:
        return stats[GRADIENT] ** 2 / (stats[HESSIAN] + l2)

    _, n_nodes, n_features, n_bins = histograms.shape
    parent = histograms[:, :, 0].sum(axis=2)
    cumsum_matrix = np.tri(n_bins).T
    best_index = np.zeros(n_nodes, int)
    gain = np.zeros(n_nodes)
    for nodes in _cache_sized_slices(n_nodes, n_features * n_bins):
        left = (
            histograms[:N_ROWS, nodes].reshape(2, -1, n_bins) @ cumsum_matrix
        ).reshape(2, -1, n_features * n_bins)
        right = parent[:N_ROWS, nodes, None] - left
        scores = (score(left) + score(right)) * (
            np.minimum(left[HESSIAN], right[HESSIAN]) >= min_child_weight
        )
        best_index[nodes], gain[nodes] = scores.argmax(axis=1), scores.max(
            axis=1
        ) - score(parent[:, nodes])
    feature, cut = np.divmod(best_index, n_bins)
    left = np.sum(
        histograms[:, np.arange(n_nodes), feature] * cumsum_matrix.T[cut], axis=2
    )
    return Splits(
        feature,
        cut,
        np.where(gain > _MIN_GAIN, gain, 0.0),
        np.stack([left.T, (parent - left).T], axis=1),
    )
