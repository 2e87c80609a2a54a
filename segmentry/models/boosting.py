"""Multiclass gradient-boosted trees, trained with distributed histogram aggregation.

MLlib only supports binary boosting. Here each round adds one tree per class and completes before the next starts:

- Each pass over the cached rows grows the round's trees by one level. Tasks aggregate the loss derivatives into
  histograms. The non-empty cells are shuffled by node, and reducers merge them and select the splits. If a level's
  histograms total only a few megabytes, they are collected to the driver instead, which avoids the second stage.
- For a large node, only the smaller child is aggregated; its sibling is derived by histogram subtraction.
  Nodes with too little weight to split are skipped, and leaf values are computed from the parent's split.
- Below the roots, once every splittable node is small, the rows are shuffled by node instead, and reducers grow all
  remaining levels locally. The rows of large nodes are never shuffled.
- Passes are shared across classes and across multiple fits, such as cross-validation folds.

The loop uses an RDD because its state consists of NumPy blocks and query planning would cost more than a pass.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from segmentry.functions.draws import DEFAULT_SEED
from segmentry.models.binning import (
    MAX_BINS,
    ROWS_PER_TASK,
    BinnedRows,
    Block,
    bin_rows,
)
from segmentry.models.boosted_model import BoostedModel
from segmentry.models.cached_state import CachedState
from segmentry.models.trees import (
    GRADIENT,
    HESSIAN,
    N_ROWS,
    HistogramEntries,
    NodeRows,
    SparseHistograms,
    Splits,
    Trees,
    find_best_splits,
    build_histograms,
    compute_loss_derivatives,
)
from segmentry.session import freeze_imports, run_concurrently, ship_package

_ROUNDS_PER_REFRESH = 2
# Collect a node's histogram for subtraction only if that is cheaper than re-aggregating its rows and the node
# holds at least this fraction of all rows, which bounds the number of retained histograms.
_LARGE_NODE_ROWS = 1_500
_LARGE_NODE_SHARE = 1 / 64
# Collect histograms instead of shuffling them up to this many cells (25 bytes each) across all tasks.
_MOST_COLLECTED_CELLS = 2**20
# A node is small if it holds at most this fraction of the maximum rows per task.
_SMALL_NODE_FRACTION = 1 / 4
# Shuffling rows costs about as much as the passes for this many levels.
_MIN_LOCAL_LEVELS = 4
# Within a task, the minimum row count at which a node's histogram is worth retaining for subtraction.
_LARGE_LOCAL_NODE_ROWS = 100


@dataclass(frozen=True)
class BoostedTrees:
    """Boosting hyperparameters. Each of the ``rounds`` samples its own rows and features and adds a tree per class."""

    rounds: int = 300
    rate: float = 0.05
    depth: int = 6
    row_sample: float = 1.0
    feature_sample: float = 1.0
    l2: float = 1.0
    min_child_weight: float = 1.0
    bins: int = 32
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not all(
            0 < fraction <= 1
            for fraction in (self.rate, self.row_sample, self.feature_sample)
        ):
            raise ValueError(
                "rate, row_sample and feature_sample must be above 0 and at most 1"
            )
        if (
            min(self.rounds, self.depth) < 1
            or self.l2 <= 0
            or not 2 <= self.bins <= MAX_BINS
        ):
            raise ValueError(
                f"rounds and depth must be at least 1, l2 above 0 and bins from 2 to {MAX_BINS}"
            )

    def fit(self, examples: DataFrame, n_classes: int) -> BoostedModel:
        """Fit on a DataFrame with ``id``, ``label`` (class index) and ``features`` (array) columns."""
        return fit_boosted_models([(self, examples)], n_classes)[0]


FitSpecs = Sequence[tuple[BoostedTrees, DataFrame]]


class _PassPlan(NamedTuple):
    """Task inputs for one fit and pass: the in-progress ``trees``, their sample, and the nodes to aggregate.

    ``buds`` lists the frontier nodes to build histograms for. ``recent`` holds the completed trees that have not yet
    been applied to the cached margins.
    """

    settings: BoostedTrees
    recent: Trees | None
    features: np.ndarray
    row_multiplier: np.uint64
    trees: Trees
    buds: np.ndarray
    level: int = 0

    @property
    def n_cells(self) -> int:
        """The number of histogram cells that each task produces."""
        return len(self.buds) * len(self.features) * self.settings.bins

    @property
    def slot_of_node(self) -> np.ndarray:
        """Each node's index in ``buds``, or -1 if it is not listed."""
        slots = np.full(len(self.trees.child), -1)
        slots[self.buds] = np.arange(len(self.buds))
        return slots

    def current(self, margins: np.ndarray, block: Block) -> np.ndarray:
        """Return a block's cached margins with the pending ``recent`` trees applied."""
        return (
            margins
            if self.recent is None
            else self.recent.added_to(margins, block.bins)
        )

    def entries(self, margins: np.ndarray, block: Block) -> HistogramEntries:
        """Return the loss derivatives for the block's sampled rows that reach a frontier node."""
        sample_mask = (
            block.keys * self.row_multiplier >> np.uint64(40)
            < self.settings.row_sample * 2**24
        )
        classes, nodes, rows = self.trees.arrivals(
            block.bins, sample_mask, self.trees.leading_to(self.buds, self.level)
        )
        derivatives = compute_loss_derivatives(
            self.current(margins, block),
            block.labels,
            classes * len(sample_mask) + rows,
        )
        return HistogramEntries(
            block.bins.T[self.features].T,
            rows,
            self.slot_of_node.take(nodes),
            derivatives,
        )

    def sums(self, fit_id: int, shards: Iterable[_BlockState]) -> np.ndarray:
        """Build the frontier nodes' histograms over the given blocks."""
        entries = (self.entries(margins[fit_id], block) for block, margins in shards)
        return build_histograms(
            entries, len(self.buds), len(self.features), self.settings.bins
        )


class _SplitResults(NamedTuple):
    """The best ``splits`` for ``nodes``, plus the histograms of the ``large`` nodes among them."""

    nodes: np.ndarray
    splits: Splits
    large: Mapping[int, np.ndarray]


class _SplitConfig(NamedTuple):
    """Inputs for split selection. Histograms of nodes with at least ``large_rows`` rows are retained for subtraction.

    ``siblings`` maps a frontier node to its larger sibling and their parent's histogram.
    """

    settings: BoostedTrees
    siblings: Mapping[int, tuple[int, np.ndarray]]
    large_rows: float

    def choose(self, buds: Sequence[int], histograms: np.ndarray) -> _SplitResults:
        """Select splits from fully merged histograms, for the given nodes and any siblings derived by subtraction."""
        if paired_slots := [
            slot for slot, node in enumerate(buds) if node in self.siblings
        ]:
            sibling_nodes, parent_hists = zip(
                *(self.siblings[buds[slot]] for slot in paired_slots)
            )
            buds, histograms = [*buds, *sibling_nodes], np.hstack(
                [
                    histograms,
                    np.stack(parent_hists, axis=1) - histograms[:, paired_slots],
                ]
            )
        splits = find_best_splits(
            histograms, self.settings.l2, self.settings.min_child_weight
        )
        is_large = (splits.gain > 0) & (
            splits.sides[..., N_ROWS].sum(axis=1) >= self.large_rows
        )
        return _SplitResults(
            np.array(buds),
            splits,
            {buds[slot]: histograms[:, slot] for slot in np.flatnonzero(is_large)},
        )


class _BlockState(NamedTuple):
    """A cached block and its margins, keyed by fit ID."""

    block: Block
    margins: Mapping[int, np.ndarray]


def fit_boosted_models(
    fits: FitSpecs, n_classes: int, rows_per_task: tuple[int, int] = ROWS_PER_TASK
) -> list[BoostedModel]:
    """Fit one model per (settings, training data) pair in shared passes. Results match fitting each separately."""
    models = dict(iter_boosted_models(fits, n_classes, rows_per_task))
    return [models[fit_id] for fit_id in range(len(fits))]


def iter_boosted_models(
    fits: FitSpecs, n_classes: int, rows_per_task: tuple[int, int] = ROWS_PER_TASK
) -> Iterator[tuple[int, BoostedModel]]:
    """Like ``fit_boosted_models``, but yield each model with its index in ``fits`` as soon as it completes.

    Fits that use the same DataFrame object and number of bins also share the cached blocks.
    """
    spark = fits[0][1].sparkSession
    ship_package(spark)
    train_dfs = {(id(examples), settings.bins): examples for settings, examples in fits}
    rows_per_task = _size_tasks_for_single_wave(
        list(train_dfs.values()), *rows_per_task
    )
    jobs = {
        key: partial(bin_rows, examples, n_classes, key[1], rows_per_task)
        for key, examples in train_dfs.items()
    }
    binned = dict(zip(jobs, run_concurrently(spark, list(jobs.values()))))
    active_fits = {
        fit_id: _BoostingState(settings, binned[id(examples), settings.bins])
        for fit_id, (settings, examples) in enumerate(fits)
    }
    max_partitions = max(rows.blocks.getNumPartitions() for rows in binned.values())

    def build_initial_rdd(rows: BinnedRows) -> RDD:
        priors = {
            fit_id: booster.prior
            for fit_id, booster in active_fits.items()
            if booster.rows is rows
        }
        return rows.blocks.map(partial(_init_block_state, priors))

    with CachedState(
        spark,
        spark.sparkContext.union([build_initial_rdd(rows) for rows in binned.values()]),
    ) as state:
        while active_fits:
            if sum(
                booster.n_recent for booster in active_fits.values()
            ) >= _ROUNDS_PER_REFRESH * len(active_fits):
                state.advance(
                    partial(
                        _update_margins,
                        {
                            fit_id: booster.hand_over_recent()
                            for fit_id, booster in active_fits.items()
                        },
                    )
                )
            rounds = {
                fit_id: booster.growing for fit_id, booster in active_fits.items()
            }
            rounds = _run_pass(state.current, rounds, max_partitions, rows_per_task[1])
            state.release_earlier()
            for fit_id, updated_round in rounds.items():
                active_fits[fit_id].go_on_from(updated_round)
                if active_fits[fit_id].is_done:
                    yield fit_id, active_fits.pop(fit_id).model()


def _size_tasks_for_single_wave(
    dfs: Sequence[DataFrame], min_rows: int, most_rows: int
) -> tuple[int, int]:
    """Increase ``min_rows`` so that all tasks run in a single wave, since each task builds its own histograms.

    If the DataFrames are large enough that row processing outweighs this overhead, each is spread across all cores
    instead, which balances the load better.
    """
    spark = dfs[0].sparkSession
    n_full_tasks = spark.sparkContext.defaultParallelism - len(dfs) + 1
    if len(dfs) == 1 or n_full_tasks < 1:
        return min_rows, most_rows
    target_rows = -(
        -sum(run_concurrently(spark, [df.count for df in dfs])) // n_full_tasks
    )
    return (
        target_rows if min_rows < target_rows <= most_rows // 2 else min_rows
    ), most_rows


def _init_block_state(priors: Mapping[int, np.ndarray], block: Block) -> _BlockState:
    return _BlockState(
        block,
        {
            fit_id: np.tile(prior[:, None], len(block.labels))
            for fit_id, prior in priors.items()
        },
    )


def _update_margins(orders: Mapping[int, _PassPlan], shard: _BlockState) -> _BlockState:
    active_ids = shard.margins.keys() & orders.keys()
    return shard._replace(
        margins={
            fit_id: orders[fit_id].current(shard.margins[fit_id], shard.block)
            for fit_id in active_ids
        }
    )


def _run_pass(
    shards: RDD, rounds: Mapping[int, _BoostingRound], n_pieces: int, most_rows: int
) -> Mapping[int, _BoostingRound]:
    """Run one Spark job that grows the current trees of every fit by one level.

    The job completes the rounds instead if each fit has a single partition, or if only small non-root nodes remain.
    """
    # Serialize each fit separately so that a task only deserializes the fits it processes.
    if n_pieces == 1:
        serialized = {
            fit_id: pickle.dumps(round_state) for fit_id, round_state in rounds.items()
        }
        return dict(
            shards.mapPartitions(partial(_finish_rounds_locally, serialized)).collect()
        )

    started_rounds = {
        fit_id: round_state
        for fit_id, round_state in rounds.items()
        if round_state.open_rows
    }
    remaining_levels = max(
        (
            round_state.settings.depth - round_state.orders.level
            for round_state in started_rounds.values()
        ),
        default=0,
    )
    node_sizes = (
        n_rows
        for round_state in started_rounds.values()
        for n_rows in round_state.open_rows.values()
    )
    if (
        remaining_levels >= _MIN_LOCAL_LEVELS
        and max(node_sizes) <= _SMALL_NODE_FRACTION * most_rows
    ):
        _finish_by_node(shards, started_rounds, most_rows)
        return rounds

    serialized = {
        fit_id: pickle.dumps(round_state.orders)
        for fit_id, round_state in rounds.items()
    }
    choose_splits = partial(
        _choose_splits,
        {fit_id: round_state.rules for fit_id, round_state in rounds.items()},
    )
    if (
        n_pieces * sum(round_state.orders.n_cells for round_state in rounds.values())
        <= _MOST_COLLECTED_CELLS
    ):
        results = map(
            choose_splits,
            _merge_histograms(
                shards.mapPartitions(
                    partial(_compute_partial_histograms, serialized, 1)
                ).collect()
            ),
        )
    else:
        n_reducers = shards.context.defaultParallelism
        partial_hists = shards.mapPartitions(
            partial(_compute_partial_histograms, serialized, n_reducers)
        )
        results = (
            partial_hists.partitionBy(n_reducers, itemgetter(0))
            .mapPartitions(_merge_histograms)
            .map(choose_splits)
            .collect()
        )
    results_by_fit = defaultdict(list)
    for fit_id, result in results:
        results_by_fit[fit_id].append(result)
    for fit_id, round_state in rounds.items():
        round_state.grow(results_by_fit[fit_id])
    return rounds


def _finish_rounds_locally(
    sealed_rounds: Mapping[int, bytes], partition: Iterator[_BlockState]
) -> Iterator[tuple[int, _BoostingRound]]:
    """Grow all levels in one task. The partition must hold all rows of its fits, so its histograms are complete."""
    freeze_imports()
    shards = list(partition)
    for fit_id in shards[0].margins.keys() & sealed_rounds.keys() if shards else ():
        round_state = pickle.loads(sealed_rounds[fit_id])
        updated_shards = [
            _update_margins({fit_id: round_state.orders}, shard) for shard in shards
        ]
        round_state.orders = round_state.orders._replace(recent=None)
        while not round_state.is_finished:
            histograms = round_state.orders.sums(fit_id, updated_shards)
            round_state.grow(
                [round_state.rules.choose(round_state.orders.buds.tolist(), histograms)]
            )
        yield fit_id, round_state


def _finish_by_node(
    shards: RDD, rounds: Mapping[int, _BoostingRound], most_rows: int
) -> None:
    """Complete the rounds in one job that shuffles rows by splittable node and grows each subtree on its reducer."""
    node_sizes = {
        (fit_id, node): n_rows
        for fit_id, round_state in rounds.items()
        for node, n_rows in round_state.open_rows.items()
    }
    n_reducers = max(
        min(shards.context.defaultParallelism, len(node_sizes)),
        -(-sum(node_sizes.values()) // most_rows),
    )
    loads = np.zeros(n_reducers)
    assignments = defaultdict(dict)
    for fit_id, node in sorted(node_sizes, key=node_sizes.get, reverse=True):
        assignments[fit_id][node] = least_loaded = int(loads.argmin())
        loads[least_loaded] += node_sizes[fit_id, node]

    serialized = {
        fit_id: pickle.dumps((round_state.orders, assignments[fit_id]))
        for fit_id, round_state in rounds.items()
    }
    starts = {
        fit_id: (round_state.settings, round_state.orders.level)
        for fit_id, round_state in rounds.items()
    }
    shuffled_rdd = shards.mapPartitions(
        partial(_emit_node_rows, serialized)
    ).partitionBy(n_reducers, itemgetter(0))
    results = shuffled_rdd.mapPartitions(partial(_grow_subtrees, starts)).collect()
    shuffled_rdd.cleanShuffleDependencies()
    for fit_id, round_state in rounds.items():
        nodes, subtrees = zip(
            *(result for result_fit_id, result in results if result_fit_id == fit_id)
        )
        round_state.finish(np.concatenate(nodes), Trees.concatenate(subtrees))


def _emit_node_rows(
    sealed_orders: Mapping[int, bytes], partition: Iterator[_BlockState]
) -> Iterator[tuple]:
    """Yield the rows in splittable nodes, keyed by reducer and fit. Casting the derivatives to float32 is lossless."""
    freeze_imports()
    for block, margins in partition:
        for fit_id in margins.keys() & sealed_orders.keys():
            plan, reducer_by_node = pickle.loads(sealed_orders[fit_id])
            nodes, reducer_ids = np.array(list(reducer_by_node.items()), np.int32).T
            bins, rows, slots, derivatives = plan._replace(buds=nodes).entries(
                margins[fit_id], block
            )
            reducer_ids = reducer_ids.take(slots)
            derivatives = derivatives.astype(np.float32)
            for reducer in set(reducer_by_node.values()):
                indices = np.flatnonzero(reducer_ids == reducer)
                columns = bins.T.take(rows.take(indices), axis=1, mode="wrap")
                yield (reducer, fit_id), NodeRows(
                    columns,
                    nodes.take(slots.take(indices)),
                    derivatives.take(indices, axis=1),
                )


def _grow_subtrees(
    starts: Mapping[int, tuple[BoostedTrees, int]], parts: Iterator[tuple]
) -> Iterator[tuple]:
    """For each fit, yield the nodes shuffled to this partition and their completed subtrees."""
    freeze_imports()
    rows_by_fit = defaultdict(list)
    for (_, fit_id), rows in parts:
        rows_by_fit[fit_id].append(rows)
    while rows_by_fit:
        fit_id, batches = rows_by_fit.popitem()
        columns, nodes, derivatives = (
            np.concatenate(field, axis=-1) for field in zip(*batches)
        )
        (settings, level), subtree_roots = starts[fit_id], np.flatnonzero(
            np.bincount(nodes)
        )
        rows = NodeRows(columns, np.searchsorted(subtree_roots, nodes), derivatives)
        trees = Trees.unsplit(len(subtree_roots))
        plan = _PassPlan(
            settings,
            None,
            np.arange(len(columns)),
            np.uint64(1),
            trees,
            trees.roots,
            level,
        )
        round_state = _BoostingRound(plan, _LARGE_LOCAL_NODE_ROWS)
        while not round_state.is_finished:
            frontier = round_state.orders.buds.tolist()
            histograms = build_histograms(
                rows.entries(round_state.orders.slot_of_node),
                len(frontier),
                len(columns),
                settings.bins,
            )
            round_state.grow([round_state.rules.choose(frontier, histograms)])
            rows = rows.one_level_down(round_state.orders.trees)
        yield fit_id, (subtree_roots, round_state.orders.trees)


def _compute_partial_histograms(
    sealed_orders: Mapping[int, bytes], n_runs: int, partition: Iterator[_BlockState]
) -> Iterator[tuple]:
    """Yield a partition's histograms per fit in ``n_runs`` chunks of nodes. Keys start with a round-robin reducer ID."""
    freeze_imports()
    shards = list(partition)
    for fit_id in shards[0].margins.keys() & sealed_orders.keys() if shards else ():
        plan = pickle.loads(sealed_orders[fit_id])
        chunks = zip(
            np.array_split(plan.buds, n_runs),
            np.array_split(plan.sums(fit_id, shards), n_runs, axis=1),
        )
        for i, (nodes, histograms) in enumerate(chunks, start=fit_id):
            if len(nodes):
                yield (i % n_runs, fit_id, *nodes.tolist()), SparseHistograms.of(
                    histograms
                )


def _merge_histograms(
    parts: Iterable[tuple[tuple, SparseHistograms]],
) -> Iterable[tuple]:
    totals = {}
    for key, partial_hist in parts:
        if key not in totals:
            totals[key] = np.zeros(partial_hist.shape)
        partial_hist.add_to(totals[key])
    return totals.items()


def _choose_splits(
    rules: Mapping[int, _SplitConfig], entry: tuple
) -> tuple[int, _SplitResults]:
    (_, fit_id, *nodes), histograms = entry
    return fit_id, rules[fit_id].choose(nodes, histograms)


class _BoostingRound:
    """The in-progress trees of one round. ``open_rows`` maps each splittable non-root node to its row count."""

    def __init__(self, orders: _PassPlan, large_node_rows: float):
        self.settings = orders.settings
        self.orders = orders
        self.siblings: dict[int, tuple[int, np.ndarray]] = {}
        self.open_rows: dict[int, int] = {}
        self._large_rows = large_node_rows

    @property
    def is_finished(self) -> bool:
        """Whether no splittable leaves remain."""
        return not len(self.orders.buds)

    @property
    def rules(self) -> _SplitConfig:
        """The split config for the current level. The last level retains no histograms, as none would be reused."""
        is_last_level = self.orders.level + 1 == self.settings.depth
        return _SplitConfig(
            self.settings, self.siblings, np.inf if is_last_level else self._large_rows
        )

    def grow(self, results: Sequence[_SplitResults]) -> None:
        """Apply the splits found by a pass. New leaves that can be split further form the next frontier."""
        nodes = np.concatenate([result.nodes for result in results])
        splits = Splits(
            *map(np.concatenate, zip(*(result.splits for result in results)))
        )
        self.orders.trees.value[nodes] = self._newton_steps(splits.sides.sum(axis=1))
        split_indices = np.array(
            [i for i in np.argsort(nodes) if splits.gain[i] > 0], int
        )
        parents, splits = nodes[split_indices], Splits(
            *(field[split_indices] for field in splits)
        )
        trees, children = self._branch(parents, splits)

        level = self.orders.level + 1
        is_splittable = (
            splits.sides[..., HESSIAN] >= 2 * self.settings.min_child_weight
        ) & (level < self.settings.depth)
        self.open_rows = dict(
            zip(
                children[is_splittable].tolist(),
                map(int, splits.sides[is_splittable, N_ROWS]),
            )
        )
        parent_hists = {
            node: histogram
            for result in results
            for node, histogram in result.large.items()
        }
        self.siblings = {}
        for i in np.flatnonzero(is_splittable.any(axis=1)):
            smaller_side = splits.sides[i, :, N_ROWS].argmin()
            if parents[i] in parent_hists and is_splittable[i, 1 - smaller_side]:
                smaller_child, larger_child = children[
                    i, [smaller_side, 1 - smaller_side]
                ].tolist()
                self.siblings[smaller_child] = larger_child, parent_hists[parents[i]]
                is_splittable[i] = children[i] == smaller_child
        self.orders = self.orders._replace(
            trees=trees, buds=children[is_splittable], level=level
        )

    def finish(self, nodes: np.ndarray, subtrees: Trees) -> None:
        """Replace ``nodes`` with ``subtrees``, whose feature indices are relative to the round's feature sample."""
        features = np.where(
            np.isfinite(subtrees.cut), self.orders.features[subtrees.feature], 0
        )
        trees = self.orders.trees.grafted(nodes, subtrees._replace(feature=features))
        self.orders, self.siblings, self.open_rows = (
            self.orders._replace(trees=trees, buds=nodes[:0]),
            {},
            {},
        )

    def _branch(self, parents: np.ndarray, splits: Splits) -> tuple[Trees, np.ndarray]:
        """Add two leaves under each node in ``parents`` and return the updated trees and the new leaf pairs."""
        roots = self.orders.trees.roots
        trees = Trees.concatenate([self.orders.trees, Trees.unsplit(2 * len(parents))])
        children = trees.roots[len(roots) :].reshape(-1, 2)
        trees.feature[parents] = self.orders.features[splits.feature]
        trees.cut[parents], trees.gain[parents], trees.child[parents] = (
            splits.cut,
            splits.gain,
            children[:, 0],
        )
        trees.value[children] = self._newton_steps(splits.sides)
        return trees._replace(roots=roots), children

    def _newton_steps(self, sums: np.ndarray) -> np.ndarray:
        return _quantize_for_exact_sum(
            -self.settings.rate
            * sums[..., GRADIENT]
            / (sums[..., HESSIAN] + self.settings.l2)
        )


class _BoostingState:
    """The training state of one fit between passes."""

    def __init__(self, settings: BoostedTrees, rows: BinnedRows):
        self.settings = settings
        self.rows = rows
        log_sizes = np.log(rows.class_sizes + 0.5)
        self.prior = _quantize_for_exact_sum(
            np.diff(log_sizes) if len(log_sizes) == 2 else log_sizes - log_sizes.mean()
        )
        self.n_recent = 0
        self._finished: list[Trees] = []
        self._random = np.random.default_rng(settings.seed)
        self.growing = self._plant()

    @property
    def is_done(self) -> bool:
        """Whether all boosting rounds are complete."""
        return len(self._finished) == self.settings.rounds

    def hand_over_recent(self) -> _PassPlan:
        """Return a plan that applies the pending trees to the cached margins, and clear the pending trees."""
        plan, self.n_recent = self.growing.orders, 0
        self.growing.orders = plan._replace(recent=None)
        return plan

    def go_on_from(self, updated_round: _BoostingRound) -> None:
        """Store the round state returned by a pass, and start the next round if this one is complete."""
        self.growing = updated_round
        if updated_round.is_finished:
            self._finished.append(updated_round.orders.trees)
            self.n_recent += 1
            self.growing = self._plant()

    def model(self) -> BoostedModel:
        """Build the model from the completed trees, converting split thresholds from bin indices to feature values."""
        trees = Trees.concatenate(self._finished)
        is_internal = np.isfinite(trees.cut)
        trees.cut[is_internal] = self.rows.edges[
            trees.feature[is_internal], trees.cut[is_internal].astype(int)
        ]
        return BoostedModel(
            self.prior, trees, self.settings.depth, len(self.rows.edges)
        )

    def _plant(self) -> _BoostingRound:
        n_features = len(self.rows.edges)
        features = self._random.permutation(n_features)[
            : max(1, round(n_features * self.settings.feature_sample))
        ]
        multiplier = self._random.integers(2**64, dtype=np.uint64) | np.uint64(1)
        pending_trees = (
            Trees.concatenate(self._finished[-self.n_recent :])
            if self.n_recent
            else None
        )
        trees = Trees.unsplit(len(self.prior))
        plan = _PassPlan(
            self.settings,
            pending_trees,
            np.sort(features),
            multiplier,
            trees,
            trees.roots,
        )
        n_sampled = self.settings.row_sample * self.rows.class_sizes.sum()
        return _BoostingRound(
            plan, max(_LARGE_NODE_ROWS, _LARGE_NODE_SHARE * n_sampled)
        )


def _quantize_for_exact_sum(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-32 so that margins do not depend on summation order."""
    return np.rint(values * 2.0**32) / 2.0**32
