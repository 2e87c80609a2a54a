"""Tests for the classifiers on small synthetic datasets with known results."""

import gc
import math
import threading
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, SparkContext
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import array, col, expr

from segmentry.models import binning, boosting, cached_state, ensembles, mllib, trees
from segmentry.models.binning import compute_bin_edges, bin_rows
from segmentry.models.boosting import BoostedTrees, fit_boosted_models
from segmentry.models.bundle import Bundle
from segmentry.models.ensembles import StackingLearner, VotingLearner
from segmentry.models.mllib import Logistic, MllibLearner, RandomForest
from segmentry.operators.preparation import Preparation
from segmentry.session import freeze_imports
from tests.support import (
    create_df,
    get_physical_plan,
    session_setting,
    collect_sorted_tuples,
)

FAST_BOOSTED_TREES = BoostedTrees(
    rounds=18, rate=0.1, depth=3, row_sample=0.8, feature_sample=0.8
)


def make_classification_data(n_rows, seed):
    """Generate three classes that depend on the first two of five features; the last feature is constant."""
    features = np.random.default_rng(seed).normal(size=(n_rows, 5)) * [1, 1000, 1, 1, 0]
    return features, np.where(features[:, 0] > 0.5, 2, features[:, 1] > 0).astype(
        np.int32
    )


def create_training_df(spark, features, labels):
    return spark.createDataFrame(
        pa.table(
            {
                "id": np.arange(len(features)),
                "label": labels,
                "features": features.tolist(),
            }
        )
    )


def same_trees(first, second):
    return all(map(np.array_equal, first.trees, second.trees))


@pytest.fixture(scope="module")
def examples(spark):
    return create_training_df(spark, *make_classification_data(900, seed=0)).coalesce(2)


@pytest.fixture(scope="module")
def model(examples):
    return FAST_BOOSTED_TREES.fit(examples, 3)


def test_best_split_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 32, (300, 4), np.uint8)
    slots = rng.integers(0, 3, 300)
    derivatives = np.stack([rng.integers(-4, 5, 300), rng.integers(0, 3, 300)]) / 4
    batches = (
        trees.HistogramEntries(bins, rows, slots[rows], derivatives[:, rows])
        for rows in np.split(np.arange(300), 2)
    )
    histograms = trees.build_histograms(batches, n_slots=3, n_features=4, n_bins=32)
    best_splits = trees.find_best_splits(histograms, l2=1, min_child_weight=2)

    def node_score(mask):
        gradient, hessian = derivatives[:, mask].sum(axis=1)
        return gradient**2 / (hessian + 1) if hessian >= 2 else -np.inf

    for node, in_node in enumerate(slots == np.arange(3)[:, None]):
        gains = {
            (feature, cut): node_score(in_node & (column <= cut))
            + node_score(in_node & (column > cut))
            - node_score(in_node)
            for feature, column in enumerate(bins.T)
            for cut in range(32)
        }
        assert (
            best_splits.gain[node]
            == gains[best_splits.feature[node], best_splits.cut[node]]
            == max(gains.values())
        )


@pytest.mark.parametrize(("n_features", "n_bins"), [(1, 2), (4, 32), (5, 32), (3, 256)])
def test_full_block_histograms_are_exact(n_features, n_bins):
    rng = np.random.default_rng(1)
    n_rows = trees.BLOCK_ROWS
    bins = rng.integers(0, n_bins, (n_rows, n_features), np.uint8)
    bins[:, 0] = n_bins - 1
    rows = np.concatenate([np.arange(size) for size in (n_rows, 7, 5_000)])
    slots = np.repeat([2, 0, 3], [n_rows, 7, 5_000])
    derivatives = (
        np.stack([rng.integers(-(2**20), 2**20, len(rows)), np.where(rows, 2**19, 1)])
        / 2**20
    )

    expected = np.zeros((3, 4, n_features, n_bins))
    for histogram, weights in zip(expected, [*derivatives, np.ones(len(rows))]):
        np.add.at(
            histogram,
            (slots[:, None], np.arange(n_features), bins[rows]),
            weights[:, None],
        )
    actual = trees.build_histograms(
        [trees.HistogramEntries(bins, rows, slots, derivatives)], 4, n_features, n_bins
    )
    assert np.array_equal(actual, expected)


def test_binary_derivatives_are_computed_only_for_selected_rows(monkeypatch):
    row_counts = []
    softmax = trees.to_probabilities
    rng = np.random.default_rng(7)
    margins = rng.normal(0, 4, (1, 5_000))
    labels = rng.integers(0, 2, 5_000)
    rows = np.arange(99) * 7
    expected = trees.compute_loss_derivatives(margins, labels, np.arange(5_000))[
        :, rows
    ]
    monkeypatch.setattr(
        trees,
        "to_probabilities",
        lambda logits: row_counts.append(logits.shape[1]) or softmax(logits),
    )
    assert np.array_equal(
        trees.compute_loss_derivatives(margins, labels, rows), expected
    ) and row_counts == [99]


@pytest.mark.parametrize("filled_share", [0.0, 0.1, 0.9])
def test_sparse_histograms_are_added_in_place(filled_share):
    rng = np.random.default_rng(2)
    histograms = (
        rng.integers(1, 99, (3, 9, 5, 32)) * (rng.random((9, 5, 32)) < filled_share) / 4
    )[:, 2:7]
    totals = np.ones(histograms.shape)
    trees.SparseHistograms.of(histograms).add_to(totals)
    assert np.array_equal(totals, histograms + 1)


def test_leaf_assignment_is_consistent_for_large_and_small_nodes():
    rng = np.random.default_rng(3)
    nodes = np.arange(2**11 - 1)
    depth = 10
    bins = np.asfortranarray(rng.integers(0, 32, (40_000, 9), np.uint8))
    is_internal = nodes < 2**depth - 1
    cut = np.where(is_internal, rng.integers(0, 32, len(nodes)), np.inf)
    child = np.where(is_internal, 2 * nodes + 1, nodes)
    tree = trees.Trees(
        nodes[:1], rng.integers(0, 9, len(nodes)), cut, child, nodes * 1.0, nodes * 0.0
    )
    expected = tree.descend(bins, np.arange(len(bins)), tree.roots, depth)
    assert np.array_equal(tree.added_to(np.ones((1, len(bins))), bins)[0], expected + 1)

    sample_mask = rng.random(len(bins)) < 0.7
    target_leaves = nodes[~is_internal][::3]
    _, leaves, rows = tree.arrivals(
        bins, sample_mask, tree.leading_to(target_leaves, depth)
    )
    assert np.array_equal(
        np.sort(rows), np.flatnonzero(sample_mask & np.isin(expected, target_leaves))
    )
    assert np.array_equal(leaves, expected[rows])


def test_small_arrow_batches_are_combined_into_one_column_major_block(examples):
    with session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        (block,) = bin_rows(examples, 3, 32).blocks.collect()
    assert block.bins.shape == (900, 5) and block.bins.flags.f_contiguous


def fit_reference_boosting(features, labels, n_classes, edges, params):
    """Run textbook Newton boosting one node at a time, yielding each tree as its splits and leaves in preorder."""

    def grow_tree(rows, gradient, hessian, margin, depth):
        def node_score(node_rows):
            return gradient[node_rows].sum() ** 2 / (
                hessian[node_rows].sum() + params.l2
            )

        best = None
        for feature, cuts in enumerate(edges if depth < params.depth else []):
            for cut in cuts:
                left = rows[features[rows, feature] <= cut]
                right = rows[features[rows, feature] > cut]
                gain = node_score(left) + node_score(right) - node_score(rows)
                meets_min_weight = (
                    min(hessian[left].sum(), hessian[right].sum())
                    >= params.min_child_weight
                )
                if meets_min_weight and gain > (best[0][2] + 1e-9 if best else 1e-6):
                    best = (feature, cut, gain), left, right
        if best:
            return [
                best[0],
                *(
                    node
                    for side in best[1:]
                    for node in grow_tree(side, gradient, hessian, margin, depth + 1)
                ),
            ]
        step = -params.rate * gradient[rows].sum() / (hessian[rows].sum() + params.l2)
        margin[rows] += step
        return [(-1, np.inf, step)]

    margins = np.tile(np.log(np.bincount(labels) + 0.5)[:, None], len(labels))
    for _ in range(params.rounds):
        probs = np.exp(margins) / np.exp(margins).sum(axis=0)
        for label in [1] if n_classes == 2 else range(n_classes):
            hessian = probs[label] * (1 - probs[label]) * (1 if n_classes == 2 else 2)
            yield grow_tree(
                np.arange(len(labels)),
                probs[label] - (labels == label),
                hessian,
                margins[label],
                0,
            )


def traverse_preorder(nodes, index):
    if nodes.child[index] == index:
        return [(-1, np.inf, nodes.value[index])]
    descendants = [
        *traverse_preorder(nodes, nodes.child[index]),
        *traverse_preorder(nodes, nodes.child[index] + 1),
    ]
    return [(nodes.feature[index], nodes.cut[index], nodes.gain[index]), *descendants]


@pytest.mark.parametrize("n_classes", [2, 5])
def test_trees_match_reference_boosting(spark, monkeypatch, n_classes):
    monkeypatch.setattr(boosting, "_LARGE_NODE_ROWS", 100)
    rng = np.random.default_rng(n_classes)
    features = rng.normal(size=(600, 4))
    noisy_target = (
        features[:, 0] + features[:, 1] * features[:, 2] + 0.5 * rng.normal(size=600)
    )
    labels = np.digitize(noisy_target, np.linspace(-1, 1, n_classes - 1)).astype(
        np.int32
    )
    examples = create_training_df(spark, features, labels)
    learner = BoostedTrees(rounds=10, rate=0.05, depth=4, bins=12)

    (fitted,) = fit_boosted_models(
        [(learner, examples)], n_classes, rows_per_task=(200, 200)
    )
    expected = fit_reference_boosting(
        features, labels, n_classes, compute_bin_edges(examples, learner.bins), learner
    )
    for root, tree in zip(fitted.trees.roots, expected, strict=True):
        np.testing.assert_allclose(
            traverse_preorder(fitted.trees, root), tree, rtol=1e-4, atol=1e-4
        )


def test_boosting_learns_rare_values_of_skewed_features(spark):
    ids = np.arange(5_000)
    mostly_ones = ids % 50 != 0
    refunds = np.where(ids % 250 == 1, -1, ids * (ids % 5 == 2))
    features = np.column_stack([mostly_ones, refunds]) * 1.0
    labels = (~mostly_ones | (refunds < 0)).astype(np.int32)
    fitted = BoostedTrees(rounds=12, rate=0.3, depth=2, min_child_weight=0.1).fit(
        create_training_df(spark, features, labels), 2
    )
    assert np.abs(fitted.predict(features)[:, 1] - labels).max() < 0.1


def test_binning_handles_sparse_and_low_cardinality_features(spark):
    ids = np.arange(5_000)
    sparse = ids * (ids % 100 == 7)
    counts = np.floor(np.log2(ids + 1))
    features = np.column_stack([sparse, counts, ids, np.ones(len(ids))])
    edges = compute_bin_edges(
        create_training_df(spark, features, np.zeros(len(features), np.int32)), 32
    )
    bin_sizes = [
        np.unique(np.searchsorted(cuts, column), return_counts=True)[1]
        for cuts, column in zip(edges, features.T)
    ]
    assert [len(sizes) for sizes in bin_sizes] == [32, 13, 32, 1]
    assert bin_sizes[0][0] == 4_950 and bin_sizes[2].max() < 1.3 * bin_sizes[2].min()


def test_wide_features_are_sketched_in_groups_with_per_feature_edges(
    spark, monkeypatch
):
    plans, collect = [], binning.collect_small
    monkeypatch.setattr(
        binning,
        "collect_small",
        lambda df, description: plans.append(get_physical_plan(df))
        or collect(df, description),
    )
    features = np.arange(30)[:, None] % 3 + 10.0 * np.arange(250)
    edges = compute_bin_edges(
        create_training_df(spark, features, np.zeros(30, np.int32)), 4
    )
    assert np.array_equal(edges[:, :2], features[:2].T) and np.isinf(edges[:, 2:]).all()
    assert [plan.count("partial_percentile_approx") for plan in plans] == [3, 3]


def test_leaf_value_is_newton_step_scaled_by_learning_rate(spark):
    features = np.repeat([[0.0], [1.0]], 20, axis=0)
    labels = np.repeat([0, 1], 20).astype(np.int32)
    stump = BoostedTrees(rounds=1, rate=0.5, depth=1).fit(
        create_training_df(spark, features, labels), 2
    )
    step = 0.5 * (20 * 0.5) / (20 * 0.25 + 1)
    assert stump.predict(np.array([[0.0], [1.0]]))[:, 1] == pytest.approx(
        1 / (1 + np.exp([step, -step]))
    )


def test_boosting_learns_known_decision_rule(spark, model):
    features, labels = make_classification_data(500, seed=1)
    probabilities = np.stack(
        model.score(create_training_df(spark, features, labels))
        .orderBy("id")
        .toPandas()
        .probabilities
    )
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert np.mean(probabilities.argmax(axis=1) == labels) > 0.95
    assert len(model.trees.roots) == FAST_BOOSTED_TREES.rounds * 3
    assert model.importances()[:2].sum() > 0.95 and model.importances()[4] == 0


def test_trees_are_independent_of_partitioning_and_other_fits(examples, model):
    repartitioned_df = examples.repartition(5)
    fits = [
        (BoostedTrees(rounds=9, depth=1), repartitioned_df.where("id < 400")),
        (FAST_BOOSTED_TREES, repartitioned_df),
    ]
    assert same_trees(fit_boosted_models(fits, 3, rows_per_task=(300, 300))[1], model)


def spy_on(monkeypatch, target, name):
    """Patch a function to record its calls without changing its result, and return the list of calls."""
    calls, original = [], getattr(target, name)

    def wrapper(*args):
        calls.append(name)
        return original(*args)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def test_only_large_histograms_are_shuffled_and_trees_are_unchanged(
    examples, monkeypatch
):
    shuffles = spy_on(monkeypatch, RDD, "partitionBy")
    fits = [(BoostedTrees(rounds=3, depth=3), examples)]
    monkeypatch.setattr(boosting, "_LARGE_NODE_ROWS", 100)
    (collect_model,) = fit_boosted_models(fits, 3, rows_per_task=(300, 300))
    assert not shuffles
    monkeypatch.setattr(boosting, "_MOST_COLLECTED_CELLS", 100)
    (shuffle_model,) = fit_boosted_models(fits, 3, rows_per_task=(300, 300))
    assert shuffles and same_trees(shuffle_model, collect_model)


def test_small_table_runs_one_job_per_round_and_trees_are_unchanged(
    examples, monkeypatch
):
    passes = spy_on(monkeypatch, boosting, "_run_pass")
    learner = BoostedTrees(rounds=5, depth=4, row_sample=0.8)
    fitted = learner.fit(examples, 3)
    assert len(passes) == learner.rounds
    assert same_trees(
        fitted, *fit_boosted_models([(learner, examples)], 3, rows_per_task=(300, 300))
    )


@pytest.mark.parametrize("n_classes", [2, 5])
def test_small_nodes_finish_in_one_job_and_trees_are_unchanged(
    examples, monkeypatch, n_classes
):
    noisy_df = examples.withColumn("label", expr(f"int(id % {n_classes})"))
    learner = BoostedTrees(
        rounds=3, depth=8, row_sample=0.7, feature_sample=0.7, min_child_weight=0.2
    )
    passes = spy_on(monkeypatch, boosting, "_run_pass")
    fits = [(learner, noisy_df), (replace(learner, depth=3), noisy_df)]
    by_node_models = fit_boosted_models(fits, n_classes, rows_per_task=(300, 4_000))
    assert len(passes) <= 2 * learner.rounds
    assert all(map(same_trees, by_node_models, fit_boosted_models(fits, n_classes)))


def test_large_nodes_are_split_before_rows_are_grouped_by_node(spark, monkeypatch):
    node_sizes = []
    finish_by_node = boosting._finish_by_node

    def record_node_sizes(shards, rounds, *args):
        node_sizes.extend(
            n_rows
            for round_state in rounds.values()
            for n_rows in round_state.open_rows.values()
        )
        finish_by_node(shards, rounds, *args)

    monkeypatch.setattr(boosting, "_finish_by_node", record_node_sizes)
    rng = np.random.default_rng(6)
    flags = rng.integers(0, 2, (3_000, 8)) * 1.0
    labels = (rng.random(3_000) < flags.mean(axis=1)).astype(np.int32)
    fits = [(BoostedTrees(rounds=2, depth=8), create_training_df(spark, flags, labels))]
    assert same_trees(
        *fit_boosted_models(fits, 2, rows_per_task=(1_000, 2_000)),
        *fit_boosted_models(fits, 2),
    )
    assert 0 < max(node_sizes) <= 500


def test_nodes_of_each_level_are_balanced_across_reducers(examples, monkeypatch):
    reducer_loads, partition_by = [], RDD.partitionBy

    def record_reducer_loads(rdd, *args):
        shuffled = partition_by(rdd, *args)
        reducer_loads.append(
            [
                sum({key: hist.shape[1] for key, hist in partition}.values())
                for partition in shuffled.glom().collect()
            ]
        )
        return shuffled

    monkeypatch.setattr(RDD, "partitionBy", record_reducer_loads)
    monkeypatch.setattr(boosting, "_MOST_COLLECTED_CELLS", 0)
    noisy_df = examples.withColumn("label", expr("int(id % 3)"))
    fit_boosted_models(
        [(BoostedTrees(rounds=1, depth=5), noisy_df)], 3, rows_per_task=(300, 300)
    )
    assert len(reducer_loads) == 5 and all(
        max(level) - min(level) <= 1 for level in reducer_loads
    )


def test_default_parallelism_is_divided_among_folds(examples, monkeypatch):
    partition_counts = set()
    run_pass = boosting._run_pass

    def record_partition_count(shards, *args):
        partition_counts.add(shards.getNumPartitions())
        return run_pass(shards, *args)

    monkeypatch.setattr(boosting, "_run_pass", record_partition_count)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)
    fits = [
        (BoostedTrees(rounds=2, depth=2), examples.where(col("id") % 3 != fold))
        for fold in range(3)
    ]
    models = fit_boosted_models(fits, 3, rows_per_task=(50, 10_000))
    assert partition_counts == {6}
    assert same_trees(models[0], *fit_boosted_models(fits[:1], 3))


def test_worker_calls_gc_freeze_only_once(monkeypatch):
    freeze_calls = []
    monkeypatch.setattr(gc, "freeze", lambda: freeze_calls.append("freeze"))
    freeze_imports.cache_clear()
    for _ in range(3):
        assert not list(boosting._compute_partial_histograms({}, 1, iter([])))
    assert freeze_calls == ["freeze"]


def test_boosting_recovers_from_cache_loss_and_removes_checkpoints(
    spark, examples, model, monkeypatch
):
    run_pass = boosting._run_pass
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def run_pass_and_unpersist(shards, *args):
        results = run_pass(shards, *args)
        shards._jrdd.unpersist(True)
        return results

    monkeypatch.setattr(boosting, "_run_pass", run_pass_and_unpersist)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_REFRESH", 0)
    monkeypatch.setattr(cached_state, "_VERSIONS_PER_CHECKPOINT", 2)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert same_trees(FAST_BOOSTED_TREES.fit(examples, 3), model)
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints


def test_state_is_cached_deserialized_and_can_spill_to_disk(spark):
    with cached_state.CachedState(
        spark, spark.sparkContext.parallelize([2**20], 1).map(bytes)
    ) as state:
        state.advance(len)
        level = state.current.getStorageLevel()
        assert (
            level.deserialized and level.useDisk and state.current.collect() == [2**20]
        )


def test_random_forest_partition_count_scales_with_tree_count(examples, monkeypatch):
    partitions = []
    monkeypatch.setattr(mllib, "_ROW_TREES_PER_TASK", 1_000)
    monkeypatch.setattr(
        MllibLearner,
        "fit",
        lambda _, df, n_classes: partitions.append(df.rdd.glom().collect()),
    )
    for n_trees, df in ((2, examples), (10, examples), (10, examples.repartition(3))):
        RandomForest(trees=n_trees).fit(df, 3)
    few_trees, many_trees, repartitioned = partitions
    assert few_trees == examples.rdd.glom().collect()
    assert (
        len(many_trees) == 9
        and max(map(len, many_trees)) < 130
        and many_trees == repartitioned
    )
    assert sorted(row.id for partition in many_trees for row in partition) == list(
        range(900)
    )


def test_logistic_regression_converges_to_regularized_optimum(spark):
    features, labels = make_classification_data(40, seed=2)
    fitted = (
        Logistic()
        .fit(create_training_df(spark, features, labels).coalesce(1), 3)
        .pipeline.stages[0]
    )
    weights = fitted.coefficientMatrix.toArray()
    residuals = (
        trees.to_probabilities(
            (features @ weights.T + fitted.interceptVector.toArray()).T
        )
        - np.eye(3)[labels].T
    )
    stddevs = np.where(features.std(axis=0) > 0, features.std(axis=0), 1)
    gradient = (
        residuals @ ((features - features.mean(axis=0)) / stddevs) + weights * stddevs
    )
    assert np.abs(gradient).max() < 5e-3 and np.abs(residuals.sum(axis=1)).max() < 5e-3


@pytest.mark.parametrize(
    "chosen",
    [BoostedTrees(rounds=2, depth=1), RandomForest(3, 2), Logistic(5)],
    ids=repr,
)
def test_probabilities_include_classes_missing_from_training_data(examples, chosen):
    probabilities = chosen.fit(examples, 5).score(examples).first().probabilities
    assert len(probabilities) == 5 and sum(probabilities) == pytest.approx(1)


class LeakageDetector:
    """Stub learner that stores its training rows and predicts whether a row was among them."""

    def __init__(self, fitted_on=()):
        self.fitted_on = fitted_on

    def fit(self, examples, n_classes):
        return LeakageDetector(examples.collect())

    def score(self, examples, output="probabilities"):
        seen = col("id").isin([row.id for row in self.fitted_on]).cast("double")
        return examples.withColumn(output, array(1 - seen, seen))


def test_meta_model_trains_only_on_out_of_fold_probabilities(examples):
    train_df = examples.where("id < 60 AND label < 2")
    stacked = StackingLearner([LeakageDetector()], LeakageDetector()).fit(train_df, 2)
    assert [row.features for row in stacked.meta.fitted_on] == [
        [0.0]
    ] * train_df.count()
    assert len(stacked.members[0].fitted_on) == train_df.count()


def test_folds_are_scored_concurrently(examples, monkeypatch):
    barrier = threading.Barrier(3, timeout=30)
    freeze = ensembles.freeze

    def freeze_after_barrier(df):
        barrier.wait()
        return freeze(df)

    monkeypatch.setattr(ensembles, "freeze", freeze_after_barrier)
    train_df = examples.where("id < 60 AND label < 2")
    assert (
        len(
            StackingLearner([LeakageDetector()], LeakageDetector(), n_folds=3)
            .fit(train_df, 2)
            .meta.fitted_on
        )
        == train_df.count()
    )


def test_ensemble_predictions_are_unchanged_after_save_and_load(spark, examples, out):
    df = examples.selectExpr("id", *(f"features[{i}] AS x{i}" for i in range(5)))
    voting = VotingLearner(
        [
            BoostedTrees(rounds=2, depth=1),
            MllibLearner(DecisionTreeClassifier(maxDepth=2)),
        ],
        weights=[1, 3],
    )
    ensemble = StackingLearner([voting], Logistic(5), n_folds=2).fit(examples, 3)
    bundle = Bundle(
        Preparation.fit(df, df.columns[1:]),
        ensemble,
        list("xyz"),
        class_thresholds=[0.2, 0.5, 0.9],
    )
    assert not Bundle.is_saved(spark, out)
    bundle.save(spark, out)

    df_with_nulls = df.unionByName(
        create_df("id long", (-1,)), allowMissingColumns=True
    )
    before, after = (
        b.score(df_with_nulls).select("id", "probabilities", b.decision())
        for b in (bundle, Bundle.load(spark, out))
    )
    assert collect_sorted_tuples(after, "id") == collect_sorted_tuples(before, "id")
