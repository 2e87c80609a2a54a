"""Quantize training examples to one byte per value and pack them into blocks that stay cached during boosting."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    lit,
    posexplode,
    size,
    xxhash64,
)

from segmentry.functions.columns import array_literal, double_literal
from segmentry.models.trees import BLOCK_ROWS
from segmentry.operators.batches import to_matrix
from segmentry.operators.materialize import collect_small, choose_num_partitions
from segmentry.operators.reshape import stack
from segmentry.operators.splits import class_sizes

# (min, max) rows per task: enough to justify a partition, but few enough to fit in memory.
ROWS_PER_TASK = (32_000, 1_000_000)
MAX_BINS = 256

_QUANTILES_PER_BIN = 8
# By default, Spark falls back from hash-based to sort-based aggregation once a task holds 128 sketches.
_FEATURES_PER_SKETCH = 120


class Block(NamedTuple):
    """Column-major bin indices, class labels and sampling hash keys for up to ``BLOCK_ROWS`` rows."""

    bins: np.ndarray
    labels: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class BinnedRows:
    """A training set as an RDD of blocks. A value's bin index is the number of its feature's ``edges`` below it."""

    blocks: RDD[Block]
    edges: np.ndarray
    class_sizes: np.ndarray


def bin_rows(
    examples: DataFrame,
    n_classes: int,
    n_bins: int,
    rows_per_task: tuple[int, int] = ROWS_PER_TASK,
) -> BinnedRows:
    """Bin the features of every row and pack the rows into blocks."""
    class_counts = class_sizes(examples, "label")
    if not class_counts:
        raise ValueError("there are no training rows")
    if not set(class_counts) <= set(range(n_classes)):
        raise ValueError(f"labels must be class codes from 0 to {n_classes - 1}")
    n_rows = sum(class_counts.values())
    key_columns = [name for name in ("id", "label", "draw") if name in examples.columns]
    keyed = examples.select("features", "label", xxhash64(*key_columns).alias("key"))

    edges = compute_bin_edges(examples, n_bins)
    repartitioned = keyed.repartition(
        choose_num_partitions(examples.sparkSession, n_rows, *rows_per_task), "key"
    )
    packed = repartitioned.mapInArrow(partial(_pack_blocks, edges), "block binary")
    blocks = packed.rdd.map(lambda row: pickle.loads(row.block))
    return BinnedRows(
        blocks,
        edges,
        np.array([class_counts.get(label, 0) for label in range(n_classes)]),
    )


def compute_bin_edges(examples: DataFrame, n_bins: int) -> np.ndarray:
    """Compute each feature's bin edges, padded with infinity, from two quantile sketches over all rows.

    The first pass finds heavy hitters, such as the zeros in a sparse feature. Each gets a dedicated bin, which
    keeps it separate from neighbouring values however rare they are. The second pass distributes the remaining
    bins over the other values.
    """

    def compute_quantiles(
        condition: Column, probabilities: np.ndarray
    ) -> dict[int, np.ndarray]:
        sketch = expr(
            f"percentile_approx(value, array({', '.join(map(double_literal, probabilities))})) AS points"
        )
        quantiles_df = stack(
            [
                values.filter(condition).groupBy("slot").agg(sketch)
                for values in feature_groups
            ]
        )
        return {
            feature_index: np.array(quantiles)
            for feature_index, quantiles in collect_small(quantiles_df, "features")
        }

    def explode_feature_group(start: int) -> DataFrame:
        values = examples.select(
            posexplode(F.slice("features", start + 1, _FEATURES_PER_SKETCH))
        )
        return values.select(
            (col("pos") + start).alias("slot"), col("col").alias("value")
        )

    (n_features,) = examples.select(size("features")).first()
    feature_groups = [
        explode_feature_group(start)
        for start in range(0, n_features, _FEATURES_PER_SKETCH)
    ]
    coarse_quantiles = compute_quantiles(lit(True), np.arange(1, n_bins) / n_bins)
    heavy_hitters = [
        np.unique(quantiles[1:][np.diff(quantiles) == 0])
        for _, quantiles in sorted(coarse_quantiles.items())
    ]
    heavy_hitters_col = array_literal(
        [feature_hitters.tolist() for feature_hitters in heavy_hitters], "array<double>"
    )[col("slot")]
    is_not_heavy_hitter = ~array_contains(heavy_hitters_col, col("value"))
    fine_quantiles = compute_quantiles(
        is_not_heavy_hitter, np.linspace(0, 1, _QUANTILES_PER_BIN * n_bins + 1)
    )

    edges = np.full((len(heavy_hitters), n_bins), np.inf)
    for feature_index, feature_hitters in enumerate(heavy_hitters):
        feature_edges = _edges_around_heavy_hitters(
            feature_hitters, np.unique(fine_quantiles.get(feature_index, [])), n_bins
        )
        edges[feature_index, : len(feature_edges)] = feature_edges
    return edges


def _edges_around_heavy_hitters(
    heavy_hitters: np.ndarray, quantiles: np.ndarray, n_bins: int
) -> np.ndarray:
    all_values = np.union1d(heavy_hitters, quantiles)
    hitters_after_quantile = np.intersect1d(
        heavy_hitters, all_values[1:][np.isin(all_values[:-1], quantiles)]
    )
    hitter_edges = np.union1d(
        heavy_hitters[heavy_hitters < all_values[-1]],
        np.nextafter(hitters_after_quantile, -np.inf),
    )
    candidate_edges = all_values[:-1][
        np.isin(all_values[:-1], quantiles) & np.isin(all_values[1:], quantiles)
    ]
    n_remaining = min(n_bins - 1 - len(hitter_edges), len(candidate_edges))
    evenly_spaced_indices = (
        np.arange(1, n_remaining + 1) * (len(candidate_edges) + 1) // (n_remaining + 1)
        - 1
    )
    return np.union1d(hitter_edges, candidate_edges[evenly_spaced_indices])


def _pack_blocks(
    edges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's rows into as few blocks as possible, since each block adds call overhead per tree node."""

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        columns = to_matrix(batch["features"]).T
        bins = np.stack(
            [
                np.searchsorted(feature_edges, column).astype(np.uint8)
                for feature_edges, column in zip(edges, columns)
            ]
        )
        return bins, batch["label"].to_numpy(), batch["key"].to_numpy().view(np.uint64)

    fields = [np.concatenate(parts, axis=-1) for parts in zip(*map(bin_batch, batches))]
    chunks = (
        np.array_split(field, -(-field.shape[-1] // BLOCK_ROWS), axis=-1)
        for field in fields
    )
    for columns, labels, keys in zip(*chunks):
        yield pa.record_batch(
            {"block": [pickle.dumps(Block(np.asfortranarray(columns.T), labels, keys))]}
        )
