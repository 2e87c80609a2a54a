"""Embedding near-deduplication with one HNSW graph per shard.

Identical vectors are first collapsed into one node. Nodes are hash-partitioned into shards of bounded size, and each
shard's graph is built once. Every shard is then queried with the nodes of every shard, one shard pair per group, using
a beam width that passed a recall audit on that pair. Matches are verified by exact cosine similarity and merged into
connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
)
from pyspark.sql.types import StructType

from segmentry.functions.draws import DEFAULT_SEED, random_long
from segmentry.llm.batches import to_list_array
from segmentry.llm.components import reduce_to_star_edges, with_component_minimum
from segmentry.llm.prefix_sums import get_shuffle_partitions
from segmentry.llm.shard_search import ShardSearch, l2_normalize
from segmentry.llm.small_world import HnswGraph
from segmentry.operators.batches import to_matrix
from segmentry.operators.joins import lookup_join
from segmentry.operators.materialize import broadcast_if_small, freeze
from segmentry.operators.reshape import stack
from segmentry.session import ship_package

_DIGEST_COLUMNS = ("digest", "digest_2")
_SEARCH_RESULT_SCHEMA = "node long, other long, shard long, weight long"


@dataclass(frozen=True)
class GraphSettings:
    """Sharding, graph construction and recall audit settings. They control the search, not the match criterion."""

    min_shards: int = 4
    """Minimum number of shards, so that small inputs still run in parallel."""
    shard_values: int = 2**23
    """Maximum number of vector components per shard, which bounds task memory. Set it as high as memory allows,
    because every vector is queried against every shard."""
    shards_per_wave: int = 8
    """Number of shards searched per job. Each job shuffles twice this many copies of the vectors."""
    degree: int = 16
    """Number of edges a new node creates in each of its layers."""
    build_beam: int = 32
    search_beam: int = 16
    """Initial search beam width, which recall audits may increase."""
    recall: float = 0.98
    """Minimum recall required by an audit. Pairs are searched in both directions, so the miss rate is much lower."""
    audit_size: int = 256
    seed: int = DEFAULT_SEED


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.95,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Find near-duplicate vectors and return each row's ``key``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows match if their cosine similarity, in double precision, is at least ``threshold``. ``n_links`` counts
    a row's direct matches, ``component_id`` is the smallest key in its connected component, and the row with that
    key is kept. A vector with too many matches for the beam falls back to a brute-force scan of the shard, which emits
    only its match count and a spanning forest, so large clusters of near-duplicates are never output pair by pair.

    Vectors that are null, empty or zero, or contain null or non-finite values, match nothing. Vectors of different
    lengths never match. Duplicate rows are all returned and match each other. A component whose keys are all null has
    a null ``component_id``. Other columns are ignored, and an empty input produces an empty result.
    """
    if not (-1 <= threshold <= 1 and 0 <= settings.recall <= 1 and settings.degree > 1):
        raise ValueError(
            "the threshold must be a cosine, the recall a share and the degree at least 2"
        )
    ship_package(df.sparkSession)
    df = df.select(col(key).alias("id"), col(vector).alias("vector"))
    is_valid = _is_valid_vector(col("vector"))
    df = df.withColumns(
        {
            name: when(is_valid, random_long(settings.seed, name, "vector"))
            for name in _DIGEST_COLUMNS
        }
    )

    grouped_by_vector = df.dropna(subset=_DIGEST_COLUMNS).groupBy(
        *_DIGEST_COLUMNS, "vector"
    )
    nodes = grouped_by_vector.agg(
        count("*").alias("copies"), F.min("id").alias("component_id")
    )
    nodes = freeze(nodes.withColumn("node", monotonically_increasing_id()))
    edges = _search_all_shards(
        _build_shard_graphs(nodes, settings), threshold, settings
    )

    components = with_component_minimum(
        freeze(_with_edge_counts(nodes, edges)), edges, "component_id"
    )
    joined_df = lookup_join(df.drop("vector"), [components], _DIGEST_COLUMNS)
    component_id = coalesce("component_id", "id")
    return joined_df.select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )


def _build_shard_graphs(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    """Build each shard's graph and return one row per node with its index (``place``) and ``neighbours`` by layer."""
    nodes = nodes.withColumn("length", size("vector"))
    n_shards = greatest(
        ceil(F.sum("length") / settings.shard_values), lit(settings.min_shards)
    )
    sharded_df = nodes.join(
        broadcast_if_small(nodes.groupBy("length").agg(n_shards.alias("n_shards"))),
        "length",
    )
    shard = pmod("digest", "n_shards").alias("shard")
    sharded_df = sharded_df.select(
        "length", "n_shards", shard, "node", "copies", "vector", "digest_2"
    )

    def build_graph(shard_table: pa.Table) -> pa.Table:
        shard_table = shard_table.sort_by("digest_2").drop_columns("digest_2")
        vectors = l2_normalize(to_matrix(shard_table["vector"])).astype(np.float32)
        lengths, links = HnswGraph.build(
            vectors, settings.degree, settings.build_beam
        ).links_by_node()
        shard_table = shard_table.append_column(
            "place", pa.array(np.arange(len(shard_table)))
        )
        return shard_table.append_column("neighbours", to_list_array(lengths, links))

    schema = StructType(
        [
            *sharded_df.drop("digest_2").schema,
            *StructType.fromDDL("place long, neighbours array<int>"),
        ]
    )
    return freeze(
        _group_without_coalescing(sharded_df, "length", "shard").applyInArrow(
            build_graph, schema
        )
    )


def _group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so AQE does not coalesce small but CPU-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def _search_all_shards(
    graphs: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return the matches of each ``node`` in each ``shard`` as three kinds of weighted edges.

    An edge to an ``other`` node has that node's copy count as its ``weight``. A node with too many matches for the
    beam gets a self-loop with the exact total weight of its matches in the shard. Edges of weight 0 form the spanning
    forest that replaces those matches.
    """

    def search_shard_pair(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        edge_arrays = [np.empty((4, 0), np.int64)]
        if len(index_table) and len(query_table):
            edge_batches = _search_shard(
                index_table.sort_by("place"),
                query_table.sort_by("place"),
                threshold,
                settings,
            )
            edge_arrays += [
                np.stack(np.broadcast_arrays(*columns)) for columns in edge_batches
            ]
        return pa.table(
            list(np.hstack(edge_arrays)), names=["node", "other", "shard", "weight"]
        )

    def search_shard_batch(shards: tuple[int, ...]) -> DataFrame:
        group_keys = ("length", "asked", "asking")
        columns = ("length", "shard", "place", "node", "copies", "vector")
        index_df = graphs.filter(col("shard").isin(*shards)).selectExpr(
            *columns,
            "neighbours",
            "shard AS asked",
            "explode(sequence(0, n_shards - 1)) AS asking",
        )
        # Alias the columns, because the two sides of a cogroup must not share column references.
        query_df = graphs.filter(col("n_shards") > shards[0]).selectExpr(
            *(f"{name} AS {name}" for name in columns),
            f"explode(sequence({shards[0]}, least({shards[-1]}, n_shards - 1))) AS asked",
            "shard AS asking",
        )
        cogrouped = _group_without_coalescing(index_df, *group_keys).cogroup(
            _group_without_coalescing(query_df, *group_keys)
        )
        return freeze(cogrouped.applyInArrow(search_shard_pair, _SEARCH_RESULT_SCHEMA))

    n_shards = graphs.agg(F.max("n_shards")).first()[0] or 1
    return stack(
        [
            search_shard_batch(shards)
            for shards in batched(range(n_shards), settings.shards_per_wave)
        ]
    )


def _search_shard(
    index_table: pa.Table,
    query_table: pa.Table,
    threshold: float,
    settings: GraphSettings,
) -> Iterator[tuple]:
    vectors, queries = (
        l2_normalize(to_matrix(table["vector"])) for table in (index_table, query_table)
    )
    nodes, query_nodes = (
        table["node"].to_numpy() for table in (index_table, query_table)
    )
    copies, query_copies = (
        table["copies"].to_numpy() for table in (index_table, query_table)
    )
    shard, query_shard = (
        table["shard"][0].as_py() for table in (index_table, query_table)
    )
    links = index_table["neighbours"].combine_chunks().flatten().to_numpy()
    index = ShardSearch(
        HnswGraph.from_links(vectors.astype(np.float32), links, settings.degree),
        vectors,
        threshold,
    )

    beam_width = index.audited_beam(
        queries,
        settings.search_beam,
        settings.recall,
        settings.audit_size,
        settings.seed,
    )
    query_indices, match_indices, saturated_queries = index.by_graph(
        queries, beam_width
    )
    is_other_node = query_nodes[query_indices] != nodes[match_indices]
    query_indices = query_indices[is_other_node]
    match_indices = match_indices[is_other_node]
    yield query_nodes[query_indices], nodes[match_indices], shard, copies[match_indices]
    yield nodes[match_indices], query_nodes[query_indices], query_shard, query_copies[
        query_indices
    ]

    spanning_forest = np.empty((2, 0), np.int64)
    for batch_indices, is_match in index.by_scan(queries, saturated_queries):
        is_match &= query_nodes[batch_indices, None] != nodes
        yield query_nodes[batch_indices], query_nodes[
            batch_indices
        ], shard, is_match @ copies
        query_indices, match_indices = np.nonzero(is_match)
        spanning_forest = np.stack(
            reduce_to_star_edges(
                *np.hstack(
                    [
                        spanning_forest,
                        [
                            query_nodes[batch_indices[query_indices]],
                            nodes[match_indices],
                        ],
                    ]
                )
            )
        )
    yield *spanning_forest, shard, 0


def _with_edge_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``n_links``: a node's other copies plus, per shard, its exact total if any, else its distinct edge weights."""
    exact_total = F.max(when(col("node") == col("other"), col("weight")))
    by_shard = edges.filter(col("weight") > 0).distinct().groupBy("node", "shard")
    shard_weights = by_shard.agg(coalesce(exact_total, F.sum("weight")).alias("weight"))
    joined_df = nodes.drop("vector").join(
        shard_weights.groupBy("node").agg(F.sum("weight").alias("weight")),
        "node",
        "left",
    )
    return joined_df.withColumn(
        "n_links", col("copies") - 1 + coalesce("weight", lit(0))
    ).drop("copies", "weight")
