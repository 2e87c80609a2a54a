"""Sharding by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from segmentry.functions.draws import DEFAULT_SEED, random_long
from segmentry.llm.columns import pack_columns, integer_divide, unpack_columns, row_hash
from segmentry.llm.prefix_sums import (
    compute_bucket_bits,
    hash_bucket,
    join_buckets,
    get_shuffle_partitions,
    exclusive_prefix_sum,
    with_bucket_offsets,
)

SLOTS_PER_RUN = 10_000
_BUCKETS_PER_TASK = 8
_SOURCE_BUCKET_KEYS = ("stratum", "hash_range")
_CORPUS_BUCKET_KEYS = ("corpus", "stretch")


def interleave_into_shards(
    docs: DataFrame, n_shards: int, source: str = "source", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` there, both counted from 0 without gaps.

    The documents of a source are shuffled by ``seed``, and the i-th of n gets the fractional rank (i + 0.5) / n.
    All are sorted by that rank and cut into ``n_shards`` runs whose lengths differ by at most one. Every shard,
    and every stretch of a shard, thus holds the sources in the proportions of the corpus. The documents
    themselves pass through one shuffle.

    A null source is a source like any other, and null ids and texts are placed too. Repeated rows get a slot each.
    Equal fractional ranks are ordered by a hash of the source, so the result does not depend on partitioning.
    With fewer documents than shards some shards stay empty. Input columns ``shard`` and ``slot`` are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    bits = compute_bucket_bits(docs, _BUCKETS_PER_TASK)
    draw = random_long(seed, "interleave", "doc_id", "text")
    rows = pack_columns(docs, stratum=xxhash64(source), draw=draw, tie=row_hash())
    rows = rows.withColumn("hash_range", hash_bucket(col("draw"), bits))

    turn = (
        row_number().over(
            Window.partitionBy(*_SOURCE_BUCKET_KEYS).orderBy("draw", "tie")
        )
        - 1
    )
    places = _compute_global_positions(
        _count_by_bucket(rows, _SOURCE_BUCKET_KEYS), bits
    )
    placed = join_buckets(rows.withColumn("turn", turn), places, _SOURCE_BUCKET_KEYS)

    place = col("places")[col("turn")]
    shard = integer_divide(place * n_shards, col("total"))
    first_place = integer_divide(shard * col("total") + n_shards - 1, lit(n_shards))
    return unpack_columns(placed, shard=shard.cast("int"), slot=place - first_place)


def write_shards(
    sharded: DataFrame, folder: str, slots_per_run: int = SLOTS_PER_RUN
) -> None:
    """Write one Parquet folder ``shard=N`` per shard into a new ``folder``.

    Many tasks write a shard together, in runs of consecutive slots. Each file is sorted by ``slot``, on which a
    reader merges them.
    """
    runs = sharded.repartition("shard", integer_divide(col("slot"), lit(slots_per_run)))
    runs.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _compute_global_positions(source_cells: DataFrame, bits: int) -> DataFrame:
    """For each cell of a source, the ``places`` that its rows take in turn among the ``total`` of the corpus.

    The counts alone tell which fractional ranks exist, so these are sorted without the documents.
    """
    every_rank = explode(sequence("offset", col("offset") + col("amount") - 1))
    # A source's cells were summed in one task, and must part again before they unfold into its ranks.
    parted = source_cells.repartition(
        get_shuffle_partitions(source_cells), *_SOURCE_BUCKET_KEYS
    )
    ranks = _with_fractional_rank(
        parted.select(*_SOURCE_BUCKET_KEYS, "total", every_rank.alias("rank")), bits
    )
    place = col("offset") + exclusive_prefix_sum(
        lit(1), _CORPUS_BUCKET_KEYS, ["fraction", "stratum"]
    )
    placed = join_buckets(
        ranks, _count_by_bucket(ranks, _CORPUS_BUCKET_KEYS), _CORPUS_BUCKET_KEYS
    ).withColumn("place", place)
    by_cell = placed.repartition(*_SOURCE_BUCKET_KEYS).groupBy(
        *_SOURCE_BUCKET_KEYS, "total"
    )
    return by_cell.agg(sort_array(collect_list("place")).alias("places"))


def _count_by_bucket(rows: DataFrame, cell: tuple[str, str]) -> DataFrame:
    """Per cell: its rows (``amount``), and those before it (``offset``) and altogether (``total``) in its group."""
    cells = with_bucket_offsets(
        rows.groupBy(*cell).agg(count("*").alias("amount")), cell
    )
    return cells.withColumn("total", F.sum("amount").over(Window.partitionBy(cell[0])))


def _with_fractional_rank(ranked: DataFrame, bits: int) -> DataFrame:
    fraction = (col("rank") + 0.5) / col("total")
    position = {
        "fraction": fraction,
        "corpus": lit(0),
        "stretch": floor(fraction * 2**bits),
    }
    return ranked.withColumns(position).drop("rank", "total")
