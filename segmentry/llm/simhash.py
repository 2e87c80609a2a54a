"""SimHash near-deduplication with deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one segment differs in at
most one bit. Each distinct segment value is indexed once per bit, with that bit as a wildcard. An equi-join on those
signatures finds values one bit apart, and fingerprints with equal or neighbouring values are then verified.

The data is deduplicated before each step, first by fingerprint and then by segment value. At most two rows therefore
share a signature, regardless of how often a text is duplicated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from segmentry.functions.columns import array_literal
from segmentry.llm.batches import (
    slice_by_budget,
    map_arrow_batches,
    lengths_to_offsets,
    concat_ranges,
)
from segmentry.llm.columns import (
    evaluate_once,
    pack_columns,
    document_key_columns,
    lower_ascii,
    unpack_columns,
    row_hash,
    text_or_empty,
    split_words,
)
from segmentry.llm.components import reduce_to_star_edges, with_component_minimum
from segmentry.operators.joins import lookup_join
from segmentry.operators.materialize import broadcast_if_small, freeze
from segmentry.session import ship_package

FINGERPRINT_BITS = 64
TILE_SIZE = 256
_COMPARISONS_PER_BATCH = 2**20
_HASHES_PER_BATCH = 2**15


def shingle_hashes(text: Column, shingle_words: int) -> Column:
    """Return the XXH64 hash of each shingle of ``shingle_words`` lowercased words.

    A shorter text produces a single shingle, or none if it has no words.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ",
                    *(get(words, start + offset) for offset in range(shingle_words)),
                )
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_at)).otherwise(array())

    return evaluate_once(split_words(lower_ascii(text)), hash_shingles)


def _majority_bits(hash_lists: pa.Array) -> np.ndarray:
    """Return the bitwise majority of each hash list: the bits set in more than half of its hashes."""
    lengths = hash_lists.value_lengths().to_numpy()
    hash_bytes = hash_lists.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros((len(lengths), FINGERPRINT_BITS), np.int64)
    for row_counts, hashes in zip(
        bit_counts, np.split(hash_bytes, lengths_to_offsets(lengths)[1:-1])
    ):
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            row_counts += (
                np.unpackbits(hashes[start : start + _HASHES_PER_BATCH])
                .reshape(-1, FINGERPRINT_BITS)
                .sum(0, np.uint16)
            )
    return np.packbits(2 * bit_counts > lengths[:, None]).view(np.int64)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, document key columns and 64-bit ``fingerprint`` (0 if the text has no words)."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts_df = docs.select("doc_id", "text").withColumns(document_key_columns())
    hashes = shingle_hashes(text_or_empty(), shingle_words)
    return map_arrow_batches(
        texts_df,
        ["doc_id", *document_key_columns()],
        [hashes],
        "fingerprint long",
        lambda hash_lists: [_majority_bits(hash_lists)],
    )


def build_fingerprint_edges(
    nodes_df: DataFrame, max_distance: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build edges between the distinct fingerprints in the ``node`` column.

    The edges give the same connected components as linking every pair within ``max_distance`` bits. To handle skew,
    fingerprints that share a hot segment value are hashed into tiles of about ``tile_size``. Tiles are compared
    in separate tasks, each of which emits only a spanning forest of its verified pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    segments = [
        bits.tolist()
        for bits in np.array_split(np.arange(FINGERPRINT_BITS), max_distance // 2 + 1)
    ]
    masks = array_literal(
        [np.bitwise_or.reduce(np.int64(1) << bits).item() for bits in segments], "long"
    )
    exploded_segments = posexplode(
        transform(masks, lambda mask: mask.bitwiseAND(col("node")))
    )
    members_df = nodes_df.select("node", exploded_segments.alias("segment", "value"))

    values_df = members_df.groupBy("segment", "value").agg(
        count("*").alias("n_members")
    )
    values_df = freeze(
        values_df.withColumn("tiles", ceil(col("n_members") / tile_size))
    )
    members_df = members_df.join(
        broadcast_if_small(values_df.filter(col("tiles") > 1)),
        ["segment", "value"],
        "left",
    )
    tile = pmod(xxhash64("node"), coalesce("tiles", lit(1)))
    tiles_df = freeze(
        members_df.groupBy("segment", "value", tile.alias("tile")).agg(
            collect_list("node").alias("nodes")
        )
    )

    pairs_df = _find_candidate_pairs(values_df, segments)
    for side in ("low", "high"):
        pairs_df = pairs_df.withColumn(
            f"{side}_tile", explode(sequence(lit(0), col(f"{side}_tiles") - 1))
        )
        join_keys = ["segment", side, f"{side}_tile"]
        pairs_df = pairs_df.join(
            tiles_df.toDF(*join_keys, f"{side}_nodes").hint("merge"), join_keys
        )
    pairs_df = pairs_df.filter(
        (col("low") != col("high")) | (col("low_tile") <= col("high_tile"))
    )

    ship_package(nodes_df.sparkSession)
    return pairs_df.select("low_nodes", "high_nodes").mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance),
        "node long, other long",
    )


def _find_candidate_pairs(values_df: DataFrame, segments: list[list[int]]) -> DataFrame:
    """Return pairs of segment values one bit apart, plus a self-pair for each value shared by multiple fingerprints."""
    wildcard = explode(array_literal(segments, "array<int>")[col("segment")])
    variants_df = values_df.select(
        "segment", "value", "tiles", wildcard.alias("wildcard")
    )
    bit_mask = call_function("shiftleft", lit(1).cast("long"), col("wildcard"))
    signature = col("value").bitwiseAND(bitwise_not(bit_mask)).alias("low")
    is_set = col("value").bitwiseAND(bit_mask) != 0

    bit_unset_df = variants_df.filter(~is_set).select(
        "wildcard", signature, "segment", col("tiles").alias("low_tiles")
    )
    bit_set_df = variants_df.filter(is_set).select(
        "wildcard", signature, col("tiles").alias("high_tiles")
    )
    neighbours_df = bit_unset_df.join(bit_set_df.hint("merge"), ["low", "wildcard"])
    high = bit_mask.bitwiseOR(col("low")).alias("high")
    self_pairs_df = values_df.filter(col("n_members") > 1).select(
        "segment", "value", "tiles", "value", "tiles"
    )
    return neighbours_df.select(
        "segment", "low", "low_tiles", high, "high_tiles"
    ).union(self_pairs_df)


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_low, n_high = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        for rows in slice_by_budget(n_low * n_high, _COMPARISONS_PER_BATCH):
            low, high = (column.flatten().to_numpy() for column in batch[rows].columns)
            n_candidates = np.repeat(n_high[rows], n_low[rows])
            candidate_starts = np.repeat(
                lengths_to_offsets(n_high[rows])[:-1], n_low[rows]
            )
            low = np.repeat(low, n_candidates)
            high = high[concat_ranges(candidate_starts, n_candidates)]
            is_match = np.bitwise_count((low ^ high).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(reduce_to_star_edges(low[is_match], high[is_match])),
                names=["node", "other"],
            )


def _select_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the document key and id of the first document in its group."""
    first_doc = F.min(struct("rank", "text_hash", "doc_id"))
    nodes_df = freeze(
        fingerprints_df.groupBy(col("fingerprint").alias("node")).agg(
            first_doc.alias("leader")
        )
    )
    components_df = with_component_minimum(
        nodes_df, build_fingerprint_edges(nodes_df, max_distance), "leader"
    )
    return components_df.withColumnRenamed("node", "fingerprint")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, with no false negatives. Texts that
    are null or have no words get fingerprint 0 and so form one group. Duplicate rows are preserved. Ids only label
    groups: a shared id does not connect rows, and a group whose ids are all null has a null ``component_id``.
    """
    fingerprints_df = freeze(compute_fingerprints(docs, shingle_words))
    joined_df = lookup_join(
        fingerprints_df.select("doc_id", "fingerprint"),
        [_select_representatives(fingerprints_df, max_distance)],
        ["fingerprint"],
    )
    return joined_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, with its columns unchanged.

    The row with the smallest id is kept, nulls last. Ties are broken by the text hash and then the row hash.
    """
    key_cols = list(document_key_columns())
    representatives_df = _select_representatives(
        freeze(compute_fingerprints(docs, shingle_words)), max_distance
    ).select("leader.*")
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy("tie"))
    # Spark also applies the row-number limit before the shuffle, so heavily duplicated rows do not cause skew.
    deduped_df = (
        pack_columns(docs, **document_key_columns(), tie=row_hash())
        .withColumn("place", row_number)
        .filter(col("place") == 1)
    )
    return unpack_columns(
        deduped_df.join(
            representatives_df.select(*key_cols).distinct(), key_cols, "left_semi"
        )
    )
