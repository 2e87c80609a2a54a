"""Mix data sources to target weights using systematic sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    map_from_arrays,
    row_number,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from segmentry.functions.columns import array_literal
from segmentry.functions.draws import DEFAULT_SEED, random_index, random_long
from segmentry.llm.columns import (
    pack_columns,
    integer_divide,
    unpack_columns,
    row_hash,
    text_or_empty,
    word_count,
)
from segmentry.llm.prefix_sums import (
    compute_bucket_bits,
    hash_bucket,
    join_buckets,
    exclusive_prefix_sum,
    with_bucket_offsets,
)
from segmentry.operators.materialize import freeze

# Expected copy counts are fixed-point integers in units of 1 / _COPY_SCALE, so sums are exact in any order.
_COPY_SCALE = 2**24
_SIZE_CLASSES_PER_DOUBLING = 8
_BUCKET_KEYS = ("stratum", "size_class", "hash_range")


@dataclass(frozen=True)
class MixtureConfig:
    """The target composition of a data mixture, measured in words.

    ``weights`` maps sources to weights. The key None is the null source, and unlisted sources get 0. A sequence of
    weights is instead cycled over the sources in code point order, nulls last. ``budget`` times the corpus word
    count is allocated to the sources by weight. Each source is capped at ``max_epochs`` times its own word count;
    the excess is redistributed until no source exceeds its cap, and is left unused if all sources are capped.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and nothing in it may be negative"
            )

    def weight_of(self, source: Column) -> Column:
        """Return the weight of ``source``. The DataFrame must have one row per source."""
        if isinstance(self.weights, Mapping):
            named_weights = {
                name: weight
                for name, weight in self.weights.items()
                if name is not None
            }
            weight_map = map_from_arrays(
                array_literal(named_weights, "string"),
                array_literal(named_weights.values(), "double"),
            )
            weight = coalesce(try_element_at(weight_map, source), lit(0.0))
            return when(source.isNull(), float(self.weights.get(None, 0))).otherwise(
                weight
            )
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return array_literal(self.weights, "double")[source_index % len(self.weights)]


def compute_source_targets(sizes_df: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with one ``source`` and ``source_size`` per row.

    Uses water-filling: sources reach their caps in order of cap per unit of weight. Each source gives a candidate
    level (words per unit of weight) by assuming that all earlier sources are capped, and the highest candidate is
    the true level. The unpartitioned windows process only one row per source, never the documents.
    """
    weight = col("weight")
    cap = col("source_size") * float(mixture.max_epochs)
    global_window = Window.partitionBy()
    order_by = [try_divide(cap, weight).asc_nulls_last(), col("source")]
    budget = F.sum("source_size").over(global_window) * float(mixture.budget)
    remaining_weight = F.sum(weight).over(global_window) - exclusive_prefix_sum(
        weight, [], order_by
    )
    level = when(
        weight > 0,
        try_divide(budget - exclusive_prefix_sum(cap, [], order_by), remaining_weight),
    )

    levels_df = sizes_df.withColumn(
        "weight", mixture.weight_of(col("source"))
    ).withColumn("level", level)
    target = least(cap, weight * coalesce(F.max("level").over(global_window), lit(0.0)))
    return levels_df.withColumn("target", target).drop("weight", "level")


def sample_copy_counts(
    docs: DataFrame,
    mixture: MixtureConfig,
    source: str = "source",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its sampled ``copies``.

    A document's expected copy count is target / source_size. Within each source, the cumulative sum of these counts,
    shifted by one random offset, assigns each document an interval. The document gets one copy per integer its
    interval crosses, which is its expected count rounded down or up. Documents are ordered by size class and then
    randomly, so short and long ones are sampled evenly and each source is within about one document of its target.

    A null source is treated as its own source. Texts without words get zero copies. Null ids and duplicate rows are
    sampled like any other row, and ties are broken by hash, so results are deterministic under any partitioning.
    Input columns with the same names as the output columns are overwritten.
    """
    copy_counts_df = _assign_copy_counts(docs, mixture, source, seed)
    return unpack_columns(
        copy_counts_df,
        **{name: col(name) for name in ("size", "source_size", "target", "copies")},
    )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig,
    source: str = "source",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, unchanged, repeated by its count from ``sample_copy_counts``."""
    copy_counts_df = _assign_copy_counts(docs, mixture, source, seed)
    return unpack_columns(
        copy_counts_df.select(
            "row", explode(array_repeat(lit(0), col("copies").cast("int")))
        )
    )


def _assign_copy_counts(
    docs: DataFrame, mixture: MixtureConfig, source: str, seed: int
) -> DataFrame:
    packed_df = pack_columns(
        docs,
        source=col(source).cast("string"),
        stratum=xxhash64(source),
        size=word_count(text_or_empty()),
        draw=random_long(seed, "mix order", "doc_id", "text"),
        tie=row_hash(),
    )
    size_class = coalesce(
        floor(log2(col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING), lit(0)
    )
    packed_df = packed_df.withColumns(
        {
            "size_class": size_class,
            "hash_range": hash_bucket(col("draw"), compute_bucket_bits(docs, 1)),
        }
    )

    buckets_df = freeze(
        packed_df.groupBy("source", *_BUCKET_KEYS).agg(
            count("*").alias("n_docs"), F.sum("size").alias("words")
        )
    )
    targets_df = compute_source_targets(
        buckets_df.groupBy("source", "stratum").agg(
            F.sum("words").alias("source_size")
        ),
        mixture,
    )
    expected_copies = when(
        col("words") > 0, F.round(col("target") / col("source_size") * _COPY_SCALE)
    ).otherwise(0)
    buckets_df = buckets_df.join(
        freeze(targets_df.drop("source")), "stratum"
    ).withColumn("expected", expected_copies.cast("long"))
    buckets_df = with_bucket_offsets(
        buckets_df.withColumn("amount", col("n_docs") * col("expected")), _BUCKET_KEYS
    )

    random_offset = random_index(lit(_COPY_SCALE), seed, "mix offset", "stratum")
    interval_start = (
        random_offset
        + col("offset")
        + exclusive_prefix_sum(col("expected"), _BUCKET_KEYS, ["draw", "tie"])
    )
    copy_count = integer_divide(
        interval_start % _COPY_SCALE + col("expected"), lit(_COPY_SCALE)
    )
    return join_buckets(packed_df, buckets_df.drop("source"), _BUCKET_KEYS).withColumn(
        "copies", copy_count
    )
