"""Language-model scoring by online logistic context mixing.

Texts are predicted bit by bit. Several predictors, each conditioned on a context of a few bytes, count how often a 0
or a 1 followed. A gate selects the mixing weights, and an adaptive probability map refines the mixed prediction.

Fitting scans the corpus once to count byte n-grams. That table is sufficient for the predictors, so both their counts
and the mixer's online training use it. Counts are exact for every context, so the model grows with the corpus.
The most frequent contexts are broadcast, and the rest stay in a DataFrame that is joined on context.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
)
from pyspark.sql.types import StructType

from segmentry.functions.columns import as_column
from segmentry.functions.draws import DEFAULT_SEED, random_index, random_long
from segmentry.llm.batches import (
    to_list_array,
    map_arrow_batches,
    summarize_text_batches,
)
from segmentry.llm.bit_models import (
    ORDER_SHIFT,
    ContextCounts,
    Mixer,
    compute_code_lengths,
    extract_contexts,
    extract_ngrams,
)
from segmentry.llm.columns import text_or_empty
from segmentry.operators.joins import lookup_join
from segmentry.operators.materialize import freeze

DEFAULT_ORDERS = (1, 2, 3, 4)
MAX_TABLE_BITS = 26
_NGRAMS_PER_LEARNER = 200_000
_NGRAMS_PER_BATCH = 2**13
_BANDS_PER_DOUBLING = 8
_SLICE_BYTES = 2 * 2**20
_SCORES_SCHEMA = (
    "n_bytes long, bits double, bits_per_byte double, log10_probability double"
)


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted model: context ``orders``, broadcast ``counts``, the ``mixer``, and any non-broadcast ``rare`` contexts."""

    orders: tuple[int, ...]
    counts: Broadcast[ContextCounts]
    mixer: Mixer
    rare: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        orders: Sequence[int] = DEFAULT_ORDERS,
        table_bits: int = 22,
        seed: int = DEFAULT_SEED,
    ) -> ContextMixingModel:
        """Fit the model on every byte of every text, using the context lengths (in bytes) in ``orders``.

        At most ``2**table_bits`` counts, of up to 24 bytes each, are broadcast. The result is independent of that
        limit and of partitioning. Null texts are treated as empty, and duplicate rows are counted each time. An empty
        DataFrame produces a model that assigns 8 bits to every byte.
        """
        orders = tuple(sorted(set(orders)))
        if (
            not orders
            or orders[0] < 0
            or orders[-1] > 7
            or not 8 <= table_bits <= MAX_TABLE_BITS
        ):
            raise ValueError(
                f"contexts have 0 to 7 bytes, and the table has 8 to {MAX_TABLE_BITS} bits"
            )

        def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(
                extract_ngrams(_to_bytes(texts), orders[-1])[0], return_counts=True
            )

        partial_counts = summarize_text_batches(
            docs, "gram long, times long", count_ngrams, _SLICE_BYTES
        )
        ngram_counts = freeze(
            partial_counts.groupBy("gram").agg(F.sum("times").alias("times"))
        )
        frequent_contexts, rare_contexts = _split_contexts_by_frequency(
            freeze(_count_contexts(ngram_counts, orders)), 2**table_bits
        )
        frequent_counts = frequent_contexts.select(
            "context", inline("followers")
        ).toArrow()
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(
            ContextCounts.of(frequent_counts)
        )
        return cls(
            orders,
            broadcast_counts,
            _train_mixer(ngram_counts, broadcast_counts, rare_contexts, orders, seed),
            rare_contexts,
        )

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``keep`` columns with ``n_bytes``, ``bits``, ``bits_per_byte`` and ``log10_probability``.

        The end-of-text marker is also encoded and counts as a byte in ``bits_per_byte``, so null and empty texts get
        a score. Each text is scored in full, starting from the fitted model, independently of other rows.
        """
        orders = self.orders
        broadcast_counts = self.counts
        mixer = self.mixer

        def score_batch(
            context_counts: ContextCounts, texts: pa.Array
        ) -> list[np.ndarray]:
            ngrams, lengths = extract_ngrams(_to_bytes(texts), orders[-1])
            ngram_ids, unique_ngrams = pd.factorize(ngrams, size_hint=len(ngrams) // 16)
            # Sort by suffix so that n-grams with a common suffix share their lower-order context lookups.
            suffix_order = np.argsort(unique_ngrams.byteswap())
            evidence = np.empty((len(unique_ngrams), 8, len(orders) + 1), np.float32)
            for start in range(0, len(unique_ngrams), _NGRAMS_PER_BATCH):
                batch_indices = suffix_order[start : start + _NGRAMS_PER_BATCH]
                evidence[batch_indices] = mixer.evidence(
                    context_counts, unique_ngrams[batch_indices], orders
                )
            bits = compute_code_lengths(evidence, ngram_ids, lengths)
            return [lengths - 1, bits, bits / lengths, -bits * math.log10(2)]

        if self.rare is None:
            return map_arrow_batches(
                docs,
                keep,
                [text_or_empty()],
                _SCORES_SCHEMA,
                lambda texts: score_batch(broadcast_counts.value, texts),
                _SLICE_BYTES,
            )

        def list_missing_contexts(texts: pa.Array) -> list[pa.Array]:
            return [_find_missing_contexts(texts, broadcast_counts.value, orders)]

        def score_with_rare_counts(
            rare_counts: pa.Array, texts: pa.Array
        ) -> list[np.ndarray]:
            return score_batch(
                ContextCounts.of(
                    pa.Table.from_struct_array(rare_counts.flatten()),
                    broadcast_counts.value,
                ),
                texts,
            )

        score_columns = StructType.fromDDL(_SCORES_SCHEMA).names
        keep_aliases = {
            f"kept_{i}": name
            for i, name in enumerate(keep)
            if name.lower() not in score_columns
        }
        df = docs.select(
            *(as_column(name).alias(alias) for alias, name in keep_aliases.items()),
            text_or_empty().alias("text"),
        )
        df = map_arrow_batches(
            df,
            [*keep_aliases, "text"],
            [col("text")],
            "missing array<long>",
            list_missing_contexts,
            _SLICE_BYTES,
        )
        df = freeze(df.withColumn("number", monotonically_increasing_id()))

        rare_counts_df = _join_rare_context_counts(
            df.select("number", explode("missing").alias("context")), self.rare
        )
        rare_counts_df = rare_counts_df.groupBy("number").agg(
            collect_list(struct("context", "byte", "times")).alias("cells")
        )
        df = lookup_join(df, [rare_counts_df], ["number"], most_per_key=1)
        scored_df = map_arrow_batches(
            df,
            list(keep_aliases),
            [col("cells"), col("text")],
            _SCORES_SCHEMA,
            score_with_rare_counts,
            _SLICE_BYTES,
        )
        return scored_df.toDF(*keep_aliases.values(), *score_columns)


def _to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def _explode_contexts(orders: Sequence[int]) -> Column:
    """Explode each ``gram`` into one ``context`` per order, using the same encoding as ``extract_contexts``."""
    preceding_bytes = shiftright("gram", 8)
    contexts = [
        preceding_bytes.bitwiseAND(256**order - 1).bitwiseOR(order << ORDER_SHIFT)
        for order in orders
    ]
    return explode(array(*contexts)).alias("context")


def _count_contexts(ngram_counts: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Return each ``context`` with its ``total`` count and ``followers``, a list of (next ``byte``, ``times`` seen)."""
    pairs = ngram_counts.select(
        _explode_contexts(orders),
        col("gram").bitwiseAND(255).cast("short").alias("byte"),
        "times",
    )
    pair_counts = pairs.groupBy("context", "byte").agg(F.sum("times").alias("times"))
    followers = collect_list(struct("byte", "times"))
    return pair_counts.groupBy("context").agg(
        F.sum("times").alias("total"), followers.alias("followers")
    )


def _split_contexts_by_frequency(
    contexts: DataFrame, max_entries: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the top frequency bands that fit whole in ``max_entries`` counts, and the rest (None if all fit)."""
    band = floor(log2("total") * _BANDS_PER_DOUBLING)
    histogram = sorted(
        contexts.groupBy(band).agg(F.sum(size("followers"))).collect(), reverse=True
    )
    cumulative_entries = accumulate(n_entries for _, n_entries in histogram)
    cutoff_band = next(
        (
            level
            for (level, _), n_entries in zip(histogram, cumulative_entries)
            if n_entries > max_entries
        ),
        None,
    )
    if cutoff_band is None:
        return contexts, None
    return contexts.where(band > cutoff_band), contexts.where(band <= cutoff_band)


def _find_missing_contexts(
    texts: pa.Array, counts: ContextCounts, orders: Sequence[int]
) -> pa.ListArray:
    """Return, for each text, its distinct contexts that are missing from ``counts``."""
    ngrams, lengths = extract_ngrams(_to_bytes(texts), orders[-1])
    ngram_ids, unique_ngrams = pd.factorize(ngrams, size_hint=len(ngrams) // 16)
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    missing_by_order = []
    for order in orders:
        is_missing = (counts.places(extract_contexts(unique_ngrams, order)) < 0)[
            ngram_ids
        ]
        pairs = pd.DataFrame(
            {
                "owner": text_indices[is_missing],
                "context": extract_contexts(ngrams[is_missing], order),
            }
        )
        missing_by_order.append(pairs.drop_duplicates())
    missing = pd.concat(missing_by_order).sort_values("owner", kind="stable")
    return to_list_array(
        np.bincount(missing["owner"], minlength=len(texts)),
        missing["context"].to_numpy(),
    )


def _join_rare_context_counts(df: DataFrame, rare_contexts: DataFrame) -> DataFrame:
    """Inner-join ``df`` to ``rare_contexts`` on ``context``, with one row per next ``byte`` and its ``times``."""
    return lookup_join(df, [rare_contexts], ["context"], "inner").select(
        *df.columns, inline("followers")
    )


def _train_mixer(
    ngram_counts: DataFrame,
    broadcast_counts: Broadcast[ContextCounts],
    rare_contexts: DataFrame | None,
    orders: Sequence[int],
    seed: int,
) -> Mixer:
    """Partition the n-grams across online learners of bounded size and average their parameters (Zinkevich et al., 2010).

    Each learner also receives the counts of any rare contexts of its n-grams, as rows with a null ``gram``.
    """
    initial_mixer = Mixer.untrained(len(orders))
    n_learners = math.ceil(ngram_counts.count() / _NGRAMS_PER_LEARNER)
    if n_learners == 0:
        return initial_mixer

    def train_learner(table: pa.Table) -> pa.Table:
        examples = table.filter(table["gram"].is_valid()).sort_by("turn")
        rare_counts = table.filter(table["gram"].is_null())
        context_counts = (
            ContextCounts.of(rare_counts, broadcast_counts.value)
            if len(rare_counts)
            else broadcast_counts.value
        )
        mixer = Mixer.untrained(len(orders))
        mixer.learn(
            context_counts,
            examples["gram"].to_numpy(),
            examples["times"].to_numpy(),
            orders,
        )
        params = mixer.parameters()
        return pa.table({"place": np.arange(len(params)), "value": params})

    training_df = ngram_counts.withColumns(
        {
            "learner": random_index(lit(n_learners), seed, "learner", "gram"),
            "turn": random_long(seed, "turn", "gram"),
        }
    )
    if rare_contexts is not None:
        learner_contexts = training_df.select(
            "learner", _explode_contexts(orders)
        ).distinct()
        training_df = training_df.unionByName(
            _join_rare_context_counts(learner_contexts, rare_contexts),
            allowMissingColumns=True,
        )
    params_df = training_df.groupBy("learner").applyInArrow(
        train_learner, "place long, value float"
    )
    mean_params = (
        params_df.groupBy("place")
        .agg(avg("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    return initial_mixer.with_parameters(mean_params["value"].to_numpy())
