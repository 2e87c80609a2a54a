"""A smoothed unigram model over the full corpus vocabulary, used as a baseline for other language models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)

from segmentry.functions.columns import as_column
from segmentry.llm.batches import (
    to_list_array,
    map_arrow_batches,
    summarize_text_batches,
)
from segmentry.llm.columns import unpack_columns, text_or_empty
from segmentry.operators.joins import lookup_join
from segmentry.operators.materialize import freeze

SMOOTHING = 0.5
# Together, these two limits cap the broadcast part of the vocabulary at 10 MB.
MAX_COMMON_WORDS = 2**18
MAX_COMMON_WORD_BYTES = 32
_BANDS_PER_DOUBLING = 8
_SLICE_BYTES = 8 * 2**20


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased words, and return the words with the index of each one's source text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


@dataclass(frozen=True)
class UnigramModel:
    """Word counts stored in a DataFrame of any size. A text's tokens are its words plus one end-of-text token."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count the words in all rows, including duplicates. A null text contributes only an end-of-text token."""
        partial_counts = summarize_text_batches(
            docs,
            "word string, n long",
            lambda texts: _tokenize(texts)[0].value_counts().flatten(),
            _SLICE_BYTES,
        )
        counts = freeze(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        n_distinct, n_words = counts.agg(
            count("*"), coalesce(F.sum("n"), lit(0))
        ).first()
        n_texts = docs.count()
        return cls(counts, n_texts, n_words + n_texts, n_distinct + (n_texts > 0))

    def common_words(self, max_words: int) -> DataFrame:
        """Return counts for up to ``max_words`` of the most frequent short words, taking only whole frequency bands.

        The cutoff comes from a histogram of at most 504 bands. A top-k would instead send ``max_words`` words
        from every partition to a single task.
        """
        band = floor(log2("n") * _BANDS_PER_DOUBLING)
        short_words = self.counts.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
        histogram = sorted(short_words.groupBy(band).count().collect(), reverse=True)
        cumulative_counts = accumulate(n_words for _, n_words in histogram)
        cutoff_band = next(
            (
                band_id
                for (band_id, _), n_words in zip(histogram, cumulative_counts)
                if n_words > max_words
            ),
            -1,
        )
        return short_words.filter(band > cutoff_band)

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        n_common: int = MAX_COMMON_WORDS,
    ) -> DataFrame:
        """Return each row's ``keep`` columns, ``n_tokens``, ``n_known`` and ``unigram_score`` (log10 probability).

        Up to ``n_common`` frequent words are broadcast and looked up map-side. Only the remaining words are
        shuffle-joined to the counts, which avoids skew from hot keys. Rows with null ids and duplicate rows are
        each scored independently.
        """
        common_counts = docs.sparkSession.sparkContext.broadcast(
            self.common_words(n_common).toArrow()
        )

        def lookup_common_words(texts: pa.Array) -> list:
            words, text_indices = _tokenize(texts)
            vocab_indices = (
                pc.index_in(words, common_counts.value["word"]).fill_null(-1).to_numpy()
            )
            log_counts = np.append(
                np.log10(common_counts.value["n"].to_numpy() + SMOOTHING), 0.0
            )[vocab_indices]
            rare_words = to_list_array(
                np.bincount(text_indices[vocab_indices < 0], minlength=len(texts)),
                words.filter(vocab_indices < 0),
            )
            return [
                np.bincount(text_indices, minlength=len(texts)),
                np.bincount(text_indices, log_counts, len(texts)),
                rare_words,
            ]

        texts = docs.select(struct(*map(as_column, keep)).alias("row"), "text")
        schema = "n_words long, common_logs double, rare array<string>"
        doc_stats = map_arrow_batches(
            texts, ["row"], [text_or_empty()], schema, lookup_common_words, _SLICE_BYTES
        )
        doc_stats = freeze(
            doc_stats.withColumn("number", monotonically_increasing_id())
        )

        rare_counts = lookup_join(
            doc_stats.select("number", explode("rare").alias("word")),
            [self.counts],
            ["word"],
            "inner",
        )
        log_count_sum = F.sum(log10(col("n") + SMOOTHING))
        rare_stats = rare_counts.groupBy("number").agg(
            count("*").alias("n"), log_count_sum.alias("logs")
        )
        doc_stats = (
            doc_stats.withColumn("n_rare", size("rare"))
            .join(rare_stats, "number", "left")
            .fillna({"n": 0, "logs": 0.0})
        )

        n_tokens = col("n_words") + 1
        n_unknown = col("n_rare") - col("n")
        known_log_sum = (
            col("common_logs") + col("logs") + math.log10(self.n_texts + SMOOTHING)
        )
        log_normalizer = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        return unpack_columns(
            doc_stats,
            n_tokens=n_tokens,
            n_known=n_tokens - n_unknown - int(self.n_texts == 0),
            unigram_score=known_log_sum
            + n_unknown * math.log10(SMOOTHING)
            - n_tokens * log_normalizer,
        )
