"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. Its result is written as Parquet and read back, so a lost
executor forces recomputation of at most part of one stage, and every intermediate corpus can be inspected.

Every stage processes texts without truncation, accepts nulls in any column, returns an empty table for empty input,
and passes extra columns through whatever their names. Only the last overwrites columns named like its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from segmentry.llm import settings
from segmentry.llm.mixing import mix_sources
from segmentry.llm.pieces import encode_pieces
from segmentry.llm.quality import filter_by_quality
from segmentry.llm.simhash import drop_near_duplicates
from segmentry.llm.substring_dedup import deduplicate_corpus
from segmentry.llm.vocabularies import resolve_vocabulary_path
from segmentry.sources import scratch
from segmentry.sources.tables import read_table, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Rows are not deduplicated."""
    return filter_by_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of exact and near duplicates.

    Identical rows count as duplicates, all texts without words form one group, and hashes break ties on equal ids.
    """
    return drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, drop documents that become empty, and recompute ``n_chars``.

    A passage is kept in the document with the smallest id (nulls last), with ties broken by hash. Null and empty
    texts pass through unchanged, and rows with the same id and text count as one document.
    """
    deduplicated_df = deduplicate_corpus(
        docs, settings.DEDUP_UNIT, settings.MIN_DUPLICATE_WORDS
    )
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share.

    Upsampled rows keep their id, even if null. Duplicate rows are sampled individually, and texts without words are
    never sampled.
    """
    return mix_sources(docs, settings.MIXTURE)


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each text with its piece ids and n-best segmentations, and check that the ids decode back to it.

    Null and empty texts have no pieces. Duplicate rows are all kept and get identical encodings.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    return encode_pieces(
        docs,
        resolve_vocabulary_path(settings.PIECE_MODEL),
        settings.N_BEST,
        keep=passthrough_cols,
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("source_mixing", source_mixing),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the output of the last stage.

    Each stage's output is written under its name in ``output_dir``, by default a new shared scratch directory.
    Empty input is supported by all stages, and extra columns are passed through.
    """
    output_path = scratch.resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_path, name)
    return docs
