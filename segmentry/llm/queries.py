"""Jobs that run each corpus operator, with its production settings, on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    crc32,
    exists,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    sort_array,
)

from segmentry.llm import settings
from segmentry.llm.columns import document_key_columns, text_or_empty
from segmentry.llm.context_mixing import ContextMixingModel
from segmentry.llm.embedding_dedup import find_embedding_duplicates
from segmentry.llm.license_rules import LICENSE_RULES
from segmentry.llm.licenses import scan_licenses
from segmentry.llm.mixing import sample_copy_counts
from segmentry.llm.pieces import encode_pieces
from segmentry.llm.quality import assess_quality
from segmentry.llm.sharding import interleave_into_shards
from segmentry.llm.simhash import find_near_duplicates
from segmentry.llm.substring_dedup import remove_duplicate_passages
from segmentry.llm.token_counts import count_tokens
from segmentry.llm.unigrams import UnigramModel
from segmentry.llm.vocabularies import resolve_vocabulary_path
from segmentry.operators.joins import lookup_join, deduplicate_by_key
from segmentry.operators.materialize import repartition_for_parallelism
from segmentry.sources.tables import read_table

# Notices that the license report also counts separately, even when another rule overrides them.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
BASE_QUALITY_RULES = ("too_short", "repeated_phrases")


def _read_documents(
    spark: SparkSession, data_dir: str, *more_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *more_columns
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = settings.N_SHARDS
) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, with shards balanced by row count.

    ``law`` names the balancing criterion. ``grown_shard`` is null because adding a shard requires a full reshard.
    """
    sharded_df = interleave_into_shards(
        _read_documents(spark, data_dir, "source"), n_shards
    )
    return sharded_df.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def section_token_counts(
    spark: SparkSession,
    data_dir: str,
    unit: str = "sentence",
    rule: str = "last",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return token counts per document and per sentence.

    The space between two sentences is part of the next word's token, so a token that spans a boundary is counted
    in the sentence where it ends.
    """
    rank_file = resolve_vocabulary_path(settings.RANK_FILE, tokenizer_dir)
    counts_df = count_tokens(
        repartition_for_parallelism(_read_documents(spark, data_dir)),
        rank_file,
        unit,
        rule,
    )
    return counts_df.select(
        "doc_id",
        "n_tokens",
        size("sections").cast("long").alias("n_sections"),
        "sections",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of the three most common notices."""
    base_rule_ids = [
        index
        for index, rule in enumerate(LICENSE_RULES)
        if rule.pattern in BASE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join(
            sort_array(array_union(base_detections["label"], "licenses")), ","
        ).alias("labels"),
        col("confidence").alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models fitted on an 80% split."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(1)
    key_cols = document_key_columns()
    docs = repartition_for_parallelism(_read_documents(spark, data_dir)).withColumns(
        {"held_out": is_held_out, **key_cols}
    )
    train_df = docs.filter(~col("held_out"))
    unigram_model = UnigramModel.fit(train_df)
    mixing_scores_df = deduplicate_by_key(
        ContextMixingModel.fit(train_df).score(docs, keep=key_cols), key_cols
    )
    return lookup_join(
        unigram_model.score(docs, keep=["doc_id", "held_out", *key_cols]),
        [mixing_scores_df],
        key_cols,
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = settings.MIN_COSINE
) -> DataFrame:
    """Return the edges and connected component of each vector in ``embeddings``, and whether to keep it."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, whether it is too short or repetitive, and whether all rules pass."""
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        exists("failed_rules", lambda rule: rule.isin(*BASE_QUALITY_RULES)).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without passages seen earlier in the corpus, along with the removed spans."""
    deduped_df = remove_duplicate_passages(
        repartition_for_parallelism(_read_documents(spark, data_dir)),
        settings.DEDUP_UNIT,
        settings.MIN_DUPLICATE_WORDS,
    )
    removed_chars = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        "text",
        size("removed").alias("n_removed"),
        removed_chars.alias("removed_chars"),
        "removed",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies and words sampled from each document for the training mixture."""
    sampled_df = sample_copy_counts(
        _read_documents(spark, data_dir, "source"), settings.MIXTURE
    )
    sampled_words = col("copies") * col("size")
    return sampled_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        "source",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and its near-duplicate group."""
    docs = repartition_for_parallelism(_read_documents(spark, data_dir))
    groups_df = find_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def piece_segmentations(
    spark: SparkSession,
    data_dir: str,
    n_best: int = settings.N_BEST,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's n-best subword segmentations and whether the best one decodes back to its text."""
    model_file = resolve_vocabulary_path(settings.PIECE_MODEL, tokenizer_dir)
    encoded_df = encode_pieces(
        repartition_for_parallelism(_read_documents(spark, data_dir)),
        model_file,
        n_best,
    )
    n_pieces = size("piece_ids").cast("long").alias("n_pieces")
    return encoded_df.select(
        "doc_id", n_pieces, "round_trips", "piece_ids", "segmentations"
    )
