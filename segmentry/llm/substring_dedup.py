"""Deduplicate passages across a corpus by hashing lines, paragraphs or sentences within lines."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, posexplode, size, struct, when

from segmentry.llm.batches import to_list_array, map_arrow_batches, lengths_to_offsets
from segmentry.llm.columns import (
    WORD_PATTERN,
    pack_columns,
    document_key_columns,
    unpack_columns,
    text_or_empty,
)
from segmentry.llm.hashed_units import HashedUnits
from segmentry.llm.units import validate_unit
from segmentry.operators.joins import lookup_join

_DIGESTS_SCHEMA = "digests array<struct<high: long, low: long>>"
_REMOVED_SPANS_TYPE = "array<struct<start: long, end: long>>"
# Keep slices small: hashing allocates several arrays with one entry per character.
_SLICE_BYTES = 2**20


def _order_units_by_text(units: HashedUnits) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the units of all levels by text, and each text's offset in that order."""
    counts_by_level = [np.diff(level.text_offsets) for level in units.levels]
    text_indices = np.concatenate(
        [np.repeat(np.arange(len(n_units)), n_units) for n_units in counts_by_level]
    )
    return np.argsort(text_indices, kind="stable"), lengths_to_offsets(
        sum(counts_by_level)
    )


def _compute_digests(texts: pa.Array, unit: str) -> list[pa.Array]:
    """Return each text's 128-bit digests as high/low pairs: its units first, then any lines they subdivide."""
    units = HashedUnits.of(texts.to_pylist(), unit)
    order, text_offsets = _order_units_by_text(units)
    halves = np.hstack([level.digests for level in units.levels]).take(order, axis=1)
    digests = pa.StructArray.from_arrays(
        [pa.array(half) for half in halves], ["high", "low"]
    )
    return [to_list_array(np.diff(text_offsets), digests)]


def _find_first_occurrences(
    docs: DataFrame, unit: str, rank: Column | None
) -> DataFrame:
    """Return, per document, the positions of units that are first occurrences in the corpus.

    Documents with no first occurrences are omitted. The aggregation combines map-side before the shuffle and keeps
    only the first occurrence of each digest, so a very common unit does not skew a single task.
    """
    key_columns = document_key_columns(rank)
    texts = docs.select(
        *(column.alias(name) for name, column in key_columns.items()), "text"
    )
    hashed = map_arrow_batches(
        texts,
        key_columns,
        [text_or_empty()],
        _DIGESTS_SCHEMA,
        lambda texts: _compute_digests(texts, unit),
        _SLICE_BYTES,
    )
    units = hashed.select(*key_columns, posexplode("digests").alias("place", "digest"))
    first_occurrences = units.groupBy("digest.high", "digest.low").agg(
        F.min(struct(*key_columns, "place")).alias("first")
    )
    return (
        first_occurrences.select("first.*")
        .groupBy(*key_columns)
        .agg(collect_list("place").alias("first_places"))
    )


def _flag_duplicate_units(
    units: HashedUnits, first_positions: pa.Array
) -> list[np.ndarray]:
    """Return one boolean mask per level, flagging units that are not in their text's ``first_positions``."""
    order, text_offsets = _order_units_by_text(units)
    is_repeat = np.ones(len(order), bool)
    text_indices = pc.list_parent_indices(first_positions).to_numpy()
    is_repeat[
        order[text_offsets[text_indices] + first_positions.flatten().to_numpy()]
    ] = False
    return np.split(
        is_repeat,
        lengths_to_offsets([len(level.starts) for level in units.levels])[1:-1],
    )


def _find_duplicate_spans(
    units: HashedUnits, is_repeat: np.ndarray, min_words: int
) -> list[list[tuple[int, int]]]:
    """Return, per text, the spans of consecutive duplicate units that total at least ``min_words`` words."""
    run_bounds = np.union1d(np.flatnonzero(np.diff(is_repeat)) + 1, units.text_offsets)
    should_remove = is_repeat[run_bounds[:-1]] & (
        np.diff(lengths_to_offsets(units.n_words)[run_bounds]) >= min_words
    )
    first_units = run_bounds[:-1][should_remove]
    last_units = run_bounds[1:][should_remove] - 1
    spans = list(
        zip(units.starts[first_units].tolist(), units.ends[last_units].tolist())
    )
    return [
        spans[start:stop]
        for start, stop in pairwise(np.searchsorted(first_units, units.text_offsets))
    ]


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _preserve_line_break(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim a span that starts mid-line so that its trailing line break is not removed."""
    line_break = text.find("\n", start + len(text[start:end].rstrip()), end)
    return start, (
        line_break if line_break >= 0 and start > 0 and text[start - 1] != "\n" else end
    )


def _remove_duplicate_spans(
    first_positions: pa.Array, texts: pa.Array, unit: str, min_words: int
) -> tuple[list, list]:
    texts = texts.to_pylist()
    cleaned_texts = []
    removed_spans = []
    units = HashedUnits.of(texts, unit)
    # Sentences and fragments can match by chance, so min_words applies to them but not to the lines they subdivide.
    runs_by_level = map(
        _find_duplicate_spans,
        units.levels,
        _flag_duplicate_units(units, first_positions),
        (min_words, 1),
    )
    for text, *runs in zip(texts, *runs_by_level):
        spans = [_preserve_line_break(text, *run) for run in _merge_spans(chain(*runs))]
        gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
        cleaned_texts.append("".join(text[end:start] for (_, end), (start, _) in gaps))
        removed_spans.append(spans)
    return cleaned_texts, removed_spans


def remove_duplicate_passages(
    docs: DataFrame, unit: str = "line", min_words: int = 1, rank: Column | None = None
) -> DataFrame:
    """Remove units seen earlier in the corpus from each ``text``, and record their spans in ``removed``.

    ``unit`` is "paragraph", "line" or "sentence". Matching ignores case, whitespace and Unicode composition. The
    first occurrence is always kept: the earliest one in the document with the lowest ``rank``, an integer that
    defaults to ``doc_id``. Later occurrences are removed when they form a run of at least ``min_words`` words,
    which preserves short phrases that match by chance. Each removed span is a ``start`` and ``end`` offset in
    code points of the original text.

    Sentences subdivide lines. Long sentences are split further into fragments, which are compared together with
    their surrounding words. This guarantees that a copied passage forms a single run wherever it appears, except
    for up to ``hashed_units.MAX_SENTENCE_WORDS`` words at either end. Whole lines are also compared, and their
    duplicates are removed regardless of ``min_words``.

    All rows are returned, even if their entire text is removed. Null and empty texts are unchanged. Null ranks
    sort last, and ties are broken by a hash of the text. Rows with the same rank and text are treated as one
    document and get the same result. An existing ``removed`` column is overwritten.
    """
    return unpack_columns(
        _deduplicate_texts(docs, unit, min_words, rank),
        text=col("text"),
        removed=col("removed"),
    )


def deduplicate_corpus(
    docs: DataFrame, unit: str = "line", min_words: int = 1, rank: Column | None = None
) -> DataFrame:
    """Apply ``remove_duplicate_passages``, keeping only the input columns and dropping rows that lost all words."""
    cleaned = _deduplicate_texts(docs, unit, min_words, rank)
    return unpack_columns(
        cleaned.filter((size("removed") == 0) | col("text").rlike(WORD_PATTERN)),
        text=col("text"),
    )


def _deduplicate_texts(
    docs: DataFrame, unit: str, min_words: int, rank: Column | None
) -> DataFrame:
    validate_unit(unit)
    if min_words < 1:
        raise ValueError("a run has at least one word")
    key_columns = document_key_columns(rank)
    packed = pack_columns(
        docs, **key_columns, text=text_or_empty(), had_text=col("text").isNotNull()
    )
    packed = packed.withColumn("row", col("row").withField("text", lit("")))
    cleaned = map_arrow_batches(
        lookup_join(
            packed, [_find_first_occurrences(docs, unit, rank)], list(key_columns)
        ),
        ["row", "had_text"],
        [col("first_places"), col("text")],
        f"text string, removed {_REMOVED_SPANS_TYPE}",
        lambda first_positions, texts: _remove_duplicate_spans(
            first_positions, texts, unit, min_words
        ),
        _SLICE_BYTES,
    )
    return cleaned.withColumn("text", when(col("had_text"), col("text")))
