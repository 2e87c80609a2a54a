"""Count tokens per document and attribute them to sections by character offset.

Tokens can cross section boundaries, so encoding each section separately would count tokens that the model never
sees. Instead, each document is encoded once and its tokens are interval-joined to the sections.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    struct,
    transform,
)

from segmentry.functions.columns import as_column
from segmentry.llm.batches import to_list_array, map_arrow_batches, lengths_to_offsets
from segmentry.llm.columns import text_or_empty
from segmentry.llm.units import validate_unit, find_unit_bounds
from segmentry.llm.vocabularies import broadcast_vocabulary

# Pre-tokenization pattern for GPT-2 style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CROSSING_RULES = ("first", "last", "proportional")
_MAX_WHITESPACE_RUN = 2**18
_RESULT_SCHEMA = "n_tokens long, sections array<struct<start: long, end: long, tokens: double, n_crossing: int>>"


@lru_cache(maxsize=2)
def _load_encoder(
    rank_file: bytes, pattern: str
) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Build a byte-level BPE encoder from a rank file, and return it with the byte length of each token."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_lengths[list(ranks.values())] = [len(token) for token in ranks]
    return (
        tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ),
        token_lengths,
    )


def _encode(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode a whole text, splitting only very long whitespace runs that would overflow the encoder's stack."""
    split_points = [
        end
        for end in range(_MAX_WHITESPACE_RUN, len(text), _MAX_WHITESPACE_RUN)
        if text[end - _MAX_WHITESPACE_RUN : end].isspace()
    ]
    chunks = (text[start:end] for start, end in pairwise([0, *split_points, len(text)]))
    return np.concatenate(
        [encoder.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks]
    )


def count_tokens_before(
    text: str, token_lengths: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count before each character offset in ``bounds``, and the index of the token crossing it.

    The index is -1 where no token crosses the offset. The join uses UTF-8 byte offsets, because a byte-level
    token may contain only part of a character.
    """
    token_offsets = lengths_to_offsets(token_lengths)
    if not text.isascii():
        is_lead_byte = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        bounds = np.append(np.flatnonzero(is_lead_byte), token_offsets[-1])[bounds]
    n_complete = np.searchsorted(token_offsets, bounds, side="right") - 1
    bytes_into_token = bounds - token_offsets[n_complete]
    if rule == "proportional":
        fraction = bytes_into_token / np.append(token_lengths, 1)[n_complete]
    else:
        fraction = (bytes_into_token > 0) * float(rule == "first")
    return n_complete + fraction, np.where(bytes_into_token > 0, n_complete, -1)


def count_tokens(
    docs: DataFrame,
    rank_file: str,
    sections: str | Column = "line",
    rule: str = "first",
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, total ``n_tokens`` and token counts for its ``sections``.

    ``sections`` is "paragraph", "line" or "sentence", or an array-of-structs column with zero-based ``start`` and
    ``end`` code point offsets, such as the one from ``concat_fields``. Explicit sections may overlap or leave gaps.
    They are returned in input order and clipped to the text, each with its ``tokens`` count and the number of
    tokens that cross its boundaries (``n_crossing``). ``rule`` assigns a crossing token to the section containing
    its "first" or "last" character, or splits it by bytes ("proportional"). If the sections cover a text exactly
    once, their counts sum to ``n_tokens``.

    Null and empty texts have no tokens. A null sections array is treated as empty, and a null offset as 0. Special
    token strings are encoded as ordinary text. Rows are processed independently, without a shuffle, so null ids
    and duplicate rows do not affect the result.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"the rule must be one of {', '.join(CROSSING_RULES)}")
    unit = validate_unit(sections) if isinstance(sections, str) else None
    explicit_spans = (
        lit(None)
        if unit
        else transform(
            sections, lambda section: array(section["start"], section["end"])
        )
    )
    vocabulary = broadcast_vocabulary(docs.sparkSession, rank_file)

    def count_batch_tokens(
        spans: pa.Array, texts: pa.Array
    ) -> tuple[list[int], pa.Array]:
        encoder, token_lengths = _load_encoder(vocabulary.value, pattern)
        totals, section_stats = [], []
        for text_spans, text in zip(spans.to_pylist(), texts.to_pylist()):
            tokens = _encode(encoder, text)
            bounds = _get_section_bounds(text, unit, text_spans)
            totals.append(len(tokens))
            section_stats.append(
                (
                    bounds,
                    *count_tokens_before(text, token_lengths[tokens], bounds, rule),
                )
            )
        return totals, to_list_array(
            [len(bounds) for bounds, *_ in section_stats],
            _build_section_structs(*map(np.concatenate, zip(*section_stats))),
        )

    return map_arrow_batches(
        docs,
        keep,
        [explicit_spans.cast("array<array<long>>"), text_or_empty()],
        _RESULT_SCHEMA,
        count_batch_tokens,
    )


def _get_section_bounds(text: str, unit: str | None, spans: list | None) -> np.ndarray:
    """Return the start and end offsets of a text's sections as a two-column array."""
    if unit:
        bounds = np.array(find_unit_bounds(text, unit))
        return np.column_stack([bounds[:-1], bounds[1:]])
    explicit_bounds = np.array(
        [offset or 0 for span in spans or [] for offset in span], np.int64
    ).reshape(-1, 2)
    return np.maximum.accumulate(explicit_bounds.clip(0, len(text)), axis=1)


def _build_section_structs(
    bounds: np.ndarray, tokens_before: np.ndarray, crossing_tokens: np.ndarray
) -> pa.StructArray:
    start_token, end_token = crossing_tokens.T
    n_crossing = (start_token >= 0).astype(np.int32) + (
        (end_token >= 0) & (end_token != start_token)
    )
    n_crossing[bounds[:, 0] == bounds[:, 1]] = 0
    columns = [*bounds.T, tokens_before[:, 1] - tokens_before[:, 0], n_crossing]
    return pa.StructArray.from_arrays(
        list(map(pa.array, columns)), ["start", "end", "tokens", "n_crossing"]
    )


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate columns with ``separator`` and return the text and each field's span. Nulls become empty strings."""
    texts = [coalesce(as_column(name).cast("string"), lit("")) for name in fields]
    sections, start = [], lit(0)
    for text in texts:
        sections.append(
            struct(start.alias("start"), (start + length(text)).alias("end"))
        )
        start = start + length(text) + len(separator)
    return concat_ws(separator, *texts), array(*sections)
