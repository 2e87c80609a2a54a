"""SentencePiece encoding with N-best segmentation, and decoding.

Text is split into words at boundaries that no piece can span: before a space, and around most punctuation, digits
and Chinese characters. A text's lattice is the concatenation of its word lattices, and each distinct word is
processed once per batch. The n best paths can differ from the best path only in the n - 1 words whose alternatives
have the smallest score loss, so the backward search visits only those words, regardless of text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, get, reverse, size

from segmentry.functions.columns import as_column
from segmentry.llm.batches import to_list_array, map_arrow_batches, lengths_to_offsets
from segmentry.llm.columns import text_or_empty
from segmentry.llm.lattice import Lattice
from segmentry.llm.piece_model import PieceModel, load_piece_model
from segmentry.llm.vocabularies import broadcast_vocabulary

_EDIT_TYPE = "struct<start: int, length: int, piece_ids: array<int>>"
_SEGMENTATION_TYPE = f"struct<score: double, edits: array<{_EDIT_TYPE}>>"
_ENCODED_SCHEMA = f"piece_ids array<int>, segmentations array<{_SEGMENTATION_TYPE}>, round_trips boolean"
# Limit the batch size, since a lattice uses about 70 times as much memory as its input text.
_SLICE_BYTES = 2**20


def encode_pieces(
    docs: DataFrame, model_file: str, n_best: int = 1, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenise each text, returning the ``keep`` columns, the best ``piece_ids`` and the N-best ``segmentations``.

    ``segmentations`` holds up to ``n_best`` segmentations of the whole text, most probable first. Each has a
    ``score`` (natural log-probability) and ``edits`` relative to the best segmentation, each of which replaces
    ``length`` pieces from ``start``. Use ``segmentation`` to reconstruct the piece ids. For a BPE model, the best
    path may differ from the result of applying the merges, but it decodes to the same text.

    Encoding is lossless: texts are not normalised, and unknown characters fall back to byte pieces. Each row is
    decoded immediately to verify this, and the result is stored in ``round_trips``.

    A null or empty text has one empty segmentation. Rows are encoded independently, without a shuffle, so null ids
    and duplicates have no effect, and ties are broken deterministically. No BOS or EOS token is added.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    vocabulary = broadcast_vocabulary(docs.sparkSession, model_file)

    def encode_and_verify(texts: pa.Array) -> tuple:
        model = load_piece_model(vocabulary.value)
        ids, segmentations = encode(texts, model, n_best)
        return (
            ids,
            segmentations,
            pc.equal(texts, pa.array(decode(ids, model), texts.type)),
        )

    return map_arrow_batches(
        docs, keep, [text_or_empty()], _ENCODED_SCHEMA, encode_and_verify, _SLICE_BYTES
    )


def segmentation(rank: Column | int) -> Column:
    """Return the piece ids of the segmentation at zero-based ``rank`` in ``encode_pieces`` output, or null if absent."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["piece_ids"], suffix)

    return aggregate(
        reverse(get("segmentations", rank)["edits"]), col("piece_ids"), apply_edit
    )


def decode_pieces(
    df: DataFrame,
    model_file: str,
    piece_ids: Column | str = "piece_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's ``piece_ids``, returning the ``keep`` columns and the decoded ``text``.

    A null array decodes to null. Control pieces and null ids are skipped, invalid UTF-8 bytes are replaced with
    U+FFFD, and an out-of-vocabulary id raises an error.
    """
    vocabulary = broadcast_vocabulary(df.sparkSession, model_file)
    return map_arrow_batches(
        df,
        keep,
        [as_column(piece_ids)],
        "text string",
        lambda ids: [decode(ids, load_piece_model(vocabulary.value))],
    )


def encode(
    texts: pa.Array, model: PieceModel, n_best: int
) -> tuple[pa.Array, list[list[tuple]]]:
    """Encode a batch of texts into the ``piece_ids`` and ``segmentations`` columns of ``encode_pieces``."""
    encoded_words, text_offsets = _split_words(texts, model)
    word_ids = encoded_words.indices.to_numpy()
    lattice = Lattice.of(encoded_words.dictionary, model)
    ids, id_offsets = lattice.best_pieces(word_ids)

    score_gaps = lattice.least_detour[word_ids]
    candidate_positions = []
    for start, stop in pairwise(text_offsets):
        candidate_positions.append(
            start
            + np.sort(np.argsort(score_gaps[start:stop], kind="stable")[: n_best - 1])
        )
    search = lattice.backward_search(
        np.unique(word_ids[np.concatenate(candidate_positions)])
    )

    segmentations = []
    for positions, (id_start, id_stop) in zip(
        candidate_positions, pairwise(id_offsets[text_offsets].tolist())
    ):
        best_score, starts = (
            model.scores[ids[id_start:id_stop]].sum(),
            (id_offsets[positions] - id_start).tolist(),
        )
        paths = search.best_paths(word_ids[positions], n_best)
        segmentations.append(
            [
                (best_score - loss, _compute_edits(starts, paths[0][1], path))
                for loss, path in paths
            ]
        )
    return to_list_array(np.diff(id_offsets[text_offsets]), ids), segmentations


def _split_words(
    texts: pa.Array, model: PieceModel
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and the word offset at which each text starts."""
    prefix = b" " if model.adds_space else b""
    prefixed_texts = [
        text and prefix + text for text in texts.cast(pa.binary()).to_pylist()
    ]
    data = b"".join(prefixed_texts)
    text_starts = lengths_to_offsets([len(text) for text in prefixed_texts])
    byte_values = np.frombuffer(data, np.uint8).astype(np.uint16)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = model.is_seam.take(256 * byte_values[:-1] + byte_values[1:])
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(boundaries, text_starts)


def _compute_edits(
    starts: list[int], best_path: list[list[int]], path: list[list[int]]
) -> list[tuple]:
    return [
        (start, len(old), new)
        for start, old, new in zip(starts, best_path, path)
        if new != old
    ]


def decode(id_lists: pa.Array, model: PieceModel) -> list[str | None]:
    """Decode a batch of piece id lists into texts."""
    piece_bytes = model.spellings.take(id_lists.flatten()).fill_null(b"")
    text_bytes = pc.binary_join(
        to_list_array(id_lists.value_lengths().fill_null(0).to_numpy(), piece_bytes),
        b"",
    )
    prefix = b" " if model.adds_space else b""
    texts = zip(text_bytes.to_pylist(), id_lists.is_valid().to_pylist())
    return [
        text.removeprefix(prefix).decode(errors="replace") if is_valid else None
        for text, is_valid in texts
    ]
