import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit
from sentencepiece import SentencePieceProcessor

from segmentry.llm.piece_model import load_piece_model
from segmentry.llm.pieces import (
    decode,
    decode_pieces,
    encode,
    encode_pieces,
    segmentation,
)
from segmentry.llm.queries import piece_segmentations
from segmentry.llm.settings import PIECE_MODEL
from segmentry.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, resolve_vocabulary_path
from tests.llm.corpora import make_indexed_corpus, generate_text
from tests.support import create_df, collect_sorted_tuples

TEXTS = st.text("theran  é\n漢😀▁.", max_size=25) | st.text(max_size=8)


@pytest.fixture(scope="module")
def model_bytes():
    return (Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model(model_bytes):
    return load_piece_model(model_bytes)


@pytest.fixture(scope="module")
def score_of(model):
    """Map each piece's byte string to the highest score among pieces with those bytes."""
    return {
        piece: score
        for score, piece in sorted(zip(model.scores, model.spellings.to_pylist()))
        if piece
    }


def reference_n_best_scores(text, piece_scores, n_best):
    """Return the n-best path scores by tracking the top scores at every byte offset of the full text."""
    data = (" " + text).encode() if text else b""
    top_scores = [[0.0]]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(0, end - 48), end)
            if data[start:end] in piece_scores
        ]
        scores = [
            prefix_score + piece_scores[data[start:end]]
            for start in starts
            for prefix_score in top_scores[start]
        ]
        top_scores.append(sorted(scores)[-n_best:])
    return top_scores[-1][::-1]


def apply_edits(ids, edits):
    for start, length, replacement in reversed(edits):
        ids = ids[:start] + replacement + ids[start + length :]
    return ids


@settings(deadline=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 9))
def test_n_best_matches_full_lattice_search(model, score_of, texts, n_best):
    ids, ranked = encode(pa.array(texts), model, n_best)
    for text, best_path, candidates in zip(texts, ids.to_pylist(), ranked):
        assert [score for score, _ in candidates] == reference_n_best_scores(
            text, score_of, n_best
        )
        paths = [apply_edits(best_path, edits) for _, edits in candidates]
        assert paths[0] == best_path and len(set(map(tuple, paths))) == len(paths)
        assert [model.scores[path].sum() for path in paths] == [
            score for score, _ in candidates
        ]
        assert decode(pa.array(paths, pa.list_(pa.int32())), model) == [text] * len(
            paths
        )


def test_n_best_segmentations_of_long_texts_decode_with_sentencepiece(
    model_bytes, model, score_of
):
    texts = [generate_text(1, 400), "a" * 3000, "  two\n\tlines  "]
    processor = SentencePieceProcessor(model_proto=model_bytes)
    docs = make_indexed_corpus(*texts).withColumn("piece_ids", lit("mine"))
    encoded = encode_pieces(
        docs, resolve_vocabulary_path(PIECE_MODEL), 6, keep=docs.columns
    )
    for row in encoded.withColumn(
        "paths", array(*map(segmentation, range(7)))
    ).collect():
        assert (
            row.paths[6] is None and processor.decode(row.paths[:6]) == [row.text] * 6
        )
        assert [
            model.scores[path].sum() for path in row.paths[:6]
        ] == reference_n_best_scores(row.text, score_of, 6)


def test_plain_english_encoding_matches_sentencepiece(model_bytes, model):
    text = "The quick brown fox jumps over the extraordinarily lazy dog."
    ids, _ = encode(pa.array([text]), model, 1)
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_bytes).encode(
        [text]
    )


def test_decode_handles_edge_case_id_lists():
    df = create_df(
        "doc_id long, piece_ids array<int>",
        (0, None),
        (1, []),
        (2, [1, 272, None, 2]),
        (3, [3 + 0xE2]),
    )
    assert collect_sorted_tuples(
        decode_pieces(df, resolve_vocabulary_path(PIECE_MODEL))
    ) == [(0, None), (1, ""), (2, "the"), (3, "�")]


def test_every_document_round_trips(spark, corpus_dir, documents):
    rows = piece_segmentations(spark, corpus_dir).drop("piece_ids").collect()
    assert len(rows) == len(documents) and all(row.round_trips for row in rows)
    assert all(
        len(row.segmentations) == (4 if row.n_pieces else 1)
        for row in rows
        if not 0 < row.n_pieces < 10
    )
