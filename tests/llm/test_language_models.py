import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from segmentry.llm import bit_models, queries_sql
from segmentry.llm.context_mixing import ContextMixingModel
from segmentry.llm.queries import language_model_scores
from segmentry.llm.unigrams import UnigramModel
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    lower_ascii,
    make_indexed_corpus,
    generate_text,
    split_words,
)
from tests.support import assert_tables_equal, run_sql

TRAINING_TEXTS = [generate_text(seed) for seed in range(200)]


@pytest.fixture(scope="module")
def model():
    return ContextMixingModel.fit(make_indexed_corpus(*TRAINING_TEXTS), table_bits=20)


def score_bits(model, *texts):
    return [
        row.bits
        for row in model.score(make_indexed_corpus(*texts).coalesce(1))
        .orderBy("doc_id")
        .collect()
    ]


def test_job_matches_unigram_sql_and_compresses_held_out_text(spark, corpus_dir):
    scores = language_model_scores(spark, corpus_dir).toArrow()
    expected = run_sql(queries_sql.UNIGRAM_SCORES_SQL, corpus_dir)
    assert_tables_equal(scores.select(expected.column_names), expected)
    scores_pdf = scores.to_pandas()
    assert np.isfinite(scores_pdf.score).all() and (scores_pdf.score < 0).all()
    assert scores_pdf[scores_pdf.held_out].bits_per_byte.median() < 2.5


def test_bit_counts_are_exact_and_fit_is_independent_of_partitioning(model):
    padded = [b"\xff" * 4 + text.encode() + b"\xff" for text in TRAINING_TEXTS]
    ngram_counts = Counter(
        text[start : start + 5] for text in padded for start in range(len(text) - 4)
    )
    rng = random.Random(0)
    query_ngrams = [
        *ngram_counts,
        *(ngram[:4] + rng.randbytes(1) for ngram in ngram_counts),
        *(rng.randbytes(5) for _ in range(1000)),
    ]

    def get_bit_contexts(ngram, order):
        return [
            (ngram[4 - order : 4], f"{ngram[4]:08b}"[:bit_index])
            for bit_index in range(8)
        ]

    for order in model.orders:
        bit_counts = Counter()
        for ngram, count in ngram_counts.items():
            for context, bit in zip(get_bit_contexts(ngram, order), f"{ngram[4]:08b}"):
                bit_counts[context, bit] += count
        expected = [
            [
                [bit_counts[context, bit] for bit in "01"]
                for context in get_bit_contexts(ngram, order)
            ]
            for ngram in query_ngrams
        ]
        actual = model.counts.value.bit_counts(
            np.array([int.from_bytes(ngram) for ngram in query_ngrams]), order
        )
        np.testing.assert_array_equal(actual, expected)
    repartitioned_model = ContextMixingModel.fit(
        make_indexed_corpus(*TRAINING_TEXTS).repartition(3), table_bits=20
    )
    np.testing.assert_array_equal(
        repartitioned_model.mixer.parameters(), model.mixer.parameters()
    )


def test_context_mixing_scores_are_independent_of_broadcast_size(model):
    docs = make_corpus(
        *EDGE_CASE_ROWS,
        (1, TRAINING_TEXTS[0], "web"),
        (2, generate_text(903, 300), "web"),
    )
    docs = docs.withColumns({name: lit("mine") for name in ("number", "cells", "bits")})
    join_model = ContextMixingModel.fit(
        make_indexed_corpus(*TRAINING_TEXTS), table_bits=8
    )
    actual, expected = (
        scorer.score(docs, docs.columns).orderBy(*docs.columns[:3]).toPandas()
        for scorer in (join_model, model)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-6)
    np.testing.assert_array_equal(
        join_model.mixer.parameters(), model.mixer.parameters()
    )
    assert 0 < len(join_model.counts.value.cells) <= 2**8 and model.rare is None


def test_join_and_broadcast_scores_match_for_orders_zero_and_seven():
    # Synthetic text of random characters, so nearly every long context is rare.
    text = "".join(random.Random(0).choices("abcdefghé😀", k=600))
    models = [
        ContextMixingModel.fit(make_indexed_corpus(text), (0, 7), table_bits)
        for table_bits in (8, 20)
    ]
    actual, expected = (score_bits(scorer, text, "unseen", "") for scorer in models)
    assert actual == pytest.approx(expected, rel=1e-6)


def test_next_byte_probabilities_sum_to_one(model):
    ngrams = (int.from_bytes(b" the") << 8) + np.arange(256)
    logits = model.mixer.evidence(model.counts.value, ngrams, model.orders).sum(axis=2)
    assert np.prod(1 / (1 + np.exp(-logits)), axis=1).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_scores_match_sequential_bit_coding(model):
    texts = [generate_text(900, 90), "", "é", generate_text(901, 30)]
    for text, actual in zip(texts, score_bits(model, *texts)):
        evidence = model.mixer.evidence(
            model.counts.value,
            bit_models.extract_ngrams([text.encode()], 4)[0],
            model.orders,
        )
        bits = 0.0
        gains = np.ones(5)
        gradient = np.zeros(5)
        for step, terms in enumerate(evidence.reshape(-1, 5), start=1):
            probability = 1 / (1 + math.exp(-terms @ gains))
            bits = bits - math.log2(probability)
            gradient = gradient + (1 - probability) * terms
            if step % 1024 == 0:
                gains = gains + np.clip(0.1 * gradient / 128, -0.05, 0.05)
                gradient = np.zeros(5)
        assert actual == pytest.approx(bits, rel=1e-4)


def test_training_improves_unseen_text_score_and_noise_scores_worse(model):
    text = generate_text(902, 2000)
    noise = "".join(random.Random(0).sample(text, len(text)))
    text_bits, noise_bits = score_bits(model, text, noise)
    untrained = ContextMixingModel(
        model.orders, model.counts, bit_models.Mixer.untrained(4)
    )
    assert text_bits < score_bits(untrained, text)[0] and text_bits < 0.9 * noise_bits


def test_empty_model_scores_edge_cases_at_eight_bits_per_byte():
    docs = make_corpus(*EDGE_CASE_ROWS).withColumn("bits", lit("mine"))
    rows = (
        ContextMixingModel.fit(make_corpus(), table_bits=8)
        .score(docs, keep=docs.columns)
        .collect()
    )
    assert [row.bits for row in rows] == pytest.approx(
        [8 * len((text or "").encode()) + 8 for _, text, _ in EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize(
    "training, n_common",
    [(EDGE_CASE_ROWS[:10], 3), (EDGE_CASE_ROWS[:10], 10_000), ((), 3)],
)
def test_unigram_scores_are_independent_of_broadcast_size(training, n_common):
    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for _, text, _ in training for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    docs = make_corpus(*EDGE_CASE_ROWS).withColumn("number", lit("mine"))
    rows = (
        UnigramModel.fit(make_corpus(*training))
        .score(docs, ["text", "number"], n_common)
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        token_counts = [counts[token] for token in tokenize(row.text)]
        assert (row.number, row.n_tokens, row.n_known) == (
            "mine",
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.unigram_score == pytest.approx(
            sum(math.log10((count + 0.5) / total) for count in token_counts)
        )


@pytest.mark.parametrize(
    "at_most, expected",
    [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (5, "abc"), (6, "abcdef")],
)
def test_common_words_returns_most_frequent_within_limit(at_most, expected):
    model = UnigramModel.fit(
        make_indexed_corpus("a a a a b b c c d e f", f"{'long' * 10} " * 9)
    )
    assert sorted(row.word for row in model.common_words(at_most).collect()) == list(
        expected
    )
