import os

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from segmentry.llm.queries import section_token_counts
from segmentry.llm.settings import RANK_FILE
from segmentry.llm.token_counts import CROSSING_RULES, count_tokens, concat_fields
from segmentry.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, resolve_vocabulary_path
from tests.llm.corpora import make_indexed_corpus
from tests.support import create_df

SPANS_SCHEMA = "doc_id long, text string, spans array<struct<start: int, end: int>>"


@pytest.fixture(scope="module")
def tokenizer():
    """Return an independent reference tokenizer with the same vocabulary."""
    reference = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "byte_bpe_50k.json")
    )
    reference.encode_special_tokens = True
    return reference


@pytest.mark.parametrize("rule", CROSSING_RULES)
def test_counts_for_all_spans_match_nested_loop_join(tokenizer, rule):
    text = "Unbelievable café 😀漢\n\n<|endoftext|> done"
    spans = [
        (start, end)
        for start in range(len(text) + 1)
        for end in range(start, len(text) + 1)
    ]
    row = count_tokens(
        create_df(SPANS_SCHEMA, (1, text, spans)),
        resolve_vocabulary_path(RANK_FILE),
        col("spans"),
        rule,
    ).first()

    token_ranges, offset = [], 0
    for token in tokenizer.encode(text).tokens:
        token_ranges.append(range(offset, offset := offset + len(token)))
    assert row.n_tokens == len(token_ranges)
    for (start, end), section in zip(spans, row.sections, strict=True):
        section_offsets = set(
            range(len(text[:start].encode()), len(text[:end].encode()))
        )
        overlap_ratios = [
            len(section_offsets & set(token)) / len(token) for token in token_ranges
        ]
        expected = {
            "first": sum(token[0] in section_offsets for token in token_ranges),
            "last": sum(token[-1] in section_offsets for token in token_ranges),
            "proportional": sum(overlap_ratios),
        }
        assert tuple(section) == pytest.approx(
            (start, end, expected[rule], sum(0 < ratio < 1 for ratio in overlap_ratios))
        )


def test_sentence_token_counts_sum_to_document_total(
    spark, corpus_dir, documents, tokenizer
):
    rows = section_token_counts(spark, corpus_dir).collect()
    texts = [text or "" for text in documents["text"].to_pylist()]
    expected = zip(
        documents["doc_id"].to_pylist(),
        (len(encoding.ids) for encoding in tokenizer.encode_batch(texts)),
    )
    assert sorted(((row.doc_id, row.n_tokens) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert all(
        sum(section.tokens for section in row.sections) == row.n_tokens for row in rows
    )


def test_field_tokens_are_counted_in_concatenated_text():
    text, field_spans = concat_fields(["title", "missing", "n_tokens"], separator=" ")
    docs = create_df(
        "title string, missing string, n_tokens string", ("Hello", None, "big world")
    ).withColumn("text", text)
    row = count_tokens(
        docs, resolve_vocabulary_path(RANK_FILE), field_spans, "last", keep=docs.columns
    ).first()
    assert (row.title, row.n_tokens) == ("Hello", 4)
    assert [tuple(section) for section in row.sections] == [
        (0, 5, 1, 0),
        (6, 6, 0, 0),
        (7, 16, 2, 1),
    ]


def test_invalid_spans_are_clamped_to_text_bounds():
    docs = create_df(
        SPANS_SCHEMA,
        (1, "a b", [(-5, 99), (2, 1), None, (None, 1)]),
        (2, "a b", None),
        (3, None, [(0, 4)]),
    )
    rows = (
        count_tokens(docs, resolve_vocabulary_path(RANK_FILE), col("spans"))
        .orderBy("doc_id")
        .collect()
    )
    assert [[section.tokens for section in row.sections] for row in rows] == [
        [2, 0, 0, 1],
        [],
        [0],
    ]


def test_counts_tokens_in_very_long_letter_and_space_runs():
    counts_df = count_tokens(
        make_indexed_corpus("a" * 2_000_000, " " * 2_000_000 + "a"),
        resolve_vocabulary_path(RANK_FILE),
    )
    assert [row.n_tokens for row in counts_df.orderBy("doc_id").collect()] == [
        500_000,
        2_000_000,
    ]


def test_unknown_rules_and_units_are_rejected():
    for options in ({"rule": "coin"}, {"sections": "chapter"}):
        with pytest.raises(ValueError):
            count_tokens(
                make_indexed_corpus("a"), resolve_vocabulary_path(RANK_FILE), **options
            )
