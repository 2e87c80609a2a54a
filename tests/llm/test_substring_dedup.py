import random
import re
import unicodedata
from itertools import groupby, pairwise
from operator import itemgetter

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from segmentry.llm.hashed_units import MAX_SENTENCE_WORDS, WINDOW_WORDS, HashedUnits
from segmentry.llm.queries import repeated_passages
from segmentry.llm.settings import MIN_DUPLICATE_WORDS, DEDUP_UNIT
from segmentry.llm.substring_dedup import remove_duplicate_passages, deduplicate_corpus
from segmentry.llm.units import UNIT_END_PATTERNS, find_unit_bounds
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_indexed_corpus,
    generate_text,
)
from tests.support import read_pandas, get_scale_dir, collect_sorted_tuples


def collect_texts(docs):
    return [row.text for row in docs.orderBy("doc_id").collect()]


def normalize(unit_text):
    return " ".join(unicodedata.normalize("NFC", unit_text).casefold().split())


def hashed_unit_offsets(text, unit):
    return [*HashedUnits.of([text], unit).starts.tolist(), len(text)]


def reference_units(text, unit):
    """Yield (start, end, dedup key) for each unit, computed word by word."""
    for start, end in pairwise(find_unit_bounds(text, unit)):
        words = normalize(text[start:end]).split()
        if unit != "sentence" or len(words) <= MAX_SENTENCE_WORDS:
            yield start, end, (0, *words)
            continue
        hashes = [
            int.from_bytes(xxhash.xxh3_128_digest(word.encode())[4:8], "little")
            for word in words
        ]
        windows = (
            range(window_start, window_start + WINDOW_WORDS)
            for window_start in range(len(words) - WINDOW_WORDS)
        )
        boundaries = sorted(
            {
                0,
                len(words),
                *(min(window, key=hashes.__getitem__) + 1 for window in windows),
            }
        )
        offsets = [
            start,
            *[start + word.start() for word in re.finditer(r"\S+", text[start:end])][
                1:
            ],
            end,
        ]
        for chunk_start, chunk_end in pairwise(boundaries):
            window_start = min(chunk_start, len(words) - WINDOW_WORDS)
            yield offsets[chunk_start], offsets[chunk_end], (
                chunk_start - window_start,
                *words[window_start : window_start + WINDOW_WORDS],
            )


@given(
    st.text("abc.!。 \n", max_size=30),
    st.integers(1, 40),
    st.sampled_from(list(UNIT_END_PATTERNS)),
)
def test_units_cover_entire_text(fragment, n_repeats, unit):
    text = fragment * n_repeats
    bounds = hashed_unit_offsets(text, unit)
    assert (
        bounds[0] == 0
        and bounds[-1] == len(text)
        and all(start < end for start, end in pairwise(bounds))
    )


@given(
    st.lists(st.text("aAße\u0301é.。😀 \u3000\n"), max_size=5),
    st.integers(1, 20),
    st.sampled_from(list(UNIT_END_PATTERNS)),
)
def test_unit_digests_match_iff_dedup_keys_match(fragments, n_repeats, unit):
    texts = [fragment * n_repeats for fragment in fragments]
    key_digest_pairs = set()
    units = HashedUnits.of(texts, unit)
    for text, (unit_start, unit_stop) in zip(
        texts, pairwise(units.text_offsets), strict=True
    ):
        for index, (start, end, dedup_key) in zip(
            range(unit_start, unit_stop), reference_units(text, unit), strict=True
        ):
            assert (units.starts[index], units.ends[index]) == (start, end)
            assert units.n_words[index] == len(text[start:end].split())
            key_digest_pairs.add((dedup_key, tuple(units.digests[:, index])))
    assert (
        len(key_digest_pairs)
        == len({dedup_key for dedup_key, _ in key_digest_pairs})
        == len({digest for _, digest in key_digest_pairs})
    )


def test_keeps_first_duplicate_line_and_reports_removed_offsets():
    docs = make_indexed_corpus(
        "Café  menu\nfirst\nfirst", "😀 second\nCAFÉ MENU \r\nend", "end\n"
    )
    rows = remove_duplicate_passages(docs).orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["Café  menu\nfirst\n", "😀 second\nend", ""]
    assert [[tuple(span) for span in row.removed] for row in rows] == [
        [(17, 22)],
        [(9, 22)],
        [(0, 4)],
    ]
    assert collect_texts(deduplicate_corpus(docs, rank=-col("doc_id"))) == [
        "first\n",
        "😀 second\nCAFÉ MENU \r\n",
        "end\n",
    ]


def test_paragraph_dedup_requires_full_paragraph_match():
    docs = make_indexed_corpus("a\nb\n\nc", "a\n\na b\n\nd", "c")
    assert collect_texts(deduplicate_corpus(docs, "paragraph")) == [
        "a\nb\n\nc",
        "a\n\nd",
    ]


def test_removes_inline_duplicate_passage_and_keeps_short_phrases():
    passage = generate_text(1, 60)
    first_sentence = passage.split(". ")[0]
    texts = [
        f"{passage} Thanks.",
        f"{generate_text(2)} {passage}\n{generate_text(3)}",
        f"Half a {passage} sentence.",
        "Thanks. Bye.",
    ]
    expected = [
        texts[0],
        f"{generate_text(2)} \n{generate_text(3)}",
        f"Half a {first_sentence}. sentence.",
        texts[3],
    ]
    assert (
        collect_texts(
            remove_duplicate_passages(
                make_indexed_corpus(*texts), DEDUP_UNIT, MIN_DUPLICATE_WORDS
            )
        )
        == expected
    )


def test_keeps_boilerplate_line_only_in_first_document():
    # The notice and the surrounding text are synthetic test data.
    texts = [
        f"Opening {doc_id}.\nAll rights reserved. Share this page!\nClosing {doc_id}."
        for doc_id in range(3000)
    ]
    expected = [
        texts[0],
        *(f"Opening {doc_id}.\nClosing {doc_id}." for doc_id in range(1, 3000)),
    ]
    assert (
        collect_texts(
            deduplicate_corpus(
                make_indexed_corpus(*texts), DEDUP_UNIT, MIN_DUPLICATE_WORDS
            )
        )
        == expected
    )


def test_removes_short_duplicate_only_on_full_line_match():
    passage = generate_text(1, 60)
    cases = [
        ("Hello. Thanks.", "Hello. Thanks."),
        (f"Thanks.\n{passage}", f"Thanks.\n{passage}"),
        ("Thanks. Bye.", "Thanks. Bye."),
        ("one\n  THANKS. \r\n\n    two\none", "one\n    two\n"),
        (f"New. {passage}\nThanks.\nthree", "New. \nthree"),
        ("Thanks.", ""),
    ]
    texts, expected = map(list, zip(*cases))
    assert (
        collect_texts(
            remove_duplicate_passages(
                make_indexed_corpus(*texts), DEDUP_UNIT, MIN_DUPLICATE_WORDS
            )
        )
        == expected
    )


def test_removes_most_of_duplicate_passage_without_punctuation():
    fillers = [generate_text(seed).replace(".", "") for seed in range(4)]
    passage = generate_text(9, 60).replace(".", "")
    texts = [
        f"{fillers[0]} {passage} {fillers[1]}",
        f"{fillers[2]} {passage.upper()} {fillers[3]}",
    ]
    first, second = collect_texts(
        remove_duplicate_passages(
            make_indexed_corpus(*texts), DEDUP_UNIT, MIN_DUPLICATE_WORDS
        )
    )
    assert (
        first == texts[0]
        and second.startswith(fillers[2])
        and second.endswith(fillers[3])
    )
    assert len(texts[1].split()) - len(second.split()) >= 40


def test_detects_fifty_word_duplicates_at_any_offset():
    rng = random.Random(0)

    def generate_words(prefix):
        period_rate = rng.choice([0, 0.03, 0.06, 0.2])
        return [
            f"{prefix}w{index}" + "." * (rng.random() < period_rate)
            for index in range(150)
        ]

    sources, targets = (
        [generate_words(f"{prefix}{doc_index}") for doc_index in range(1000)]
        for prefix in "sh"
    )
    spliced = []
    for source, target in zip(sources, targets):
        source_offset = rng.randint(0, 100)
        insert_offset = rng.randint(0, 150)
        spliced.append(
            target[:insert_offset]
            + source[source_offset : source_offset + 50]
            + target[insert_offset:]
        )
    deduped = remove_duplicate_passages(
        make_indexed_corpus(*map(" ".join, sources + spliced)),
        DEDUP_UNIT,
        MIN_DUPLICATE_WORDS,
    )
    deduped_words = [text.split() for text in collect_texts(deduped)]

    assert deduped_words[: len(sources)] == sources
    for target, remaining_words in zip(
        targets, deduped_words[len(sources) :], strict=True
    ):
        assert [word for word in remaining_words if word.startswith("h")] == target
        assert (
            len(remaining_words) - len(target)
            <= 2 * MAX_SENTENCE_WORDS
            <= 50 - MIN_DUPLICATE_WORDS
        )


def test_coincidental_short_matches_are_not_removed():
    # A six-word vocabulary makes every short phrase a duplicate, simulating a very large corpus.
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdef", k=1000)) for _ in range(200)]
    assert (
        collect_texts(
            remove_duplicate_passages(
                make_indexed_corpus(*texts), DEDUP_UNIT, MIN_DUPLICATE_WORDS
            )
        )
        == texts
    )


@pytest.mark.parametrize("phrase", ["and", "the", "buy it now"])
def test_collapses_consecutive_phrase_repetitions(phrase):
    texts = [
        f"{generate_text(seed)} {f'{phrase} ' * 100}{generate_text(seed + 10)}"
        for seed in range(2)
    ]
    for seed, text in enumerate(
        collect_texts(
            remove_duplicate_passages(
                make_indexed_corpus(*texts), DEDUP_UNIT, MIN_DUPLICATE_WORDS
            )
        )
    ):
        assert text.startswith(generate_text(seed)) and text.endswith(
            generate_text(seed + 10)
        )
        assert (
            len(text.split())
            < 2 * len(generate_text(seed).split()) + MIN_DUPLICATE_WORDS
        )


def test_handles_edge_cases_ties_and_column_name_collisions():
    docs = make_corpus(
        *EDGE_CASE_ROWS,
        (None, "one"),
        (1, "tie\na"),
        (1, "tie\nb"),
        *((n, "crowd") for n in range(2, 300)),
    )
    docs = docs.withColumns({name: lit("mine") for name in ("rank", "row", "removed")})
    deduped = deduplicate_corpus(docs)
    assert deduped.dtypes == docs.dtypes
    rows = collect_sorted_tuples(deduped.select("doc_id", "text"))
    assert sorted(text for doc_id, text in rows if doc_id == 1) in (
        ["a", "tie\nb"],
        ["b", "tie\na"],
    )
    other_rows = [row for row in rows if row[0] != 1]
    assert sorted(other_rows, key=repr) == sorted(
        [(2, "crowd"), *(row[:2] for row in EDGE_CASE_ROWS)], key=repr
    )
    with pytest.raises(ValueError):
        remove_duplicate_passages(docs, min_words=0)


def test_job_matches_sequential_reference(spark):
    data_dir = get_scale_dir("sf0.01")
    seen_units = set()
    seen_lines = set()
    expected = []
    originals = read_pandas(data_dir, "documents").sort_values("doc_id").text.tolist()
    for text in originals:
        flagged_units, removal_mask = [], []
        for start, end, dedup_key in reference_units(text, DEDUP_UNIT):
            flagged_units.append((dedup_key in seen_units, text[start:end]))
            seen_units.add(dedup_key)
        for is_duplicate, units in groupby(flagged_units, itemgetter(0)):
            run = "".join(unit for _, unit in units)
            removal_mask += [
                is_duplicate and len(run.split()) >= MIN_DUPLICATE_WORDS
            ] * len(run)
        for start, end, dedup_key in reference_units(text, "line"):
            if dedup_key in seen_lines and text[start:end].strip():
                removal_mask[start:end] = [True] * (end - start)
            seen_lines.add(dedup_key)
        deduped_text = ""
        for is_removed, characters in groupby(
            zip(removal_mask, text, strict=True), itemgetter(0)
        ):
            run = "".join(character for _, character in characters)
            if not is_removed:
                deduped_text += run
            elif deduped_text and not deduped_text.endswith("\n"):
                deduped_text += re.search(r"(\n\s*)?\Z", run)[0]
        expected.append(deduped_text)

    rows = repeated_passages(spark, data_dir).orderBy("doc_id").collect()
    assert [row.text for row in rows] == expected != originals
    assert [len(row.text) + row.removed_chars for row in rows] == [
        len(text) for text in originals
    ]
