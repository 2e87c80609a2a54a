"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame

from tests.support import create_df

SCHEMA = "doc_id long, text string, source string"
_STOP_WORDS = ("the", "of", "and", "to")


def make_corpus(*rows: tuple) -> DataFrame:
    """Build a corpus from ``(doc_id, text[, source])`` tuples. The source defaults to "web"."""
    return create_df(SCHEMA, *((*row, "web")[:3] for row in rows))


def make_indexed_corpus(*texts: str | None) -> DataFrame:
    """Build a corpus that uses each text's index as its ``doc_id``."""
    return make_corpus(*enumerate(texts))


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate a single line of ten-word sentences of random pseudo-words that passes the quality rules."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_STOP_WORDS)
            if index % 4 == 1
            else "".join(rng.choices("aeioubdklmnrst", k=rng.randint(4, 8)))
        )
        for index in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


# Nulls in every column, empty and blank texts, duplicate rows and ids, unusual characters and a very long text.
EDGE_CASE_ROWS = (
    (9001, None, "web"),
    (9002, "", "web"),
    (9003, " \t\r\n\x0b\x0c ", None),
    (None, generate_text(9004), "web"),
    (None, generate_text(9005), None),
    (None, None, None),
    (9006, generate_text(9006), "books"),
    (9006, generate_text(9006), "books"),
    (9006, generate_text(9007), "Éditions"),
    (-9008, "ÉCOLE İstanbul ΣΊΣΥΦΟΣ no\x1cbreak here \x00 😀 ▁ 漢字。漢字", ""),
    (9009, "one", "web"),
    (9010, "\n".join(generate_text(seed, 600) for seed in range(9010, 9060)), "books"),
)
