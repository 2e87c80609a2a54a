"""Rule-based quality filtering: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from segmentry.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    pack_columns,
    unpack_columns,
    text_or_empty,
    split_words,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las los no para por se su una y
    """.split())
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """A named threshold rule that fails if ``count / per`` (or ``count`` if ``per`` is unset) is out of bounds.

    ``count`` and ``per`` are field names from ``compute_text_stats``. Bounds are inclusive, and 0 / 0 passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def is_broken(self, stats: Column) -> Column:
        value = (
            stats[self.count]
            if self.per is None
            else try_divide(stats[self.count], stats[self.per])
        )
        return ~value.between(self.at_least, self.at_most)


# Based on the heuristics of Rae et al. (2021) and Penedo et al. (2024).
PROSE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
    QualityRule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("few_letters", "n_letters", "word_chars", at_least=0.7),
    QualityRule("capitals", "n_capitals", "n_letters", at_most=0.3),
    QualityRule("few_stop_words", "n_stop_words", "n_words", at_least=0.08),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def compute_text_stats(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the text statistics that quality rules can reference.

    Words are split on ASCII whitespace. Lines are split on line feeds and counted only if they contain a word.
    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines that duplicate an earlier one, and
    ``n_repeat_words`` the words covered by any trigram that occurs more than once in the text. Stop words match
    in lowercase, capitalised or uppercase form.
    """

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def is_stop_word(word: Column) -> Column:
        return word.isin(
            sorted(
                {
                    case_fn(stop)
                    for stop in stop_words
                    for case_fn in (str.lower, str.capitalize, str.upper)
                }
            )
        )

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_stop_words": size(F.filter(words, is_stop_word)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(r"(?:\.\.\.|…)\s*\z"))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        split_words(text),
        lambda words: evaluate_once(
            non_blank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n)."""
    fields = [f"word{offset}" for offset in range(_REPEAT_WINDOW)]
    n_ngrams = size(words) - _REPEAT_WINDOW + 1

    def count_covered_words(ngrams: Column) -> Column:
        def matches_at(ngram: Column, index: Column) -> Column:
            return reduce(
                and_,
                (
                    ngram[name].eqNullSafe(get(ngrams, index)[name])
                    for name in reversed(fields)
                ),
            )

        repeated = F.filter(
            ngrams,
            lambda ngram, index: matches_at(ngram, index - 1)
            | matches_at(ngram, index + 1),
        )
        positions = transform(
            repeated,
            lambda ngram: sequence(ngram["start"], ngram["start"] + _REPEAT_WINDOW - 1),
        )
        return size(array_distinct(flatten(positions)))

    shifted = (
        F.slice(words, offset + 1, n_ngrams).alias(name)
        for offset, name in enumerate(fields)
    )
    sorted_ngrams = sort_array(
        arrays_zip(*shifted, sequence(lit(0), n_ngrams - 1).alias("start"))
    )
    return when(
        n_ngrams > 1, evaluate_once(sorted_ngrams, count_covered_words)
    ).otherwise(0)


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """Build a single expression that returns the text statistics and the names of the failed rules."""

    def with_failed_rules(stats: Column) -> Column:
        failed_rules = array(
            *(when(rule.is_broken(stats), rule.name) for rule in rules)
        ).cast("array<string>")
        return stats.withField("failed_rules", array_compact(failed_rules))

    return evaluate_once(
        compute_text_stats(text_or_empty(), stop_words), with_failed_rules
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``compute_text_stats`` columns, ``failed_rules`` in rule order, and ``kept`` (true if no rule fails).

    Each row is evaluated on its own full text only, without a shuffle, so duplicate rows get the same result.
    All counts are 0 for null or empty text. Input columns with the same name as an output column are replaced.
    """
    assessed_df = pack_columns(docs, found=_evaluate_rules(rules, stop_words))
    result_cols = {
        name: col("found")[name] for name in assessed_df.schema["found"].dataType.names
    }
    return unpack_columns(
        assessed_df, **result_cols, kept=size(result_cols["failed_rules"]) == 0
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with their columns unchanged."""
    return docs.filter(size(_evaluate_rules(rules, stop_words)["failed_rules"]) == 0)
