"""Rule-based license detection in a single projection.

The rules are an array literal evaluated with higher-order functions, so the query plan stays small regardless of
the number of rules. A keyword prefilter runs each rule's regex only on texts that contain one of its keywords.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from segmentry.functions.columns import array_literal
from segmentry.llm.columns import (
    evaluate_once,
    pack_columns,
    lower_ascii,
    unpack_columns,
    text_or_empty,
    split_words,
)
from segmentry.llm.license_rules import LICENSE_RULES, LicenseRule

# Matches runs of digits, lowercase letters and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = "struct<rule: int, label: string, priority: int, keywords: array<string>, regex: string>"


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Detect licenses in each text, adding ``n_words``, ``detections``, ``licenses`` and ``confidence`` columns.

    Each detection has a ``rule`` (index into ``rules``), ``label``, ``priority``, zero-based ``first_word`` and
    ``last_word``, and a ``suppressed`` flag. A detection is suppressed if it overlaps one of higher priority or is
    contained in one of equal priority; for identical spans, the earlier rule wins. ``licenses`` holds the sorted,
    distinct labels of the unsuppressed detections. ``confidence`` is their highest priority divided by 100, or 0.

    Each text is scanned in full and independently, without a shuffle, so duplicate rows get the same result and
    other columns have no effect. A null or empty text has no words or detections. Input columns with the same
    names as the output columns are overwritten.
    """

    def scan(words: Column) -> Column:
        return struct(
            size(words).alias("n_words"),
            evaluate_once(_find_matches(words, rules), _resolve_overlaps).alias(
                "detections"
            ),
        )

    scanned_df = pack_columns(
        docs,
        scan=evaluate_once(
            split_words(lower_ascii(text_or_empty()), LICENSE_WORD_PATTERN), scan
        ),
    )
    detections = col("scan.detections")
    valid_detections = F.filter(
        detections,
        lambda detection: ~detection["suppressed"] & detection["label"].isNotNull(),
    )
    return unpack_columns(
        scanned_df,
        n_words=col("scan.n_words").cast("long"),
        detections=detections,
        licenses=sort_array(array_distinct(valid_detections["label"])),
        confidence=coalesce(array_max(valid_detections["priority"]) / 100, lit(0.0)),
    )


def _find_matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of all rules, sorted by start position.

    Spark's regex extraction does not return match positions. Each word is therefore prefixed with its index, as in
    " 7:all 8:rights 9:reserved ", so the position can be parsed from the matched text.
    """
    rule_records = [
        {
            **vars(rule),
            "rule": index,
            "regex": r" \d+:(?:{})(?= )".format(rule.pattern.replace(" ", r" \d+:")),
        }
        for index, rule in enumerate(rules)
    ]
    keywords = array_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords}), "string"
    )

    def prefilter_rules(found_keywords: Column) -> Column:
        candidate_rules = F.filter(
            array_literal(rule_records, _RULE_TYPE),
            lambda rule: arrays_overlap(rule["keywords"], found_keywords),
        )
        return when(size(found_keywords) > 0, candidate_rules).otherwise(array())

    def extract_matches(rule: Column, indexed_text: Column) -> Column:
        def parse_match(match: Column) -> Column:
            return struct(
                substring_index(match, ":", 1).cast("long").alias("first_word"),
                substring_index(substring_index(match, " ", -1), ":", 1)
                .cast("long")
                .alias("last_word"),
                *(rule[name].alias(name) for name in ("rule", "label", "priority")),
            )

        return transform(
            regexp_extract_all(indexed_text, rule["regex"], 0), parse_match
        )

    def apply_rules(candidate_rules: Column) -> Column:
        indexed_words = transform(
            words, lambda word, index: concat(index.cast("string"), lit(":"), word)
        )
        text = concat(lit(" "), array_join(indexed_words, " "), lit(" "))
        matches = evaluate_once(
            text,
            lambda indexed_text: flatten(
                transform(
                    candidate_rules, lambda rule: extract_matches(rule, indexed_text)
                )
            ),
        )
        return when(size(candidate_rules) > 0, sort_array(matches)).otherwise(array())

    return evaluate_once(
        evaluate_once(array_intersect(words, keywords), prefilter_rules), apply_rules
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Add a ``suppressed`` flag to each match.

    Overlapping matches start less than the longest span apart, and each rule has at most one match starting at any
    word. This bounds their distance in the sorted array and avoids an all-pairs comparison on texts with many matches.
    """

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["first_word"] <= match["last_word"]) & (
            match["first_word"] <= other["last_word"]
        )
        contains = (other["first_word"] <= match["first_word"]) & (
            match["last_word"] <= other["last_word"]
        )
        wins_tiebreak = (_span_length(other) > _span_length(match)) | (
            other["rule"] < match["rule"]
        )
        same_priority = other["priority"] == match["priority"]
        return (
            overlaps & (other["priority"] > match["priority"])
            | contains & same_priority & wins_tiebreak
        )

    def flag_matches(radius: Column) -> Column:
        def flag_match(match: Column, index: Column) -> Column:
            neighbours = F.slice(
                matches, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
            )
            return match.withField(
                "suppressed", exists(neighbours, lambda other: suppresses(other, match))
            )

        return transform(matches, flag_match)

    max_span = array_max(transform(matches, _span_length))
    return evaluate_once(
        least(max_span * size(array_distinct(matches["rule"])), size(matches)).cast(
            "int"
        ),
        flag_matches,
    )


def _span_length(match: Column) -> Column:
    return match["last_word"] - match["first_word"] + 1
