import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from segmentry.llm import queries_sql
from segmentry.llm.license_rules import LICENSE_RULES, LicenseRule
from segmentry.llm.licenses import LICENSE_WORD_PATTERN, scan_licenses
from segmentry.llm.queries import license_report
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    lower_ascii,
    make_indexed_corpus,
    generate_text,
)
from tests.support import assert_tables_equal, run_sql

# Synthetic notices used as test data; they do not license anything.
LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License,\nVersion 2.0 (the 'License').": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License version 3": ["lgpl-3"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version.": ["gpl-2-or-later"],
    "GPLv3 or later": ["gpl-3-or-later"],
    "LGPL-2.1": ["lgpl-2.1"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "© 2020. All rights reserved. Code: Mozilla Public License, v. 2.0": [
        "all-rights-reserved",
        "mpl-2",
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "It is not licensed under the MIT License.": [],
    "Compatible with the GPLv2, but published under the ISC license": ["isc"],
    "Er kam mit license plates": [],
    "They submit licenses to the summit": [],
}


def brute_force_matches(text):
    words = re.findall(LICENSE_WORD_PATTERN, lower_ascii(text))
    normalized, matches = f" {' '.join(words)} ", []
    for rule_index, rule in enumerate(LICENSE_RULES):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized, re.ASCII):
            matches.append(
                (
                    normalized.count(" ", 0, match.start()),
                    normalized.count(" ", 0, match.end()) - 1,
                    rule_index,
                )
            )

    def suppresses(other, match):
        priority_diff = (
            LICENSE_RULES[other[2]].priority - LICENSE_RULES[match[2]].priority
        )
        contains = (
            other[0] <= match[0]
            and match[1] <= other[1]
            and (other[:2] != match[:2] or other[2] < match[2])
        )
        return (
            priority_diff > 0
            and other[0] <= match[1]
            and match[0] <= other[1]
            or priority_diff == 0
            and contains
        )

    return sorted(
        (*match, any(suppresses(other, match) for other in matches))
        for match in matches
    )


def test_notices_get_most_specific_label():
    rows = (
        scan_licenses(
            make_indexed_corpus(
                *(f"{generate_text(1, 20)} {notice}" for notice in LICENSE_NOTICE_CASES)
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(LICENSE_NOTICE_CASES, (row.licenses for row in rows)))
        == LICENSE_NOTICE_CASES
    )
    assert all(
        (0 < row.confidence <= 1) if row.licenses else row.confidence == 0
        for row in rows
    )


def test_prefilter_and_bounded_comparison_match_brute_force():
    rng = random.Random(0)
    literal_patterns = [
        rule.pattern for rule in LICENSE_RULES if re.fullmatch(r"[\w ]+", rule.pattern)
    ]
    texts = [
        " ".join(rng.choices([*LICENSE_NOTICE_CASES, *literal_patterns], k=12))
        for _ in range(100)
    ]
    for text, row in zip(
        texts, scan_licenses(make_indexed_corpus(*texts)).orderBy("doc_id").collect()
    ):
        assert [
            (d.first_word, d.last_word, d.rule, d.suppressed) for d in row.detections
        ] == brute_force_matches(text)


def test_rule_set_is_large_unique_and_well_formed():
    assert len({rule.pattern for rule in LICENSE_RULES}) == len(LICENSE_RULES) > 250
    for rule in LICENSE_RULES:
        assert re.compile(rule.pattern).groups == 0 and 0 < rule.priority <= 100
        assert rule.keywords and all(
            re.fullmatch(LICENSE_WORD_PATTERN, keyword) for keyword in rule.keywords
        )


def test_every_match_contains_a_rule_keyword():
    for rule in LICENSE_RULES:

        @settings(max_examples=20, deadline=None, database=None, derandomize=True)
        @given(
            st.just(rule),
            st.from_regex(
                re.compile(rule.pattern.replace(r"\S+", "any"), re.ASCII),
                fullmatch=True,
            ),
        )
        def assert_contains_keyword(rule, match):
            assert set(match.split()) & set(
                rule.keywords
            ) and match.split() == re.findall(LICENSE_WORD_PATTERN, match)

        assert_contains_keyword()


def test_long_text_with_many_notices_is_fully_scanned():
    row = scan_licenses(
        make_indexed_corpus("under the MIT license, " * 20_000 + "all rights reserved")
    ).first()
    assert len(row.detections) == 60_001 and row.detections[-1].first_word == 80_000
    assert row.licenses == ["all-rights-reserved", "mit"]


def test_custom_rules_handle_ties_column_name_collisions_and_edge_cases():
    rules = [
        LicenseRule("first", ("one",), "one", 50),
        LicenseRule("second", ("one",), "on[e]", 50),
    ]
    docs = make_corpus(*EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in ("scan", "licenses")}
    )
    rows = scan_licenses(docs, rules).collect()
    assert [row.licenses for row in rows] == [
        ["first"] if text == "one" else [] for _, text, _ in EDGE_CASE_ROWS
    ]
    assert {row.scan for row in rows} == {"mine"}


def test_report_matches_sql_and_preserves_base_labels(spark, corpus_dir, tmp_path):
    notices = make_indexed_corpus(
        *LICENSE_NOTICE_CASES,
        " ".join(LICENSE_NOTICE_CASES),
        "cc by ncé under the mit licenses",
    )
    notices.unionByName(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), allowMissingColumns=True
    ).write.parquet(str(tmp_path / "documents.parquet"))
    report = license_report(spark, str(tmp_path)).toArrow()
    expected = run_sql(queries_sql.BASE_NOTICES_SQL, str(tmp_path))
    assert_tables_equal(report.select(expected.column_names), expected)
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in report.to_pylist()
    )
    assert {"cc-by-nc,cc-by-nc-sa", "gpl-3"} <= set(report["labels"].to_pylist())
