import random

from pyspark.sql.functions import lit

from segmentry.llm import queries_sql
from segmentry.llm.quality import QualityRule, assess_quality, filter_by_quality
from segmentry.llm.queries import quality_report
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_indexed_corpus,
    generate_text,
    split_words,
)
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    read_pandas,
    run_sql,
    get_scale_dir,
    collect_sorted_tuples,
)

# Each text is constructed to fail exactly one quality rule, named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": generate_text(2, 60) + " buy it now" * 30,
    "word_length": " ".join(
        word if len(word) < 4 else word * 3 for word in generate_text(3).split()
    ),
    "symbols": generate_text(4).replace(".", " ##"),
    "few_letters": " ".join(
        f"{word} {index * 7919}" for index, word in enumerate(generate_text(5).split())
    ),
    "capitals": generate_text(6).upper(),
    "few_stop_words": " ".join(
        word for word in generate_text(7).split() if len(word) > 4
    ),
    "repeated_lines": generate_text(8) + "\nMenu" * 5,
    "bullet_lines": "- " + generate_text(9).replace(". ", ".\n- "),
    "cut_off_lines": generate_text(10).replace(". ", "...\n"),
}


def test_each_rule_flags_only_its_target_text():
    rows = (
        assess_quality(
            make_indexed_corpus(*LOW_QUALITY_TEXTS.values(), generate_text(0, 50))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in rows] == [
        *([name] for name in LOW_QUALITY_TEXTS),
        [],
    ]
    assert [row.kept for row in rows] == [False] * len(LOW_QUALITY_TEXTS) + [True]


def test_repeated_word_counts_match_brute_force():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abc", k=length)) for length in range(30) for _ in range(4)
    ]

    def count_repeated_words(words):
        trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
        return len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigrams.count(trigram) > 1
                for offset in range(3)
            }
        )

    rows = (
        assess_quality(make_indexed_corpus(*texts, "spam " * 200_000))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_repeat_words for row in rows] == [
        *(count_repeated_words(split_words(text)) for text in texts),
        200_000,
    ]


def test_report_matches_sql(spark, corpus_dir):
    assert_tables_equal(
        quality_report(spark, corpus_dir).toArrow(),
        run_sql(queries_sql.QUALITY_REPORT_SQL, corpus_dir),
    )


def test_rules_agree_with_quality_labels(spark):
    data_dir = get_scale_dir("sf0.01")
    labeled = (
        quality_report(spark, data_dir)
        .where("n_words >= 50")
        .toPandas()
        .merge(read_pandas(data_dir, "labels"))
    )
    assert labeled[labeled.quality == 1].kept.mean() > 0.99
    assert labeled[labeled.quality == 0].kept.mean() < 0.1


def test_custom_rules_handle_column_name_collisions_and_edge_cases():
    docs = make_corpus(*EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in ("row", "found", "kept")}
    )
    rules = [
        QualityRule("wordless", "n_words", at_least=1),
        QualityRule("long", "n_words", at_most=120),
    ]
    expected = [
        row[:2] for row in EDGE_CASE_ROWS if 1 <= len(split_words(row[1])) <= 120
    ]
    assert (
        collect_sorted_tuples(filter_by_quality(docs, rules).select("doc_id", "text"))
        == expected
    )
    assert filter_by_quality(docs, rules).dtypes == docs.dtypes
    assessed = assess_quality(docs, rules).where(
        "kept AND row = 'mine' AND found = 'mine'"
    )
    assert collect_sorted_tuples(assessed.select("doc_id", "text")) == expected


def test_filtering_assesses_each_text_once_and_does_not_shuffle(spark, corpus_dir):
    plan = get_physical_plan(
        filter_by_quality(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert plan.count("sort_array") == 1 and "Exchange" not in plan
