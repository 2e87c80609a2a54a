import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from segmentry.llm import queries_sql
from segmentry.llm.mixing import (
    MixtureConfig,
    sample_copy_counts,
    mix_sources,
    compute_source_targets,
)
from segmentry.llm.queries import source_mix
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import (
    assert_tables_equal,
    create_df,
    run_sql,
    session_setting,
    collect_sorted_tuples,
)

SOURCE_SIZES = (("a", 1000), ("b", 100), ("c", 10), ("empty", 0), (None, 90))


@pytest.mark.parametrize(
    "mixture, expected",
    [
        (MixtureConfig({"a": 3, "b": 1}, 0.5), {"a": 450, "b": 150}),
        (
            MixtureConfig({"a": 1, "b": 1, "c": 1, None: 1}, 1, 2),
            {"a": 800, "b": 200, "c": 20, None: 180},
        ),
        (MixtureConfig((3, 1, 2), 0.5, 2), {"a": 348, "b": 116, "c": 20, None: 116}),
        (MixtureConfig((1,), 10, 2), {"a": 2000, "b": 200, "c": 20, None: 180}),
        (MixtureConfig({"elsewhere": 1}), {}),
    ],
)
def test_targets_are_capped_and_excess_is_redistributed(mixture, expected):
    targets = compute_source_targets(
        create_df("source string, source_size long", *SOURCE_SIZES), mixture
    ).collect()
    assert len(targets) == len(SOURCE_SIZES)
    assert {
        row.source: row.target for row in targets if row.target != 0
    } == pytest.approx(expected)


def test_targets_match_sql_and_are_met_within_one_document(spark, corpus_dir):
    mix = source_mix(spark, corpus_dir).toArrow()
    expected = run_sql(queries_sql.SOURCE_TARGETS_SQL, corpus_dir)
    assert_tables_equal(mix.select(expected.column_names), expected)
    for _, rows in mix.to_pandas().groupby("source", dropna=False):
        rate = rows.target.iloc[0] / rows.source_size.iloc[0]
        non_empty = rows[rows["size"] > 0]
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= rows["size"].max()
        assert (
            set(non_empty.copies) <= {math.floor(rate), math.ceil(rate)}
            and non_empty.copies.sum() == rows.copies.sum()
        )
        assert abs(non_empty.copies.sum() - rate * len(non_empty)) < 1.001


def test_sampling_identical_texts_is_exact_and_independent_of_partitioning():
    docs = make_corpus(*((doc_id, "the same four words") for doc_id in range(1000)))
    mixture = MixtureConfig({"web": 1}, budget=0.375)
    sampled = collect_sorted_tuples(sample_copy_counts(docs, mixture), "doc_id")
    assert sum(row[-1] for row in sampled) == 375
    with session_setting("spark.sql.shuffle.partitions", "3"):
        assert (
            collect_sorted_tuples(
                sample_copy_counts(docs.repartition(5), mixture), "doc_id"
            )
            == sampled
        )
    assert (
        collect_sorted_tuples(sample_copy_counts(docs, mixture, seed=7), "doc_id")
        != sampled
    )


def test_rows_are_emitted_once_per_copy_with_original_columns():
    docs = make_corpus(*EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in ("row", "offset", "expected", "copies")}
    )
    mixture = MixtureConfig((1,), budget=2.5)
    mixed = mix_sources(docs, mixture)
    assert mixed.dtypes == docs.dtypes
    expected = Counter()
    for row in sample_copy_counts(docs, mixture).collect():
        expected[
            row.doc_id, row.text, row.source, "mine", "mine", "mine", "mine"
        ] += row.copies
    assert Counter(collect_sorted_tuples(mixed)) == +expected


def test_mixture_config_rejects_invalid_arguments():
    for args in (((),), ((1, -1),), ((1,), -1)):
        with pytest.raises(ValueError):
            MixtureConfig(*args)
