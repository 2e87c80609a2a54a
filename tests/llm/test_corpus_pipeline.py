from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from segmentry.llm.pieces import decode_pieces
from segmentry.llm.settings import PIECE_MODEL
from segmentry.llm.vocabularies import resolve_vocabulary_path
from segmentry.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import collect_sorted_tuples


def test_each_stage_removes_only_its_target_content(spark, tmp_path, out):
    clean = {
        doc_id: generate_text(doc_id, 2000 if doc_id == 1 else 100)
        for doc_id in range(20)
    }
    passage = generate_text(50, 60)
    low_quality = {30: generate_text(30).upper(), 31: None}
    duplicates = {32: clean[0], 33: clean[1] + " More."}
    with_passage = {
        34: f"{passage}\n{generate_text(34)}",
        35: f"{generate_text(35)} {passage} {generate_text(36)}",
        36: passage,
    }
    docs = make_corpus(
        *(
            (doc_id, text, f"s{doc_id % 2}")
            for doc_id, text in (
                clean | low_quality | duplicates | with_passage
            ).items()
        )
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    encoded = corpus_pipeline.run(spark, str(tmp_path), out)
    filtered, doc_deduped, passage_deduped, mixed = (
        read_table(spark, out, name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        stage_df.dtypes == docs.dtypes
        for stage_df in (filtered, doc_deduped, passage_deduped, mixed)
    )
    assert (
        dict(collect_sorted_tuples(filtered.select("doc_id", "text")))
        == clean | duplicates | with_passage
    )
    assert (
        dict(collect_sorted_tuples(doc_deduped.select("doc_id", "text")))
        == clean | with_passage
    )
    assert dict(
        collect_sorted_tuples(passage_deduped.select("doc_id", "text"))
    ) == clean | {34: with_passage[34], 35: f"{generate_text(35)} {generate_text(36)}"}
    assert passage_deduped.filter("n_chars != length(text)").isEmpty()
    assert (
        set(collect_sorted_tuples(mixed)) <= set(collect_sorted_tuples(passage_deduped))
        and mixed.count() > passage_deduped.count()
    )
    decoded = decode_pieces(encoded, resolve_vocabulary_path(PIECE_MODEL))
    assert Counter(collect_sorted_tuples(decoded)) == Counter(
        collect_sorted_tuples(mixed.select("doc_id", "text"))
    )


@pytest.mark.parametrize(
    "stage, n_rows",
    list(zip(dict(corpus_pipeline.STAGES).values(), [6, 8, 12, None, 12])),
)
def test_stages_handle_edge_cases_and_column_name_collisions(spark, stage, n_rows):
    colliding_columns = (
        "row",
        "rank",
        "kept",
        "removed",
        "size",
        "copies",
        "fingerprint",
    )
    docs = make_corpus(*EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in colliding_columns}
    )
    rows = stage(spark, docs, "unused").collect()
    assert {tuple(row[name] for name in colliding_columns) for row in rows} == {
        ("mine",) * len(colliding_columns)
    }
    assert n_rows in (None, len(rows))


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
