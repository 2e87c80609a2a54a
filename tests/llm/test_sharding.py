import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from segmentry.llm.queries import shard_manifest
from segmentry.llm.sharding import interleave_into_shards, write_shards
from tests.llm.corpora import make_corpus
from tests.support import session_setting, collect_sorted_tuples

SOURCE_SIZES = {"web": 701, "books": 203, "code": 90, None: 9}


@pytest.fixture(scope="module")
def mixed():
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return make_corpus(
        *((doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(sources))
    )


def test_every_shard_and_prefix_preserves_source_proportions(mixed):
    rows = interleave_into_shards(mixed, 7).orderBy("shard", "slot").collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert [row.slot for row in rows] == [
        slot for shard in range(7) for slot in range(shard_sizes[shard])
    ]

    prefix_counts = Counter()
    for prefix_length, row in enumerate(rows, start=1):
        prefix_counts[row.source] += 1
        assert all(
            abs(prefix_counts[source] - prefix_length * size / len(rows)) < 2
            for source, size in SOURCE_SIZES.items()
        )
    shard_source_counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(shard_source_counts[shard, source] - size / 7) < 2
        for shard in shard_sizes
        for source, size in SOURCE_SIZES.items()
    )


def test_order_depends_on_seed_but_not_partitioning(mixed):
    baseline = collect_sorted_tuples(interleave_into_shards(mixed, 4), "shard", "slot")
    with session_setting("spark.sql.shuffle.partitions", "3"):
        assert (
            collect_sorted_tuples(
                interleave_into_shards(mixed.repartition(5), 4), "shard", "slot"
            )
            == baseline
        )
    assert (
        collect_sorted_tuples(interleave_into_shards(mixed, 4, seed=1), "shard", "slot")
        != baseline
    )
    web_ids = [doc_id for doc_id, _, source, *_ in baseline if source == "web"]
    assert web_ids != sorted(web_ids)


def test_handles_column_name_collisions_and_more_shards_than_rows():
    docs = make_corpus((1, "a"), (1, "a"), (None, None, None)).select(
        "*", create_map(lit(1), lit(2)).alias("a.b")
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("row", "rank", "offset", "total", "SHARD")}
    )
    rows = interleave_into_shards(docs, 8).collect()
    assert {(row.row, row.rank, row.offset, row.total, row.slot) for row in rows} == {
        ("mine",) * 4 + (0,)
    }
    assert len({row.shard for row in rows}) == 3 and all(
        row["a.b"] == {1: 2} for row in rows
    )
    with pytest.raises(ValueError):
        interleave_into_shards(docs, 0)


def test_shards_round_trip_through_parquet(spark, mixed, out):
    sharded = interleave_into_shards(mixed, 3)
    write_shards(sharded, out)
    assert collect_sorted_tuples(
        spark.read.parquet(out).select(*sharded.columns), "doc_id"
    ) == collect_sorted_tuples(sharded, "doc_id")


def test_shard_files_are_sorted_by_slot(mixed, out):
    write_shards(interleave_into_shards(mixed, 3), out, slots_per_run=7)
    slots_per_file = [
        pq.read_table(path, columns=["slot"])["slot"].to_pylist()
        for path in Path(out).glob("*/*.parquet")
    ]
    assert (
        all(slots == sorted(slots) for slots in slots_per_file)
        and sum(map(len, slots_per_file)) == mixed.count()
    )


def test_manifest_assigns_each_row_a_unique_slot(spark, corpus_dir, documents):
    rows = shard_manifest(spark, corpus_dir).collect()
    encoded_docs = [
        (doc["doc_id"], (doc["text"] or "").encode()) for doc in documents.to_pylist()
    ]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs
    )
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in rows) == expected
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert max(row.slot for row in rows) == (len(rows) - 1) // 8
