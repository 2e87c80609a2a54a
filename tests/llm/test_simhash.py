import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from segmentry.llm.queries import simhash_duplicates
from segmentry.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.llm.graphs import reference_connected_components
from tests.support import create_df, collect_sorted_tuples


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.sum(hashes >> np.uint64(bit) & np.uint64(1)) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def test_job_matches_brute_force(spark, corpus_dir, documents):
    docs = [
        (doc["doc_id"], reference_simhash(doc["text"])) for doc in documents.to_pylist()
    ]
    fingerprints = {fingerprint for _, fingerprint in docs}
    components = reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 3)
    )
    canonical_ids = {}
    for doc_id, fingerprint in sorted(doc for doc in docs if doc[0] is not None):
        canonical_ids.setdefault(components[fingerprint], doc_id)
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", canonical_ids.get(components[fingerprint]))
        for doc_id, fingerprint in docs
    )
    assert (
        Counter(collect_sorted_tuples(simhash_duplicates(spark, corpus_dir)))
        == expected
    )
    assert len(set(components.values())) < len(fingerprints)


@pytest.mark.parametrize(
    "distance, tile_size", [(0, 256), (1, 256), (3, 256), (3, 4), (4, 256)]
)
def test_edges_yield_same_components_as_brute_force(distance, tile_size):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for cluster_index in range(300):
        center = rng.getrandbits(64)
        bit_positions = range(64) if cluster_index else range(20)
        for _ in range(1 if cluster_index else 60):
            flip_mask = sum(
                1 << bit
                for bit in rng.sample(bit_positions, rng.randint(1, distance + 2))
            )
            fingerprints |= {center - 2**63, (center ^ flip_mask) - 2**63}
    edges = collect_sorted_tuples(
        build_fingerprint_edges(
            create_df("node long", *zip(fingerprints)), distance, tile_size
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_dense_cluster_does_not_emit_all_pairs():
    fingerprints = range(2**10)
    edges = collect_sorted_tuples(
        build_fingerprint_edges(create_df("node long", *zip(fingerprints)))
    )
    assert set(reference_connected_components(fingerprints, edges).values()) == {0}
    assert (
        len(edges)
        < 5 * len(fingerprints)
        < len(brute_force_near_pairs(fingerprints, 3)) / 10
    )


def test_keeps_exactly_one_row_per_cluster():
    original = generate_text(1, 3000)
    duplicates = [
        (7, original.upper()),
        (5, original + " Added."),
        (None, original),
        *[(6, original)] * 50,
    ]
    docs = make_corpus(*EDGE_CASE_ROWS, *duplicates).withColumns(
        {name: lit("mine") for name in ("rank", "place", "fingerprint")}
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    expected = {
        (doc_id, text) for doc_id, text, _ in EDGE_CASE_ROWS if split_words(text)
    } | {(9001, None), duplicates[1]}
    assert Counter(row[:2] for row in deduped.collect()) == Counter(expected)
