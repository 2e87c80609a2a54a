"""Data fixtures for the corpus tests."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support import get_scale_dir


@pytest.fixture(scope="session")
def documents() -> pa.Table:
    """A sample of 1,000 documents, plus near-duplicates and edge-case rows."""
    sample = pq.read_table(Path(get_scale_dir("sf0.01")) / "documents.parquet")
    near_duplicates = [
        (8000 + i, f"{generate_text(8000, 1500)} {generate_text(i, 2 * i)}", "web")
        for i in range(12)
    ]
    extra_rows = [
        {"doc_id": doc_id, "text": text, "source": source}
        for doc_id, text, source in (*near_duplicates, *EDGE_CASE_ROWS)
    ]
    return pa.concat_tables([sample, pa.Table.from_pylist(extra_rows, sample.schema)])


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, documents) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    pq.write_table(documents, directory / "documents.parquet")
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(Path(get_scale_dir("sf0.01")) / name).empty_table(),
            directory / name,
        )
    return str(directory)
