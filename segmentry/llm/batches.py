"""Helpers for running NumPy and Arrow code over texts in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmentry.functions.columns import as_column
from segmentry.llm.columns import text_or_empty
from segmentry.session import ship_package

SLICE_SIZE = 2 * 2**20


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    lengths: Sequence[int] | np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items. Each costs at most ``budget``, unless it is a single item."""
    offsets, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _slice_batches(
    batches: Iterator[pa.RecordBatch], slice_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose last column holds about ``slice_size`` text bytes or list elements."""
    for batch in batches:
        last_col = batch.columns[-1]
        sizes = (
            last_col.value_lengths()
            if pa.types.is_list(last_col.type)
            else pc.binary_length(last_col)
        )
        for row_slice in slice_by_budget(sizes.fill_null(0).to_numpy(), slice_size):
            yield batch[row_slice]


def map_arrow_batches(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[Column],
    schema: str,
    func: Callable[..., Sequence],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to batches of ``inputs`` and return the ``keep`` columns followed by the ``schema`` columns.

    ``func`` takes one Arrow array per input column and returns one sequence per result column. Batches are sliced
    by the size of the last input, which should be the largest. A row is never split across slices.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        as_column(name) for name in keep if name.lower() not in result_schema.names
    ]
    output_schema = StructType([*df.select(*passthrough_cols).schema, *result_schema])
    n_passthrough = len(passthrough_cols)
    result_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, slice_size):
            results = zip(
                func(*batch.columns[n_passthrough:]), result_types, strict=True
            )
            columns = [
                *batch.columns[:n_passthrough],
                *(pa.array(values, dtype) for values, dtype in results),
            ]
            yield pa.RecordBatch.from_arrays(columns, output_schema.names)

    ship_package(df.sparkSession)
    input_df = df.select(
        *(
            column.alias(f"c{i}")
            for i, column in enumerate([*passthrough_cols, *inputs])
        )
    )
    return input_df.mapInArrow(process_batches, output_schema)


def summarize_text_batches(
    docs: DataFrame,
    schema: str,
    summarize: Callable[[pa.Array], Sequence],
    slice_size: int,
) -> DataFrame:
    """Apply ``summarize`` to each slice of texts and return its rows, such as partial counts for Spark to aggregate."""
    names = StructType.fromDDL(schema).names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, slice_size):
            yield pa.RecordBatch.from_arrays(list(summarize(batch["text"])), names)

    ship_package(docs.sparkSession)
    return docs.select(text_or_empty().alias("text")).mapInArrow(
        process_batches, schema
    )
