"""DataFrame and Arrow helpers for adding columns to documents while preserving existing ones."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, transform
from pyspark.sql.types import DataType

from signalyard.sources.scratch import materialize_with_metrics

CHUNK_BYTES = 1 << 19


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return `base_name`, with underscores appended as needed to avoid a column name collision."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Compute `struct` once per row and add the named fields as columns."""
    temp_col = unique_column_name(df, "_fields")
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def materialize_join_side(aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregate of plain columns for joining back to its source rows.

    Spark splits a skewed join key only if both sides come directly from a shuffle, which an
    aggregate does not. Materializing also measures its size, so it is broadcast if small.
    """
    return materialize_with_metrics(aggregated_df).join_side


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if lambdas in `body` reuse it."""
    return transform(F.array(value), body)[0]


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, texts) chunks of about `CHUNK_BYTES` to bound task memory.

    Individual texts are never split. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD.
    """
    chunk, chunk_bytes, start = [], 0, 0
    for stop, value in enumerate(texts.cast(pa.large_binary()), 1):
        raw = value.as_py() or b""
        chunk.append(raw.decode(errors="replace"))
        chunk_bytes += len(raw) + 64
        if chunk_bytes >= CHUNK_BYTES or stop == len(texts):
            yield slice(start, stop), chunk
            chunk, chunk_bytes, start = [], 0, stop


def map_text_batches(
    func: Callable[..., pa.Array], data_type: DataType | str, *texts: Column
) -> Column:
    """Apply `func` as an Arrow UDF. It takes a list of texts per column and returns a value per row."""

    def apply(*batch: pa.Array) -> pa.Array:
        results = []
        for row_slice, first_chunk in iter_text_chunks(batch[0]):
            other_chunks = (
                [t for _, chunk in iter_text_chunks(array[row_slice]) for t in chunk]
                for array in batch[1:]
            )
            results.append(func(first_chunk, *other_chunks))
        return pa.concat_arrays(results)

    return arrow_udf(apply, data_type)(*(text.cast("string") for text in texts))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
