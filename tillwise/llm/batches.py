"""Utilities for processing columns with NumPy in size-bounded slices."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18


def sanitize_text(column: str) -> Column:
    """Coerce the column to valid UTF-8 and replace nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with an input column."""
    return f"_{uuid.uuid4().hex}"


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of these sizes, plus the end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of whole rows. A slice may exceed ``limit`` by less than its last row's size."""
    for start, end in pairwise(run_bounds(offsets(sizes)[:-1] // limit).tolist()):
        yield slice(start, end)


def slice_column(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes (string columns) or elements (list columns).

    Struct columns are sized by their first field.
    """
    if pa.types.is_struct(column.type):
        column = column.field(0)
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return chunk_by_size(length_fn(column).fill_null(0).to_numpy() + 1, limit)


def to_lists(values: np.ndarray, row_offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``row_offsets``."""
    return pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), pa.array(values))


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and row offsets, treating null rows as empty."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), offsets(sizes)


class OutputSchema:
    """A task's output schema, in both Spark and Arrow formats."""

    def __init__(self, ddl: str):
        self.struct = StructType.fromDDL(ddl)
        self.arrow = to_arrow_schema(self.struct)

    def batch(self, *columns: Sequence) -> pa.RecordBatch:
        arrays = [
            pa.array(*pair) for pair in zip(columns, self.arrow.types, strict=True)
        ]
        return pa.record_batch(arrays, schema=self.arrow)

    def table(self, *columns: Sequence) -> pa.Table:
        return pa.Table.from_batches([self.batch(*columns)])

    def batch_of_rows(self, rows: Sequence[Sequence]) -> pa.RecordBatch:
        return self.batch(*(zip(*rows) if rows else [[]] * len(self.arrow)))

    def table_of_rows(self, rows: Sequence[Sequence]) -> pa.Table:
        return pa.Table.from_batches([self.batch_of_rows(rows)])


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Sequence[Sequence]],
    output_ddl: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``compute_fn`` to slices of ``input_col``.

    Only ``input_col`` is sent to the Python workers, and no shuffle is needed.
    """
    schema = OutputSchema(output_ddl)

    @F.arrow_udf(schema.struct)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_column(batch, limit):
                yield schema.batch(*compute_fn(batch[row_slice])).to_struct_array()

    # Mark the UDF nondeterministic, or a filter on an output column would evaluate it twice.
    compute_udf = compute_columns.asNondeterministic()
    struct_col = temp_column_name()
    output_cols = {name: F.col(struct_col)[name] for name in schema.struct.names}
    return (
        df.withColumn(struct_col, compute_udf(input_col))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def filter_documents(
    docs_df: DataFrame, annotate_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents by a ``condition`` on columns that ``annotate_fn`` derives from ``text``.

    All input columns are preserved, even those that share a name with a derived column.
    """
    packed_df = docs_df.select("text", F.struct("*").alias("row"))
    return annotate_fn(packed_df).where(condition).select("row.*")
