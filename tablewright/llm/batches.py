"""Run numpy code on Spark's Arrow batches, in small slices to bound memory usage.

Both Spark and its Python workers hold several off-heap copies of a batch. Using this module
therefore lowers the session's ``BATCH_BYTES_SETTING`` to 8 MB, unless it is already set.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.arrays import (
    slice_by_weight,
    lengths_to_offsets,
    ranges,
    run_offsets,
)

Columns = Mapping[str, np.ndarray | pa.Array | Sequence]

SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Added to each row's size estimate, so that empty texts also count towards the slice size.
_ROW_OVERHEAD_BYTES = 128


@dataclass(frozen=True)
class Strings:
    """Strings stored as a contiguous byte buffer and the start offset of each string."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Strings":
        """Create a view of an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each string."""
        return np.diff(self.offsets)

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> "Strings":
        """Copy the given byte ranges of ``data``, producing one string per range."""
        return Strings(self.data[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def to_arrow(self) -> pa.Array:
        """Return a view of the strings as an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def numbers(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column without nulls to a numpy array."""
    return column.to_numpy(zero_copy_only=False)


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and offsets of a list column, treating nulls as empty."""
    return lists.flatten(), lengths_to_offsets(
        numbers(lists.value_lengths().fill_null(0))
    )


def nest(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a column of lists of structs."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about ``size`` bytes of the column ``by``."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_weight(_estimate_row_bytes(batch[by]), size)
        )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Pass each partition's batches to ``func``, which yields the columns of ``schema``."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Pass each slice of rows to ``func``, which yields the columns of ``schema``."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_slice in slice_batches(batches, by, size):
            yield from func(batch_slice)

    return map_partitions(df, process_slices, schema)


def map_groups(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    by: str,
    order: Sequence[str | Column] = (),
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Repartition by the ``group`` column and call ``func`` on many complete groups at a time.

    ``func`` receives the rows and the group offsets. The caller must bound the group size.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches):
            group_offsets = run_offsets(numbers(batch["group"]))
            for chunk in slice_by_weight(
                np.add.reduceat(_estimate_row_bytes(batch[by]), group_offsets[:-1]),
                size,
            ):
                offsets = group_offsets[chunk.start : chunk.stop + 1]
                yield from func(batch[offsets[0] : offsets[-1]], offsets - offsets[0])

    partitioned_df = df.repartition("group").sortWithinPartitions("group", *order)
    return map_partitions(partitioned_df, process_groups, schema)


def struct_column(
    func: Callable[..., Columns], schema: str, *inputs: Column, size: int = SLICE_BYTES
) -> Column:
    """Compute a struct of ``schema`` per row, in slices of about ``size`` bytes of the first input."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def run(*columns: pa.Array) -> pa.Array:
        slices = slice_by_weight(_estimate_row_bytes(columns[0]), size)
        results = (func(*(column[rows] for column in columns)) for rows in slices)
        return pa.concat_batches(
            [_to_record_batch(r, arrow_schema) for r in results]
        ).to_struct_array()

    _limit_arrow_batch_bytes(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not rerun it in another worker for a later filter.
    return arrow_udf(run, schema).asNondeterministic()(*inputs)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 8 * SLICE_BYTES)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer the last group of each batch, since it may continue in the next batch."""
    buffered = None
    for batch in batches:
        combined = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_group_start = run_offsets(numbers(combined["group"]))[-2]
        if last_group_start:
            yield combined[:last_group_start]
        buffered = combined[last_group_start:]
    if buffered is not None:
        yield buffered


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return (
            np.diff(unnest(column)[1]) * column.type.value_type.byte_width
            + _ROW_OVERHEAD_BYTES
        )
    return (
        numbers(pc.binary_length(column).fill_null(0)).astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )
