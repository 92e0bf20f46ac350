"""Utilities for applying NumPy kernels to a text column in size-bounded Arrow batches."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20

# Spark ends a batch after the row that reaches this size, so most batches fit in a single slice.
BATCH_BYTES = SLICE_BYTES * 15 // 16
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[..., Sequence]


def to_valid_text(column: str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Set the session's maximum Arrow batch size in bytes, unless it is already configured.

    Spark's default batches use hundreds of megabytes of off-heap memory, which executors never
    release.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def annotate(
    df: DataFrame,
    kernel_factory: Callable[[], Kernel],
    output_ddl: str,
    input_cols: Sequence[Column] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed from each row's text, without a shuffle.

    Non-input columns stay in the JVM. Existing columns with the same name as an output column are
    replaced. Also caps the session's Arrow batch size via ``limit_batch_bytes``.

    Args:
        df: The input DataFrame.
        kernel_factory: Called once per task to create the kernel, which takes one Arrow array per
            input column and returns one sequence per output column.
        output_ddl: DDL schema of the output columns.
        input_cols: Columns passed to the kernel, with the text first. Defaults to ``text``.
        slice_bytes: Maximum bytes of text per kernel call, unless a single text is larger.
    """
    limit_batch_bytes(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            for row_slice in slice_by_bytes(batch.field(0), slice_bytes):
                results = kernel(*batch[row_slice].flatten())
                columns = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
                pa.default_memory_pool().release_unused()

    udf_args = [
        column.alias(f"_{i}")
        for i, column in enumerate(input_cols or [to_valid_text()])
    ]
    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    result_col = arrow_udf(apply_kernel, schema).asNondeterministic()(struct(*udf_args))
    return with_fields(df, result_col, schema.names)


def with_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once and add the given fields as columns, replacing same-named ones."""
    temp_name = f"_{uuid.uuid4().hex}"
    fields = {name: col(temp_name)[name] for name in field_names}
    return df.withColumn(temp_name, struct_col).withColumns(fields).drop(temp_name)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``; a larger text gets its own."""
    return slice_by_total_size(pc.binary_length(texts).to_numpy(), max_bytes)


def slice_by_total_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of items whose sizes sum to at most ``limit``; a larger item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets of contiguous segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a text array's bytes and the offsets of the texts within it."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list offsets of a numeric Arrow list array."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
