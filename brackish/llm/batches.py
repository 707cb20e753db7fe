"""Utilities for running numpy kernels over Arrow batches in chunks of bounded size."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brackish.llm.arrays import lengths_to_offsets, run_offsets

Batches = Iterator[pa.RecordBatch]

# A kernel needs roughly 20x its input size in working memory.
CHUNK_BYTES = 2**22
# By default Spark sends Python up to 64 MB of text per batch, and both the JVM and Python hold several copies.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
OUTPUT_BATCHES = 256
PYTHON_ROWS = 512
SUMMING_TASKS = 16


def _release_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def chunk_batches(
    batches: Batches, column: str, max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks holding at most `max_bytes` of a string or binary column, plus one whole row."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        bounds = run_offsets(starts // max_bytes).tolist()
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))
    _release_memory()


def map_rows(
    df: DataFrame, kernel: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a kernel that consumes and yields tuples, for inherently sequential work."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), PYTHON_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch[start : start + PYTHON_ROWS].columns
                    )
                )

    def process_partition(batches: Batches) -> Batches:
        buffer, buffer_size = [], 0
        for row in kernel(iter_rows(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if len(buffer) >= PYTHON_ROWS or buffer_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_partition, schema)


def _iter_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    buffer, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        bounds = run_offsets(*columns).tolist()
        for start, end in zip(bounds, bounds[1:]):
            key = [column[start] for column in columns]
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply a kernel to each group of rows. Keys must be non-null integers, and the caller must bound the group size.

    Unlike `applyInArrow`, this transfers many small groups to and from Python in one batch. If `n_tasks` is set, groups
    are partitioned by their first key modulo `n_tasks`, as hash partitioning would cause skew with a few large groups.
    """

    def process_partition(batches: Batches) -> Batches:
        yield from apply_kernel(batches)
        _release_memory()

    def apply_kernel(batches: Batches) -> Batches:
        buffer, n_bytes = [], 0
        for group in _iter_groups(batches, keys):
            for result in kernel(group):
                buffer.append(result)
                n_bytes += result.get_total_buffer_size()
                if len(buffer) >= OUTPUT_BATCHES or n_bytes >= CHUNK_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, n_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    partitioned = (
        df.repartitionById(n_tasks, (df[keys[0]] % n_tasks).cast("int"))
        if n_tasks
        else df.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)


def sum_over_partitions(
    df: DataFrame, kernel: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Reduce each partition to `length` integers and sum them elementwise. Integers make the sum order-independent."""

    def serialize_vector(vector: np.ndarray) -> Batches:
        if vector.any():
            yield pa.record_batch({"vector": [vector.astype(np.int64).tobytes()]})

    def sum_vectors(vectors: Iterable[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(vector, np.int64) for vector in vectors),
            np.zeros(length, np.int64),
        )

    def sum_partition(batches: Batches) -> Batches:
        return serialize_vector(
            sum_vectors(
                vector.as_py() for batch in batches for vector in batch["vector"]
            )
        )

    vectors = df.mapInArrow(
        lambda batches: serialize_vector(kernel(batches)), "vector binary"
    )
    partial_sums = vectors.repartition(SUMMING_TASKS).mapInArrow(
        sum_partition, vectors.schema
    )
    return sum_vectors(row.vector for row in partial_sums.collect())
