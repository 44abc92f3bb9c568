"""Running numpy and Arrow code over texts inside tasks, a bounded chunk at a time.

A session that does not come from ``build_session`` should pass through :func:`locusrank.session.prepare_workers`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

from locusrank.llm.texts import null_to_empty

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1024

ArrayTransform = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sanitize_text(text: Column | str) -> Column:
    """The text as the workers get it: null is empty, and bytes that are not UTF-8 are U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def map_column(values: Column, work: ArrayTransform, result_type: str) -> Column:
    """Apply ``work``, which yields one result for each value, to all batches of a task."""

    def over_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(work(batches))

    return arrow_udf(over_batches, result_type)(values)


def map_texts(
    text: Column | str, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """One result for each whole text. ``compute`` sees a chunk of texts, none of them null."""

    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(compute, text_chunks(batches))

    return map_column(sanitize_text(text), work, result_type)


def map_batches(
    rows: DataFrame, work: BatchTransform, schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` for functions of this package."""
    return rows.mapInArrow(lambda batches: _release_memory_after(work(batches)), schema)


def text_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        texts[part]
        for texts in batches
        for part in chunk_slices(pc.binary_length(texts).to_numpy())
    )


def chunk_slices(
    sizes: np.ndarray, most_bytes: int = CHUNK_BYTES, most_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Runs of at most ``most_rows`` rows and ``most_bytes`` in total size. A larger row is a run of its own."""
    before = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        fitting = int(np.searchsorted(before, before[start] + most_bytes, "right")) - 1
        stop = max(start + 1, min(fitting, start + most_rows))
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts end to end, without a copy, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def as_matrix(lists: pa.Array) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _release_memory_after(results: Iterator) -> Iterator:
    """A worker outlives its task, and would otherwise hold on to all the memory that Arrow has freed."""
    yield from results
    pa.default_memory_pool().release_unused()
