"""Integer product quantization of embeddings to one byte per subvector (Jégou, Douze and Schmid, 2011).

Each subspace has a codebook, trained with k-means over all vectors. Distance bounds (:mod:`.bounds`) are materialized
with each vector between rounds, so a round is one table scan and losing an executor costs only part of a scan. Each
task emits one partial sum per centroid, regardless of cluster size, and only the codebooks are broadcast.
"""

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    exists,
    floor,
    forall,
    greatest,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from locusrank.llm import bounds
from locusrank.llm.workers import as_lists, map_batches, map_column, utf8_bytes
from locusrank.plans.scratch import materialize, materialize_with_metrics, release
from locusrank.sources.schemas import quoted

_COMPONENTS_PER_BATCH = 1 << 18
_ASSIGNMENT_SCHEMA = (
    "code binary, error long, closest binary, lower binary, failed binary"
)


class CompressedVectors(NamedTuple):
    """Vector ``codes`` and their ``codebooks``, indexed by subspace, centroid and dimension, in ``1 / scale`` units."""

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 of all codebook components, formatted as comma-separated decimal integers."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def decoded(self, code_col: str = "code") -> Column:
        """Reconstruct a vector from its code, using the midpoint of each component's quantization interval."""
        broadcast_codebooks = self.codes.sparkSession.sparkContext.broadcast(
            (self.codebooks + 0.5) / self.scale
        )

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for codes in batches:
                centroids = broadcast_codebooks.value[
                    np.arange(len(broadcast_codebooks.value)),
                    _from_binary(codes, np.uint8),
                ]
                yield as_lists(centroids.reshape(len(codes), -1))

        return map_column(col(code_col), decode_batches, "array<double>")


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> CompressedVectors:
    """Train codebooks on all ``vec_id``, ``embedding`` rows and encode the vectors.

    Each component ``x`` is quantized to ``floor(scale * x)``. Codebooks are initialized from the subvectors of the
    ``entries`` smallest ids, or of all rows if there are fewer. Each round assigns every subvector to its nearest
    centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to its mean, rounded down.
    ``codes`` keeps all columns except ``embedding`` and adds or overwrites ``code`` (each subvector's final centroid
    index, as one byte) and ``error`` (the sum of squared distances to those centroids).

    Rows whose vector is null or contains null or non-finite values are dropped. Shorter and empty vectors are
    zero-padded to the maximum length, rounded up to a multiple of ``parts``; memory grows only with that length.
    Duplicate rows all count, equal ids are ordered by vector, and null ids sort last. Empty input gives no codes and
    no centroids. Raises ValueError if components are large enough for ``error`` to overflow 64 bits.
    """
    if not 1 <= entries <= 256:
        raise ValueError(
            "a code has one byte for each part, so there must be 1 to 256 entries"
        )
    passthrough_names = [
        name
        for name in vectors.columns
        if name not in ("vec_id", "embedding", "code", "error")
    ]
    state, subvector_dim = _quantize_vectors(vectors, passthrough_names, parts, scale)
    seed_rows = (
        state.select("vec_id", "steps")
        .orderBy(asc_nulls_last("vec_id"), "steps")
        .take(entries)
    )
    codebooks = _split_subvectors(
        pa.array([row.steps for row in seed_rows], pa.list_(pa.int32())),
        parts,
        subvector_dim,
    ).copy()

    prev_codebooks = None
    bound_width = max(1, len(seed_rows) // 4)
    min_bound_width = max(1, len(seed_rows) // 8)
    for _ in range(rounds if seed_rows else 0):
        state = _replace_materialized(
            state, _assign_codes(state, prev_codebooks, codebooks, bound_width)
        )
        new_codebooks, failure_histogram = _update_centroids(
            state, codebooks, bound_width
        )
        if prev_codebooks is not None:
            bound_width = bounds.choose_bound_width(failure_histogram, min_bound_width)
        prev_codebooks = codebooks
        codebooks = new_codebooks
    passthrough_cols = (col("rest")[name].alias(name) for name in passthrough_names)
    codes = _assign_codes(state, prev_codebooks, codebooks, bound_width).select(
        "vec_id", *passthrough_cols, "code", "error"
    )
    return CompressedVectors(_replace_materialized(state, codes), codebooks, scale)


def _quantize_vectors(
    vectors: DataFrame, passthrough_names: list[str], parts: int, scale: int
) -> tuple[DataFrame, int]:
    """Return the valid rows, materialized with their quantized vectors in ``steps``, and the subvector dimension."""
    quantized = transform(
        "embedding", lambda value: floor(value.cast("double") * scale).try_cast("int")
    )
    valid_df = vectors.filter(
        forall("embedding", lambda value: F.abs(value) < math.inf)
    )
    passthrough = struct("vec_id", *map(quoted, passthrough_names)).alias("rest")
    max_abs = greatest(
        array_max("steps").cast("long"), -array_min("steps").cast("long")
    )
    quantized_df, metrics = materialize_with_metrics(
        valid_df.select(
            col("vec_id").cast("long"), passthrough, quantized.alias("steps")
        ),
        longest=coalesce(F.max(size("steps")), lit(0)),
        highest=coalesce(
            F.max(when(exists("steps", isnull), 2**31).otherwise(max_abs)), lit(0)
        ),
    )
    subvector_dim = max(1, math.ceil(metrics["longest"] / parts))
    if parts * subvector_dim * (2 * metrics["highest"]) ** 2 >= 2**63:
        raise ValueError(
            f"components of {metrics['highest'] / scale:g} are too large for the scale {scale}"
        )
    return quantized_df, subvector_dim


def _replace_materialized(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    materialized = materialize(new_df)
    release(old_df)
    return materialized


def _assign_codes(
    state: DataFrame,
    prev_codebooks: np.ndarray | None,
    codebooks: np.ndarray,
    bound_width: int,
) -> DataFrame:
    """Compute each row's ``code``, ``error`` and new bounds. If ``prev_codebooks`` is None, no bounds exist yet."""
    broadcast_codebooks = state.sparkSession.sparkContext.broadcast(
        (prev_codebooks, codebooks)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, subvector_dim = broadcast_codebooks.value[1].shape
        return (
            _assign_batch_codes(batch, *broadcast_codebooks.value, bound_width)
            for batch in _split_batches(batches, parts * subvector_dim)
        )

    input_df = state.drop("code", "error", "failed")
    return map_batches(
        input_df,
        encode_batches,
        StructType([*input_df.schema[:3], *StructType.fromDDL(_ASSIGNMENT_SCHEMA)]),
    )


def _assign_batch_codes(
    batch: pa.RecordBatch,
    prev_codebooks: np.ndarray | None,
    codebooks: np.ndarray,
    bound_width: int,
) -> pa.RecordBatch:
    subvectors = _split_subvectors(batch["steps"], len(codebooks), codebooks.shape[2])
    if prev_codebooks is None:
        new_bounds = [
            bounds.search_codebook(points, codebook, bound_width)
            for points, codebook in zip(subvectors, codebooks)
        ]
        failure_counts = np.full(subvectors.shape[:2], bound_width)
    else:
        bound_arrays = _from_binary(batch["closest"], np.uint8), _from_binary(
            batch["lower"], np.float16
        ).astype(float)
        bound_arrays = (
            values.reshape(len(batch), len(subvectors), -1).swapaxes(0, 1)
            for values in bound_arrays
        )
        prev_bounds = (
            bounds.Bounds(*fields).narrowed(bound_width)
            for fields in zip(*bound_arrays)
        )
        new_bounds, failure_counts = zip(
            *map(bounds.follow, subvectors, prev_bounds, prev_codebooks, codebooks)
        )

    closest, lower = (np.stack(values, axis=1) for values in zip(*new_bounds))
    errors = bounds.squared_distances(
        subvectors.swapaxes(0, 1),
        codebooks[np.arange(len(subvectors)), closest[:, :, 0]],
    )
    new_columns = {
        "code": _to_binary(closest[:, :, 0].astype(np.uint8)),
        "error": errors.sum(axis=1),
        "closest": _to_binary(closest.astype(np.uint8)),
        "lower": _to_binary(bounds.to_half_precision(lower)),
        "failed": _to_binary(np.stack(failure_counts, axis=1).astype(np.uint8)),
    }
    return pa.record_batch(
        {**dict(zip(batch.column_names[:3], batch.columns)), **new_columns}
    )


def _update_centroids(
    state: DataFrame, codebooks: np.ndarray, bound_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codebooks updated to their cluster means and a histogram of failed bounds per subvector."""
    parts, entries, subvector_dim = codebooks.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Accumulate each centroid's component sums, followed by its subvector counts by number of failed bounds."""
        sums = np.zeros((parts, entries, subvector_dim + bound_width + 1), np.int64)
        for batch in _split_batches(batches, parts * subvector_dim):
            assignments = np.arange(parts), _from_binary(batch["code"], np.uint8)
            np.add.at(
                sums[:, :, :subvector_dim],
                assignments,
                _split_subvectors(batch["steps"], parts, subvector_dim).swapaxes(0, 1),
            )
            np.add.at(
                sums[:, :, subvector_dim:],
                (*assignments, _from_binary(batch["failed"], np.uint8)),
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})

    partial_sums = map_batches(
        state.select("steps", "code", "failed"),
        compute_partial_sums,
        "cell long, total long",
    )
    flat_indices, totals = partial_sums.groupBy("cell").sum("total").toArrow().columns
    sums = np.zeros((parts, entries, subvector_dim + bound_width + 1), np.int64)
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    counts = sums[:, :, subvector_dim:].sum(axis=2, keepdims=True)
    new_codebooks = np.where(
        counts > 0, sums[:, :, :subvector_dim] // np.maximum(counts, 1), codebooks
    )
    return new_codebooks, sums[:, :, subvector_dim:].sum(axis=(0, 1))


def _split_batches(
    batches: Iterator[pa.RecordBatch], vector_dim: int
) -> Iterator[pa.RecordBatch]:
    batch_size = _COMPONENTS_PER_BATCH // vector_dim + 1
    return (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


def _split_subvectors(
    vectors: pa.ListArray, parts: int, subvector_dim: int
) -> np.ndarray:
    """Zero-pad and split the vectors into an array of shape ``(parts, rows, subvector_dim)``."""
    padded = np.zeros((len(vectors), parts * subvector_dim), np.int64)
    padded[
        np.arange(parts * subvector_dim) < vectors.value_lengths().to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    return padded.reshape(len(vectors), parts, subvector_dim).swapaxes(0, 1)


def _to_binary(values: np.ndarray) -> pa.Array:
    data = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(
        pa.binary(len(data) // len(values)), len(values), [None, data]
    ).cast(pa.binary())


def _from_binary(values: pa.Array, dtype: type) -> np.ndarray:
    return utf8_bytes(values)[0].view(dtype).reshape(len(values), -1)
