"""Test product quantisation with adaptive distance bounds against brute-force k-means."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from locusrank.llm import bounds
from locusrank.llm.vector_codes import compress_vectors
from tests.llm.corpus import EMBEDDINGS, table
from tests.support import assert_same_rows


def reference_kmeans_step(
    subvectors: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all squared distances, each subvector's nearest centroid, and the updated codebook."""
    distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
    nearest = distances.argmin(axis=1)
    updated_codebook = codebook.copy()
    for cluster in set(nearest):
        updated_codebook[cluster] = (
            subvectors[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
        )
    return distances, nearest, updated_codebook


@pytest.mark.parametrize(
    "spread, width", [(2, 8), (100, 8), (100, 1), (100, 32), (10**8, 4)]
)
def test_lower_bounds_hold_and_preserve_assignments(spread, width):
    subvectors = np.random.default_rng(spread).integers(-spread, spread, (3000, 3))
    codebook = subvectors[:32]
    result = bounds.search_codebook(subvectors, codebook, width)
    for _ in range(8):
        distances, nearest, updated_codebook = reference_kmeans_step(
            subvectors, codebook
        )
        assert np.array_equal(result.closest[:, 0], nearest)
        for rank in range(result.closest.shape[1]):
            np.put_along_axis(distances, result.closest[:, [rank]], 2**62, axis=1)
            assert (
                bounds.to_half_precision(result.lower)[:, rank]
                <= np.sqrt(distances.min(axis=1))
            ).all()
        stored = bounds.Bounds(
            result.closest, bounds.to_half_precision(result.lower).astype(float)
        ).narrowed(width)
        (result, failed), codebook = (
            bounds.follow(subvectors, stored, codebook, updated_codebook),
            updated_codebook,
        )
        full_search_rate = (failed == width).mean()
        width = bounds.choose_bound_width(np.bincount(failed, minlength=width + 1), 1)
    assert full_search_rate < 0.25 or spread != 100 or width == 1


def test_bound_width_shrinks_to_useful_bounds():
    assert bounds.choose_bound_width(np.array([700, 200, 99, 1, 0, 500]), 1) == 3
    assert bounds.choose_bound_width(np.array([1000, 0, 0, 0, 0]), 2) == 2


def test_codes_errors_and_decoding_match_reference_kmeans(spark):
    matrix = np.random.default_rng(20).normal(0, 0.1, (600, 8)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = spark.createDataFrame(
        table(EMBEDDINGS, zip(range(600), matrix))
    ).repartition(3)
    compression = compress_vectors(vectors_df, parts=2, entries=16, rounds=4)

    codes, errors, decoded = [], 0, []
    for subvectors, learned in zip(
        np.hsplit(np.floor(256 * matrix).astype(np.int64), 2), compression.codebooks
    ):
        codebook = subvectors[:16]
        for _ in range(4):
            codebook = reference_kmeans_step(subvectors, codebook)[2]
        distances, nearest, _ = reference_kmeans_step(subvectors, codebook)
        assert np.array_equal(learned, codebook)
        codes = [*codes, nearest]
        errors = errors + distances.min(axis=1)
        decoded = [*decoded, codebook[nearest]]
    expected = zip(
        range(600),
        map(bytes, zip(*codes)),
        errors.tolist(),
        ((np.hstack(decoded) + 0.5) / 256).tolist(),
    )
    assert_same_rows(
        compression.codes.select("vec_id", "code", "error", compression.decoded()),
        expected,
    )


def test_handles_malformed_rows_small_input_and_column_name_collisions(spark):
    rows = [
        (None, [1, 1, 1]),
        *[(2, [-0.001, 0.5])] * 2,
        (3, []),
        (4, None),
        (5, [1, None]),
        (6, [np.inf]),
    ]
    vectors_df = spark.createDataFrame(table(EMBEDDINGS, rows)).drop("label")
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["code", "steps", "rest", "a.b"], lit("extra"))
    )
    compression = compress_vectors(vectors_df, parts=2)
    assert compression.codebooks[0].tolist() == [
        [-1, 128],
        [-1, 128],
        [0, 0],
        [256, 256],
    ]
    assert compression.codes.columns == [
        "vec_id",
        "steps",
        "rest",
        "a.b",
        "code",
        "error",
    ]
    expected = [(None, b"\3\3", 0), (2, b"\0\0", 0), (2, b"\0\0", 0), (3, b"\2\0", 0)]
    assert_same_rows(
        compression.codes.filter("steps = 'extra'").select("vec_id", "code", "error"),
        expected,
    )


@pytest.mark.parametrize("component", [8e6, 1e30])
def test_rejects_components_whose_errors_could_overflow(spark, component):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(
            spark.createDataFrame(pa.table({"vec_id": [1], "embedding": [[component]]}))
        )
