"""Detect potentially duplicated hashes with a pair of Bloom filters, without shuffling the hashes."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from locusrank.llm.hashing import mix64
from locusrank.llm.workers import map_batches, map_column
from locusrank.plans.joins import union_all
from locusrank.plans.scratch import materialize, release

BITS_PER_HASH = 12
_BITS_PER_PROBE = 5
_SEGMENT_WORDS = 1 << 12


class DuplicateBloomFilters:
    """Two blocked Bloom filters: ``once`` holds the bits of every hash added, ``twice`` the bits set more than once.

    ``twice`` therefore matches every duplicate hash, plus a few false positives. Each hash maps to one 64-bit word.
    """

    def __init__(self, words: int) -> None:
        self.once = np.zeros(words, np.uint64)
        self.twice = np.zeros(words, np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        hashes, counts = np.unique(hashes, return_counts=True)
        indices, once = _compute_probes(hashes, len(self.once))
        twice = once * (counts > 1)
        while len(indices):
            _, first = np.unique(indices, return_index=True)
            self.merge(once[first], twice[first], indices[first])
            indices, once, twice = (
                np.delete(values, first) for values in (indices, once, twice)
            )

    def merge(
        self,
        once: np.ndarray,
        twice: np.ndarray,
        indices: np.ndarray | slice = slice(None),
    ) -> None:
        """Merge in the words of another filter pair. The result is independent of merge order."""
        self.twice[indices] |= twice | (self.once[indices] & once)
        self.once[indices] |= once


def find_duplicate_candidates(
    df: DataFrame, hash_col: Column, row_count: int, max_bytes: int
) -> DataFrame:
    """Materialize and return all rows with a duplicate 64-bit ``hash_col``, with a false positive rate of about 1%.

    Filters are sized from ``row_count``, up to ``max_bytes`` each, and only ``twice`` is collected and broadcast.
    Larger inputs are filtered in multiple passes, one per hash range. In that case rows are first sorted by hash within
    each partition and materialized, so each pass can skip most data outside its range.
    """
    num_segments = row_count * BITS_PER_HASH // (64 * _SEGMENT_WORDS) + 1
    num_passes = math.ceil(num_segments / max(1, max_bytes // (8 * _SEGMENT_WORDS)))
    if num_passes == 1:
        return _apply_bloom_filter(df, hash_col, num_segments)
    sorted_df = materialize(
        df.withColumn("_hash", hash_col).sortWithinPartitions("_hash")
    )
    boundaries = [
        (index << 64) // num_passes - (1 << 63) for index in range(num_passes + 1)
    ]
    ranges = (
        sorted_df.filter(col("_hash").between(low, high - 1))
        for low, high in pairwise(boundaries)
    )
    candidates = union_all(
        _apply_bloom_filter(part, col("_hash"), math.ceil(num_segments / num_passes))
        for part in ranges
    )
    release(sorted_df)
    return candidates.drop("_hash")


def _apply_bloom_filter(
    df: DataFrame, hash_col: Column, num_segments: int
) -> DataFrame:
    sc = df.sparkSession.sparkContext

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = DuplicateBloomFilters(num_segments * _SEGMENT_WORDS)
        for batch in batches:
            filters.add(batch[0].to_numpy().view(np.uint64))
        segments = zip(
            np.split(filters.once, num_segments), np.split(filters.twice, num_segments)
        )
        for index, (once, twice) in enumerate(segments):
            yield pa.record_batch(
                {
                    "segment": [index],
                    "once": [once.tobytes()],
                    "twice": [twice.tobytes()],
                }
            )

    # Each partition emits full-size filters, so coalesce to just enough partitions to keep the cores busy.
    hashes_df = df.select(hash_col).coalesce(sc.defaultParallelism)
    partial_filters = map_batches(
        hashes_df, build_filters, "segment long, once binary, twice binary"
    )
    merged = map_batches(
        partial_filters.repartition("segment"),
        _merge_segments,
        "segment long, twice binary",
    )
    twice = sc.broadcast(
        np.frombuffer(b"".join(part for _, part in sorted(merged.collect())), np.uint64)
    )

    def probe_filter(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes in batches:
            indices, masks = _compute_probes(
                hashes.to_numpy().view(np.uint64), len(twice.value)
            )
            yield pa.array(twice.value[indices] & masks == masks)

    candidates = materialize(df.filter(map_column(hash_col, probe_filter, "boolean")))
    twice.destroy()
    return candidates


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, DuplicateBloomFilters] = {}
    for batch in batches:
        for segment, once, twice in zip(
            batch["segment"].to_pylist(), batch["once"], batch["twice"]
        ):
            filters = merged.get(segment) or merged.setdefault(
                segment, DuplicateBloomFilters(_SEGMENT_WORDS)
            )
            filters.merge(
                np.frombuffer(once.as_py(), np.uint64),
                np.frombuffer(twice.as_py(), np.uint64),
            )
    for segment, filters in merged.items():
        yield pa.record_batch(
            {"segment": [segment], "twice": [filters.twice.tobytes()]}
        )


def _compute_probes(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and its bitmask within that word."""
    positions = (
        mix64(hashes)[:, None] >> np.arange(0, 6 * _BITS_PER_PROBE, 6, dtype=np.uint64)
    ) & 63
    return (hashes % words).view(np.int64), np.bitwise_or.reduce(
        np.uint64(1) << positions, axis=1
    )
