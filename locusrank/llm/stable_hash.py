"""Euclidean p-stable locality-sensitive hashing (LSH) of unit vectors (Datar, Immorlica, Indyk and Mirrokni, 2004).

Each hash table uses several Gaussian projections, each offset and quantized to a grid, so nearby vectors are likely to
collide in at least one table. Bucket entries hold only the vector's id and a 16-byte *sketch* (the sign bits of
additional projections), which is used to prefilter buckets for candidate pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct, xxhash64

from locusrank.llm.cosines import unit_vectors
from locusrank.llm.hashing import binomial_upper_bound, mix64, generate_random_uint64
from locusrank.llm.workers import map_batches
from locusrank.plans.joins import union_all
from locusrank.plans.scratch import materialize

# An entry is about 25 bytes, so each pass shuffles at most 600 bytes per vector.
TABLES_PER_PASS = 24
_GRID_IN_RADII = 4
_BUCKET_ROWS = 256
_SKETCH_BITS = 128
_SKETCH_HALVES = ("low", "high")
# Fraction of the false-negative budget allocated to the sketch prefilter. The hash tables get the rest.
_SKETCH_SHARE = 0.1
_LARGEST_SCREENED_BUCKET = 16384
_STRIP_ROWS = 32
_PROJECTIONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class StableHash:
    """An LSH family of ``tables`` hash functions, each combining ``projections`` projections quantized by ``width``.

    A pair is a candidate if the Hamming distance between its sketches is at most ``sketch_radius``.
    """

    tables: int
    projections: int
    width: float
    sketch_radius: int

    @classmethod
    def planned(cls, threshold: float, recall: float, n_rows: int) -> "StableHash":
        """Choose enough projections to keep buckets small for ``n_rows`` unrelated vectors, and tables for ``recall``."""
        radius = max(math.sqrt(2 - 2 * threshold), 1e-6)
        width = _GRID_IN_RADII * radius
        p_far, p_near = (
            _collision_probability(width / distance)
            for distance in (math.sqrt(2), radius)
        )
        n_projections = max(
            1, math.ceil(math.log(_BUCKET_ROWS / max(n_rows, 1), p_far))
        )
        n_tables = math.ceil(
            math.log((1 - _SKETCH_SHARE) * (1 - recall), 1 - p_near**n_projections)
        )
        sketch_radius = binomial_upper_bound(
            _SKETCH_BITS, math.acos(threshold) / math.pi, _SKETCH_SHARE * (1 - recall)
        )
        return cls(n_tables, n_projections, width, sketch_radius)

    def buckets(
        self, unit_vecs: np.ndarray, stop: int | None = None, start: int = 0
    ) -> np.ndarray:
        """Return each unit vector's bucket in tables ``start`` to ``stop`` (exclusive), by default in all tables."""
        directions, offsets, salts = _generate_projections(
            unit_vecs.shape[1], self.tables * self.projections
        )
        selected = slice(
            start * self.projections,
            (self.tables if stop is None else stop) * self.projections,
        )
        cells = np.floor(
            unit_vecs @ directions[selected].T / self.width + offsets[selected]
        ).astype(np.int64)
        return (
            mix64(cells.view(np.uint64) + salts[selected])
            .reshape(len(unit_vecs), -1, self.projections)
            .sum(axis=2)
        )


def sketches(unit_vecs: np.ndarray) -> np.ndarray:
    """Return each vector's SimHash sketch as two 64-bit words. Each bit of a pair differs with probability angle/pi."""
    return np.packbits(
        unit_vecs @ _generate_projections(unit_vecs.shape[1], _SKETCH_BITS, seed=1)[0].T
        > 0,
        axis=1,
    ).view(np.uint64)


def find_candidate_buckets(vectors: DataFrame, lsh: StableHash) -> DataFrame:
    """Return each item's candidate buckets, given materialized rows of ``item``, ``space`` and ``vector``.

    ``places`` lists the (``table``, ``bucket``) pairs where the item may have a near neighbour. Few entries pass the
    prefilter, and items with none are omitted. Entries are range-partitioned by bucket and sketch, which splits skewed
    buckets across partitions. All entries of a split bucket bypass the prefilter.

    Larger inputs need more hash tables. Tables are processed in passes, each materialized before the next starts, so
    disk usage at any one time stays proportional to the number of vectors.
    """
    passes = np.array_split(
        np.arange(lsh.tables, dtype=np.int32), math.ceil(lsh.tables / TABLES_PER_PASS)
    )
    candidates_df = union_all(
        materialize(_get_candidate_entries(vectors, lsh, table_ids))
        for table_ids in passes
    )
    return candidates_df.groupBy("item").agg(
        sort_array(collect_list(struct("table", "bucket"))).alias("places")
    )


def _get_candidate_entries(
    vectors: DataFrame, lsh: StableHash, table_ids: np.ndarray
) -> DataFrame:
    """Return the bucket entries that pass the sketch prefilter. ``table_ids`` must be consecutive."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = _PROJECTIONS_PER_BATCH // (len(table_ids) * lsh.projections) + 1
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for rows in (batch.filter(dims == dim) for dim in np.unique(dims)):
                yield from (
                    _build_bucket_entries(rows.slice(start, step), lsh, table_ids)
                    for start in range(0, len(rows), step)
                )

    input_df = vectors.select("item", xxhash64("space").alias("space"), "vector")
    entries_df = map_batches(
        input_df, hash_batches, "item long, table int, bucket long, low long, high long"
    )
    sorted_df = entries_df.repartitionByRange(
        "bucket", "low", "item"
    ).sortWithinPartitions("bucket", "low")
    return map_batches(
        sorted_df,
        lambda batches: _prefilter_batches(batches, lsh.sketch_radius),
        entries_df.schema.toDDL(),
    )


def _build_bucket_entries(
    rows: pa.RecordBatch, lsh: StableHash, table_ids: np.ndarray
) -> pa.RecordBatch:
    unit_vecs = unit_vectors(rows["vector"])
    buckets = mix64(
        lsh.buckets(unit_vecs, table_ids[-1] + 1, table_ids[0])
        + rows["space"].to_numpy().view(np.uint64)[:, None]
    )
    sketch_halves = sketches(unit_vecs).view(np.int64).T
    return pa.record_batch(
        {
            "item": np.repeat(rows["item"].to_numpy(), len(table_ids)),
            "table": np.tile(table_ids, len(rows)),
            "bucket": buckets.view(np.int64).ravel(),
            **{
                name: np.repeat(half, len(table_ids))
                for name, half in zip(_SKETCH_HALVES, sketch_halves)
            },
        }
    )


def _prefilter_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Filter sorted entries by sketch distance, buffering each batch's last bucket until the next batch.

    Buckets that may be incomplete, either at a partition boundary or too large to buffer, pass through unfiltered.
    """
    pending, split_bucket = [], None
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        buckets = rows["bucket"].to_numpy()
        split_bucket = buckets[0] if split_bucket is None else split_bucket
        cutoff = np.searchsorted(buckets, buckets[-1])
        yield rows[:cutoff].filter(
            _has_near_neighbour(rows[:cutoff], radius)
            | (buckets[:cutoff] == split_bucket)
        )
        pending = [rows[cutoff:]]
        if len(rows) - cutoff > _LARGEST_SCREENED_BUCKET:
            split_bucket = buckets[-1]
            yield pending.pop()
    yield from pending


def _has_near_neighbour(rows: pa.RecordBatch, radius: int) -> np.ndarray:
    """Flag rows whose sketch is within ``radius`` of another in the same bucket, and all rows of oversized buckets.

    Each row is first compared with the next few, which resolves small buckets and cluster members. Unmatched rows are
    then compared with the rest of their bucket, once per pair, in cache-sized blocks.
    """
    low, high = (rows[half].to_numpy().view(np.uint64) for half in _SKETCH_HALVES)

    def is_within_radius(
        left: np.ndarray | slice, right: np.ndarray | slice
    ) -> np.ndarray:
        return (
            np.bitwise_count(low[left] ^ low[right])
            + np.bitwise_count(high[left] ^ high[right])
            <= radius
        )

    buckets = rows["bucket"].to_numpy()
    matched = np.zeros(len(rows), bool)
    for lag in range(1, _STRIP_ROWS):
        later, earlier = slice(lag, None), slice(-lag)
        is_close = (buckets[later] == buckets[earlier]) & is_within_radius(
            later, earlier
        )
        matched[later] |= is_close
        matched[earlier] |= is_close

    _, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
    matched |= np.repeat(sizes > _LARGEST_SCREENED_BUCKET, sizes)
    for start, stop in np.column_stack([starts, starts + sizes])[sizes > _STRIP_ROWS]:
        unmatched_first = start + np.argsort(matched[start:stop], kind="stable")
        for offset in range(0, np.count_nonzero(~matched[start:stop]), _STRIP_ROWS):
            block = unmatched_first[offset : offset + _STRIP_ROWS]
            remaining = unmatched_first[offset:]
            is_close = is_within_radius(block[:, None], remaining)
            if np.count_nonzero(is_close) > len(block):
                np.fill_diagonal(is_close, False)
                matched[block[is_close.any(axis=1)]] = matched[
                    remaining[is_close.any(axis=0)]
                ] = True
    return matched


@lru_cache(16)
def _generate_projections(
    length: int, count: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the directions, grid offsets and hash salts for ``count`` random projections."""
    rng = np.random.default_rng([length, seed])
    return (
        rng.standard_normal((count, length)),
        rng.random(count),
        generate_random_uint64([length], count)[0],
    )


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide under one projection. ``ratio`` is grid width / distance."""
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )
