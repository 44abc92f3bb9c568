"""Near-duplicate detection for embeddings, using Euclidean p-stable LSH and exact cosine similarity.

1. Identical vectors are deduplicated into one *item*.
2. For unit vectors, high cosine similarity means small distance, so similar items tend to share a bucket in one of
   several hash tables (:mod:`.stable_hash`). Only *candidates*, which may have a match in some bucket, are passed on
   with their vectors.
3. Candidates in a cluster are assigned to leaders. Their links are resolved by the triangle inequality where possible,
   and otherwise by a single comparison (:mod:`.balls`).
4. The remaining candidates are compared within their buckets. A pair counts only in the first table where it collides.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    exists,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from locusrank.llm import balls, cosines, tiles
from locusrank.llm.components import connected_components
from locusrank.llm.stable_hash import StableHash, find_candidate_buckets
from locusrank.plans.joins import lookup
from locusrank.plans.scratch import freeing_shuffles, materialize, temporary_tables


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.9999,
    block_rows: int = 1024,
) -> DataFrame:
    """Link and group rows that have the same label and a cosine similarity of at least ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label``. Returns, for every input row, ``vec_id``, ``n_links`` (the number
    of other rows directly linked to it), ``component_id`` (the smallest id in its connected component) and ``kept``
    (whether that id is its own). Pairs below the threshold are never linked. A pair exactly at the threshold is found
    with probability ``recall`` regardless of input size, and more similar pairs with higher probability.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or contains null or
    non-finite values. Vectors of different dimensions are never linked, and their cost in the hash tables does not
    depend on dimension. Duplicate rows are linked like any identical vectors, empty input gives empty output, and
    other columns are ignored. Each task compares blocks of at most about ``block_rows`` vectors.
    """
    with freeing_shuffles(vectors.sparkSession), temporary_tables() as keep:
        fingerprinted = keep(materialize(_add_fingerprints(vectors)))
        items = keep(materialize(_deduplicate_vectors(fingerprinted)))
        max_space_size = items.groupBy("space").count().agg(F.max("count")).first()[0]
        hash_family = StableHash.planned(threshold, recall, max_space_size or 0)
        links = keep(
            materialize(
                _find_links(
                    items.drop("fingerprint"), hash_family, threshold, block_rows
                )
            )
        )

    link_counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    item_stats = lookup(
        items.select("fingerprint", "item", "node", "copies"),
        link_counts,
        "item",
        "left",
    )
    item_stats = lookup(
        item_stats, connected_components(links.select("node", "root")), "node", "left"
    )
    component_id = coalesce("component", "node", "vec_id")
    return lookup(
        fingerprinted.select("vec_id", "fingerprint"), item_stats, "fingerprint", "left"
    ).select(
        "vec_id",
        (coalesce("copies", lit(1)) - 1 + coalesce("links", lit(0))).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _add_fingerprints(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` and the deduplication key ``fingerprint`` (null if a row cannot be linked)."""
    vector = col("embedding")
    is_finite_nonzero = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull() & is_finite_nonzero
    return vectors.select(
        col("vec_id").cast("long"),
        to_json(struct("label", size(vector))).alias("space"),
        when(is_valid, unhex(sha2(to_json(struct("label", vector)), 256))).alias(
            "fingerprint"
        ),
        vector.alias("vector"),
    )


def _deduplicate_vectors(fingerprinted: DataFrame) -> DataFrame:
    return (
        fingerprinted.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint", "space")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            any_value("vector").alias("vector"),
        )
        .withColumn("item", monotonically_increasing_id())
    )


def _find_links(
    items: DataFrame, hash_family: StableHash, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``cosines.GAINS_SCHEMA`` rows that together count every link exactly once."""

    def find_bucket_links(unclustered: DataFrame) -> DataFrame:
        entries = unclustered.select(
            "item", "node", "copies", "vector", "space", inline("places")
        )
        keyed_entries = entries.withColumns(
            {"host": xxhash64("space", "table", "bucket"), "side": lit(tiles.PEER)}
        )
        tiled_entries = tiles.replicate_to_tiles(
            keyed_entries.drop("space", "bucket"), "item", lit(1), block_rows
        )
        return tiles.map_tiles(
            tiled_entries,
            lambda tile: _find_new_links(tile, hash_family, threshold),
            cosines.GAINS_SCHEMA,
        )

    candidates = materialize(
        items.join(find_candidate_buckets(items, hash_family), "item")
    )
    leader_assignments, clustered = balls.assign_cluster_leaders(
        candidates, threshold, block_rows
    )
    if not clustered:
        return find_bucket_links(candidates)
    cluster_links = balls.compute_cluster_links(
        candidates, leader_assignments, threshold, block_rows
    )
    return find_bucket_links(candidates.join(leader_assignments, "item", "anti")).union(
        cluster_links
    )


def _find_new_links(
    tile: pa.RecordBatch, hash_family: StableHash, threshold: float
) -> pa.RecordBatch | None:
    """Aggregate the links not found in an earlier hash table. Earlier buckets are recomputed rather than shuffled."""
    left, right = cosines.find_close_pairs(tile, threshold)
    if len(left):
        for earlier_buckets in hash_family.buckets(
            cosines.unit_vectors(tile["vector"]), tile["table"][0].as_py()
        ).T:
            is_new = earlier_buckets[left] != earlier_buckets[right]
            if not is_new.any():
                return None
            left, right = left[is_new], right[is_new]
    return cosines.aggregate_gains(tile, left, right)
