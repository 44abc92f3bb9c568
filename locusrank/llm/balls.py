"""Leader clustering of vectors into bounding balls, so that their pairs are compared at most once.

A *ball* is a set of vectors with a leader and a radius, the maximum angle between the leader and any member. Angles
satisfy the triangle inequality. If the angle between two leaders plus both radii is within the threshold angle, every
pair across the two balls is linked and only needs to be counted. If that angle minus both radii exceeds the threshold
angle, no pair is linked. Only the remaining ball pairs are compared, once each, regardless of how many buckets they
share. An unclustered vector is treated as a singleton ball with radius 0.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from locusrank.llm import cosines, tiles
from locusrank.llm.workers import map_column
from locusrank.plans.joins import join_group_columns, broadcast_if_small, lookup
from locusrank.plans.scratch import materialize, materialize_with_count

# Smaller clusters are cheaper to compare bucket by bucket. This affects only how links are found, not the result.
LEAST_MEMBERS = 16
_MERGING_LEVELS = 3
# Safety margin around the threshold, larger than the error in an angle computed from a rounded cosine.
_MARGIN = 1e-6
_ROW_BYTES = 128


def assign_cluster_leaders(
    candidates: DataFrame, threshold: float, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the ``leader`` of each clustered ``item``, and the number of clustered items.

    Each vector is clustered within its first bucket that has collisions. A cluster spanning multiple blocks or buckets
    gets multiple leaders, so these are merged iteratively, each time using their next bucket and half the angle.
    """
    angle = math.acos(threshold)
    is_leader = col("item") == col("leader")
    assignments, count = materialize_with_count(
        _cluster_blocks(candidates, 0, angle, LEAST_MEMBERS, block_rows)
    )
    for level in range(1, _MERGING_LEVELS + 1):
        if count <= block_rows**level:
            break
        leaders = candidates.join(assignments.filter(is_leader), "item", "semi")
        merges = materialize(
            _cluster_blocks(leaders, level, angle / 2**level, 2, block_rows)
        )
        remapped = lookup(
            assignments, merges.toDF("leader", "onward"), "leader", "left"
        )
        assignments = materialize(
            remapped.select("item", coalesce("onward", "leader").alias("leader"))
        )
    return assignments, count


def compute_cluster_links(
    candidates: DataFrame, assignments: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Compute the gains (``cosines.GAINS_SCHEMA``) from all links with at least one clustered endpoint."""
    angle = math.acos(threshold)
    members = materialize(_assign_balls(candidates, assignments, angle))
    ball_pairs, count = materialize_with_count(
        _find_candidate_ball_pairs(members, candidates, angle, block_rows).distinct()
    )
    is_self_pair = col("host") == col("guest")

    def orient_pair(own: str, other: str, side: int) -> Column:
        side = when(is_self_pair, tiles.PEER).otherwise(side).alias("side")
        return struct(col(own).alias("own"), col(other).alias("other"), side)

    directions = array_distinct(
        array(
            orient_pair("host", "guest", tiles.HOME),
            orient_pair("guest", "host", tiles.GUEST),
        )
    )
    directed_pairs = ball_pairs.select(
        col("host.ball").alias("host"), "settled", inline(directions)
    )
    size = 2 * _ROW_BYTES * count
    to_compare = broadcast_if_small(
        directed_pairs.filter("NOT settled")
        .select("own.ball", "host", "side")
        .distinct(),
        size,
    )
    tile_rows = lookup(
        members.select("ball", "item", "node", "copies", "vector"), to_compare, "ball"
    )
    compared = tiles.map_tiles(
        tiles.replicate_to_tiles(tile_rows, "item", lit(1), block_rows),
        lambda tile: cosines.aggregate_gains(
            tile, *cosines.find_close_pairs(tile, threshold)
        ),
        cosines.GAINS_SCHEMA,
    )
    return compared.union(
        _count_guaranteed_links(members, directed_pairs.filter("settled"), size)
    )


def _cluster_blocks(
    df: DataFrame, level: int, angle: float, min_size: int, block_rows: int
) -> DataFrame:
    bucket = struct(
        "space", col("places")[lit(level) % F.size("places")].alias("place")
    )
    blocks = tiles.assign_blocks(
        df.select("item", "vector", xxhash64(bucket).alias("host")), "item", block_rows
    )
    return tiles.map_tiles(
        blocks,
        lambda block: _cluster_greedily(block, angle, min_size),
        "item long, leader long",
    )


def _cluster_greedily(
    block: pa.RecordBatch, angle: float, min_size: int
) -> pa.RecordBatch | None:
    """Repeatedly pick the most central remaining vector as the leader of those within ``angle`` of it."""
    if len(block) < min_size:
        return None
    vectors = cosines.unit_vectors(block["vector"])
    leaders = np.full(len(block), -1)
    remaining = np.lexsort([block["item"].to_numpy(), -vectors @ vectors.sum(axis=0)])
    while len(remaining) >= min_size:
        is_near = (vectors[remaining] @ vectors[remaining[0]] >= math.cos(angle)) | (
            remaining == remaining[0]
        )
        if np.count_nonzero(is_near) >= min_size:
            leaders[remaining[is_near]] = remaining[0]
        remaining = remaining[~is_near]
    items = block["item"].to_numpy()
    is_assigned = leaders >= 0
    return pa.record_batch(
        {"item": items[is_assigned], "leader": items[leaders[is_assigned]]}
    )


def _assign_balls(
    candidates: DataFrame, assignments: DataFrame, angle: float
) -> DataFrame:
    """Add each vector's ``leader``, its ``angle`` to the leader, its ``ball`` and a ``clustered`` flag.

    Each leader has an inner and an outer ball. The inner radius is small enough that all its members are linked.
    """

    def compute_angles(batches: Iterator[pa.StructArray]) -> Iterator[pa.Array]:
        for pairs in batches:
            lengths = pairs.field(0).value_lengths().to_numpy()
            chords = np.zeros(len(pairs))
            for length in np.unique(lengths):
                vectors, leader_vectors = map(
                    cosines.unit_vectors, pairs.filter(lengths == length).flatten()
                )
                chords[lengths == length] = np.linalg.norm(
                    vectors - leader_vectors, axis=1
                )
            yield pa.array(2 * np.arcsin(np.minimum(chords / 2, 1)))

    centres = _select_centres(
        candidates.join(assignments.filter("item = leader"), "item", "semi")
    )
    clustered = join_group_columns(
        candidates.join(assignments, "item"), centres, "leader"
    )
    clustered = clustered.withColumn(
        "angle", map_column(struct("vector", "centre"), compute_angles, "double")
    ).drop("centre")
    singletons = candidates.join(assignments, "item", "anti").withColumns(
        {"leader": col("item"), "angle": lit(0.0)}
    )
    members = clustered.withColumn("clustered", lit(True)).unionByName(
        singletons.withColumn("clustered", lit(False))
    )
    return members.withColumn(
        "ball",
        2 * col("leader") + (2 * col("angle") > angle - 2 * _MARGIN).cast("long"),
    )


def _select_centres(leaders: DataFrame) -> DataFrame:
    return leaders.select(col("item").alias("leader"), col("vector").alias("centre"))


def _find_candidate_ball_pairs(
    members: DataFrame, candidates: DataFrame, angle: float, block_rows: int
) -> DataFrame:
    """Find the (``host``, ``guest``) ball pairs that share a bucket and may be linked.

    ``settled`` marks pairs whose links are guaranteed by the bounds. Each ball is sent to a bucket as a single row with
    its leader's vector. Only balls that belong to a cluster can be hosts.
    """
    aggregates = (
        F.max("angle").alias("radius"),
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
    )
    balls = join_group_columns(
        members.groupBy("ball", "leader").agg(*aggregates),
        _select_centres(candidates),
        "leader",
    ).drop("leader")
    buckets = members.select(
        "ball", "clustered", "space", explode("places").alias("place")
    )
    buckets = materialize(
        buckets.select(
            "ball", "clustered", xxhash64("space", "place").alias("host")
        ).distinct()
    )
    hosts = buckets.filter("clustered").withColumn("side", lit(tiles.HOME))
    guests = lookup(
        buckets, hosts.select("host").distinct(), "host", "semi"
    ).withColumn("side", lit(tiles.GUEST))
    tile_rows = tiles.replicate_to_tiles(
        hosts.union(guests), "ball", lit(1), block_rows
    )
    ball_type = "struct<copies long, ball long, node long>"
    schema = f"host {ball_type}, guest {ball_type}, settled boolean"
    return tiles.map_tiles(
        join_group_columns(tile_rows, balls, "ball"),
        lambda tile: _find_ball_pairs_in_tile(tile, angle),
        schema,
    )


def _find_ball_pairs_in_tile(tile: pa.RecordBatch, angle: float) -> pa.RecordBatch:
    """Find the candidate ball pairs in one tile. If both balls are clustered, the one with more rows is the host."""
    centres, (hosts, guests, _) = cosines.unit_vectors(
        tile["centre"]
    ), tiles.get_tile_pairs(tile)
    radii, copies, balls = (
        tile[name].to_numpy() for name in ("radius", "copies", "ball")
    )
    distances = np.arccos((centres[hosts] @ centres[guests].T).clip(-1, 1))
    radius_sums = radii[hosts, None] + radii[guests]
    size_diff = copies[hosts, None] - copies[guests]
    eligible = (size_diff > 0) | (
        (size_diff == 0) & (balls[hosts, None] >= balls[guests])
    )
    eligible |= ~tile["clustered"].to_numpy(zero_copy_only=False)[guests]
    host_idx, guest_idx = np.nonzero(
        eligible & (distances - radius_sums <= angle + _MARGIN)
    )
    ball_structs = tile.select(["copies", "ball", "node"]).to_struct_array()
    settled = (distances + radius_sums)[host_idx, guest_idx] <= angle - _MARGIN
    host = ball_structs.take(hosts[host_idx])
    guest = ball_structs.take(guests[guest_idx])
    return pa.record_batch({"host": host, "guest": guest, "settled": settled})


def _count_guaranteed_links(
    members: DataFrame, settled: DataFrame, size: int
) -> DataFrame:
    """Compute the gains from fully linked ball pairs without comparing their vectors.

    Each member links to all rows of the paired balls, and each pair adds an edge between the two balls' nodes.
    """
    per_ball = settled.groupBy("own.ball").agg(
        F.sum("other.copies").alias("met"),
        F.min("other.node").alias("root"),
        bool_or(col("side") == tiles.PEER).alias("meets_itself"),
    )
    link_count = col("met") - when(col("meets_itself"), col("copies")).otherwise(0)
    member_counts = lookup(members, broadcast_if_small(per_ball, size), "ball").select(
        "item", "node", "root", link_count
    )
    return member_counts.union(
        settled.select(lit(None), "own.node", "other.node", lit(0))
    )
