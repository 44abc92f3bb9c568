"""Near-duplicate text detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is indexed by the keys of its signature (:class:`NearDuplicateConfig`). Any two signatures within the
   Hamming radius share a key, so nodes with no shared key (the vast majority) need no further work.
3. *Hot* keys, caused by templates or popular texts, are not selective. Nodes with hot keys are paired on their rarest
   shingles instead (:mod:`.rare_shingles`), with no loss of recall.
4. Each node is compared with its *leaders*, the most central nodes it shares a key with. A leader's near duplicates
   form its *core*. A core is already connected, so its internal pairs are never compared, regardless of its size.
5. All remaining pairs of groups that share a key are compared in tiles: by Hamming distance, then on the full sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_intersect,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zip_with,
)

from locusrank.llm import tiles
from locusrank.llm.components import connected_components, find_local_roots
from locusrank.llm.rare_shingles import find_rarest_shingles
from locusrank.llm.signatures import NearDuplicateConfig
from locusrank.llm.workers import as_matrix, map_batches, map_column, map_texts
from locusrank.plans.joins import (
    join_group_columns,
    broadcast_if_small,
    fits_broadcast,
    lookup,
)
from locusrank.plans.products import multiply_out
from locusrank.plans.scratch import (
    compact_partitions,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    temporary_tables,
)
from locusrank.plans.sieve import BloomFilter
from locusrank.sources.schemas import quoted

BLOCK_SHINGLES = 1 << 19
# A key shared by more nodes than this is hot. This only affects how pairs are found, never the result.
HOT_KEY_THRESHOLD = 32
# Minimum cost of a tile member, in shingles. This also caps the number of members per block.
_MIN_WEIGHT = 512
_SHINGLES_PER_PRODUCT = 2048
# Estimated size of a row of a few ids in a broadcast hash table.
_ROW_BYTES = 128


def find_near_duplicate_texts(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents by the similarity of their word shingle sets, after ASCII lowercasing.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that is its own id). Every match is verified on the full sets of 64-bit shingle
    hashes, and no similar pair within the Hamming radius is missed. The similarity threshold is inclusive.

    Rows with a null id, null text or no words never match. Duplicate rows are preserved, and empty input gives empty
    output. If an id has several texts, each row gets the component of its own text, and the shared id may merge those
    components. Other columns are ignored. Each task holds about twice ``block_shingles`` shingles in memory at a time,
    or the sets of two very long texts, at eight bytes per word.
    """
    sketch = map_texts(
        "text",
        config.sketches,
        "n_shingles long, digest binary, signature array<short>",
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = texts.select("doc_id", sketch.alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    sketches = materialize(
        sketches.withColumn("digest", when(is_eligible, col("digest")))
    )
    node_aggs = F.min("doc_id").alias("node"), any_value("signature").alias("signature")
    nodes = materialize(sketches.filter(is_eligible).groupBy("digest").agg(*node_aggs))

    with temporary_tables() as keep:
        indexed = _find_shared_keys(nodes, config)
        indexed, counts = materialize_with_metrics(
            indexed, nodes=F.count("*"), in_crowds=count_if("crowded")
        )
        size_bytes = _ROW_BYTES * counts["nodes"]
        shingle_sets = materialize(
            _build_shingle_sets(texts.toDF("node", "text"), indexed, size_bytes, config)
        )
        entries = _build_signature_entries(indexed)
        if counts["in_crowds"]:
            entries = entries.union(
                find_rarest_shingles(shingle_sets.filter("crowded"), config.percent)
            )
        index = _with_leaders(entries)
        members = materialize(
            compact_partitions(
                _assign_groups(shingle_sets, index, size_bytes, config), size_bytes
            )
        )
        tile_edges = _compare_tiles(
            shingle_sets,
            _assign_host_groups(members, index, size_bytes),
            config,
            block_shingles,
        )
        edges = (
            members.filter("group.core")
            .select("node", "group.leader")
            .union(tile_edges)
        )
        components = broadcast_if_small(keep(connected_components(edges)), size_bytes)

    node_components = lookup(nodes.select("digest", "node"), components, "node", "left")
    component = coalesce("component", "node", "doc_id")
    return lookup(
        sketches.select("doc_id", "n_shingles", "digest"),
        node_components,
        "digest",
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Exact duplicate rows are reduced to one. Unmatched rows are all kept, and the schema and column order are unchanged.
    """
    decisions = (
        find_near_duplicate_texts(docs, config)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
    )
    decisions = decisions.agg(
        bool_or("kept").alias("kept"), F.count("*").alias("rows")
    ).filter("NOT kept OR rows > 1")
    decisions, counts = materialize_with_metrics(
        decisions, ids=F.count("*"), repeated=count_if("kept")
    )
    ids = decisions.select("doc_id")
    size_bytes = _ROW_BYTES * counts["ids"]
    candidates, non_candidates = _split_join_candidates(docs, ids, size_bytes)
    deduped = candidates.join(broadcast_if_small(ids, size_bytes), "doc_id", "anti")
    if counts["repeated"]:
        deduped = deduped.unionByName(
            candidates.join(decisions.filter("kept"), "doc_id", "semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduped.select(*map(quoted, docs.columns)).union(non_candidates)


def _split_join_candidates(
    texts: DataFrame, ids: DataFrame, size_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidates for a join with ``ids`` (of size ``size_bytes``) and rows that can skip the shuffle."""
    if fits_broadcast(texts.sparkSession, size_bytes):
        return texts, texts.limit(0)
    bloom_filter, (key,) = BloomFilter(ids), ids.columns
    return bloom_filter.passed(texts, key), bloom_filter.stopped(texts, key)


def _find_shared_keys(nodes: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each ``node`` that shares a key, with a hot-key flag (``crowded``) and its shared non-hot ``keys``.

    Entries are range-partitioned by key and node, which spreads out hot keys, then sorted to prune singleton keys.
    """
    keys = map_column(
        col("signature"), lambda batches: map(config.keys, batches), "array<long>"
    )
    # With a plain explode, Spark would add an empty-array filter that evaluates the UDF again in a second worker.
    entries = nodes.select(keys.alias("keys"), "node").select(
        explode_outer("keys").alias("key"), "node"
    )
    sorted_entries = entries.repartitionByRange("key", "node").sortWithinPartitions(
        "key"
    )
    entries = materialize(
        map_batches(sorted_entries, _drop_singleton_keys, "key long, node long")
    )

    shared_keys, count = materialize_with_count(
        entries.groupBy("key").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    is_hot = col("holders") > HOT_KEY_THRESHOLD
    selective_keys = collect_list(when(~is_hot, struct("key", "holders")))
    shared_entries = lookup(
        entries, broadcast_if_small(shared_keys, _ROW_BYTES * count), "key"
    )
    return shared_entries.groupBy("node").agg(
        bool_or(is_hot).alias("crowded"), selective_keys.alias("keys")
    )


def _drop_singleton_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop keys that occur once in a sorted batch. Keep the first and last rows, whose keys may span batches."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        same_key = np.concatenate([[True], keys[1:] == keys[:-1], [True]])
        yield batch.filter(same_key[:-1] | same_key[1:])


def _build_shingle_sets(
    texts: DataFrame, indexed: DataFrame, size_bytes: int, config: NearDuplicateConfig
) -> DataFrame:
    """Compute ``shingles`` and ``signature`` for indexed nodes. Each distinct set under an id is its own ``member``."""
    texts, _ = _split_join_candidates(texts, indexed.select("node"), size_bytes)
    indexed_texts = texts.join(
        broadcast_if_small(indexed.select("node", "crowded"), size_bytes), "node"
    )
    full_sketch = map_texts(
        "text", config.full_sketches, "shingles array<long>, signature array<short>"
    )
    shingle_sets = (
        indexed_texts.withColumn("full", full_sketch)
        .select("node", "crowded", "full.*")
        .distinct()
    )
    return shingle_sets.withColumn("member", xxhash64("node", "shingles"))


def _build_signature_entries(indexed: DataFrame) -> DataFrame:
    """Build index entries for signature keys, using the output schema of :func:`find_rarest_shingles`.

    That function pairs hot-key nodes with each other, so here their ``size`` exceeds ``reach`` to skip those pairs.
    """
    size = col("crowded").cast("long").alias("size")
    return indexed.select(
        "node", inline("keys"), size, lit(0).cast("long").alias("reach")
    )


def _with_leaders(entries: DataFrame) -> DataFrame:
    """Return the ``keys`` on which each node could match, and two leaders chosen from the nodes that share them.

    ``opens`` marks a node that could be the smaller set of a pair on that key, and every candidate pair needs one.
    Centrality is the sum of a node's key frequencies. The ``far`` leader is the most central node with ``opens`` set
    on any of this node's keys. The ``near`` leader only considers keys where this node also has ``opens`` set.
    """
    keys = collect_list(struct("key", "size", "reach")).alias("keys")
    ranked = materialize(
        entries.groupBy("node").agg(F.sum("holders").alias("centrality"), keys)
    )
    entries = ranked.select("node", "centrality", inline("keys")).withColumn(
        "opens", expr("reach >= size")
    )
    most_central = F.max(struct("centrality", "node")).alias("best")
    key_stats, count = materialize_with_count(
        entries.filter("opens")
        .groupBy("key")
        .agg(most_central, F.min("size").alias("least"))
    )
    entries = lookup(
        entries, broadcast_if_small(key_stats, _ROW_BYTES * count), "key"
    ).filter("reach >= least")
    return materialize(
        entries.groupBy("node").agg(
            F.max("best")["node"].alias("far"),
            F.max(when(col("opens"), col("best")))["node"].alias("near"),
            collect_list(struct("key", "opens")).alias("keys"),
        )
    )


def _assign_groups(
    shingle_sets: DataFrame,
    index: DataFrame,
    size_bytes: int,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Assign each member a ``weight`` and ``group``: a matching leader's core, or its near leader's non-core group."""
    candidates = index.select(
        "node",
        "far",
        "near",
        explode(array_distinct(array("far", "near"))).alias("leader"),
    )
    candidates = candidates.dropna(subset="leader")
    leader_ids = broadcast_if_small(
        candidates.select(col("leader").alias("node")), size_bytes
    )
    leader_sets = (
        shingle_sets.join(leader_ids, "node", "semi")
        .select("node", "signature", "shingles")
        .toDF("leader", "model", "its")
    )
    pairs = join_group_columns(
        shingle_sets.join(broadcast_if_small(candidates, size_bytes), "node"),
        leader_sets,
        "leader",
    )

    distance = F.size(
        array_remove(zip_with("signature", "model", lambda x, y: x == y), True)
    )
    overlap = F.size(array_intersect("shingles", "its")).cast("long")
    set_size = F.size("shingles").cast("long")
    is_match = (distance <= config.radius) & config.similar(
        overlap, set_size + F.size("its")
    )
    is_far = col("leader") == col("far")
    matched_leader = coalesce(
        *(
            F.max(when(col("matches") & condition, col("leader")))
            for condition in (is_far, ~is_far)
        )
    )
    group = struct(
        coalesce(matched_leader, "near", "node").alias("leader"),
        matched_leader.isNotNull().alias("core"),
    )
    pairs = pairs.withColumns(
        {"matches": is_match, "weight": greatest(set_size, lit(_MIN_WEIGHT))}
    )
    return (
        pairs.groupBy("node", "member", "near", "weight")
        .agg(group.alias("group"))
        .drop("near")
    )


def _assign_host_groups(
    members: DataFrame, index: DataFrame, size_bytes: int
) -> DataFrame:
    """Return one row per member and ``host``, the higher-weight group in each pair of groups that share a key."""
    weights = members.groupBy("group").agg(F.sum("weight").alias("weight"))
    group_keys = index.join(
        broadcast_if_small(members.select("node", "group"), size_bytes), "node"
    )
    group_keys = join_group_columns(
        group_keys, broadcast_if_small(weights, size_bytes), "group"
    )
    group_keys = materialize(
        group_keys.select(inline("keys"), "weight", "group.*")
        .groupBy("key", "weight", "leader", "core")
        .agg(bool_or("opens").alias("opens"), (F.count("*") > 1).alias("several"))
    )
    weighted_group = struct("weight", struct("leader", "core").alias("group"))
    left = col("one")
    right = col("other")
    left_groups = group_keys.filter("opens").select(
        "key", weighted_group.alias("one"), "several"
    )
    pairs = multiply_out(
        left_groups, group_keys.select("key", weighted_group.alias("other")), "key"
    )
    pairs = pairs.filter((left != right) | (col("several") & ~left["group"]["core"]))

    def build_assignment(entry: Column, side: int) -> Column:
        host = greatest(left, right)["group"]
        side = when(left == right, tiles.PEER).otherwise(side)
        return struct(
            host.alias("host"), entry["group"].alias("group"), side.alias("side")
        )

    both_sides = array(
        build_assignment(greatest(left, right), tiles.HOME),
        build_assignment(least(left, right), tiles.GUEST),
    )
    assignments, count = materialize_with_count(
        pairs.select(inline(both_sides)).distinct()
    )
    return lookup(
        members, broadcast_if_small(assignments, 2 * _ROW_BYTES * count), "group"
    ).drop("node", "group")


def _compare_tiles(
    shingle_sets: DataFrame,
    assignments: DataFrame,
    config: NearDuplicateConfig,
    capacity: int,
) -> DataFrame:
    """Return the match edges from all tiles. Tiles are planned on ids, and sets are joined only for assigned members."""
    tile_members = tiles.replicate_to_tiles(
        assignments, "member", col("weight"), capacity
    ).select("member", "tile", "side")
    tile_members, count = materialize_with_count(tile_members)
    tile_rows = shingle_sets.join(
        broadcast_if_small(tile_members, _ROW_BYTES * count), "member"
    ).drop("member", "crowded")
    return tiles.map_tiles(
        tile_rows, lambda tile: _compare_tile(tile, config), "node long, root long"
    )


def _compare_tile(tile: pa.RecordBatch, config: NearDuplicateConfig) -> pa.RecordBatch:
    """Verify a tile's candidate pairs and reduce the matches to at most one edge per member."""
    nodes = tile["node"].to_numpy()
    signatures = as_matrix(tile["signature"])
    left, right, pair_mask = tiles.get_tile_pairs(tile)
    left_signatures = signatures[left]
    for column, signature in zip(pair_mask.T, signatures[right]):
        column &= (left_signatures != signature).sum(
            axis=1, dtype=np.uint16
        ) <= config.radius

    row_mask = pair_mask.any(axis=1)
    col_mask = pair_mask.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    pair_mask = pair_mask[row_mask][:, col_mask]
    if pair_mask.size:
        sizes = tile["shingles"].value_lengths().to_numpy()
        overlap = _count_shared_shingles(
            tile["shingles"].take(left), tile["shingles"].take(right)
        )
        pair_mask &= config.similar(overlap, sizes[left, None] + sizes[right])
    left_idx, right_idx = np.nonzero(pair_mask)
    roots = find_local_roots(nodes, left[left_idx], right[right_idx])
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )


def _count_shared_shingles(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets as a blockwise product of incidence matrices."""
    shared = pc.unique(left.flatten().filter(pc.is_in(left.flatten(), right.flatten())))

    def iter_blocks(shingle_sets: pa.ListArray) -> Iterator[np.ndarray]:
        positions = pc.index_in(shingle_sets.flatten(), shared)
        row_idx = (
            pc.list_parent_indices(shingle_sets).filter(positions.is_valid()).to_numpy()
        )
        block_ids, col_idx = np.divmod(
            positions.drop_null().to_numpy(), _SHINGLES_PER_PRODUCT
        )
        for block_id, start in enumerate(range(0, len(shared), _SHINGLES_PER_PRODUCT)):
            block = np.zeros(
                (len(shingle_sets), min(_SHINGLES_PER_PRODUCT, len(shared) - start)),
                np.float32,
            )
            block[row_idx[block_ids == block_id], col_idx[block_ids == block_id]] = 1
            yield block

    products = (
        (a @ b.T).astype(np.int64)
        for a, b in zip(iter_blocks(left), iter_blocks(right))
    )
    return sum(products, np.zeros((len(left), len(right)), np.int64))
