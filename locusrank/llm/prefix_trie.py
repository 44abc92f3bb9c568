"""A trie of shared conversation prefixes, used to measure the savings from prefix deduplication.

Conversations are reduced to their turn digests, sorted by those digests, and split into shards. Shard size stays
bounded even if a third of the conversations share a prefix or are duplicates. Each shard builds its nodes from vertical
bitmaps (:mod:`.bitmaps`). Only the few nodes that span shard boundaries need merging, and no text is shuffled.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import fields
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    isnull,
    lag,
    lead,
    left,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from locusrank.llm.bitmaps import DIGEST_BYTES, Node, Shard
from locusrank.llm.texts import null_to_empty
from locusrank.llm.tiles import map_groups
from locusrank.llm.workers import CHUNK_ROWS, chunk_slices, map_batches
from locusrank.plans.groups import SLICE, in_slices
from locusrank.plans.joins import broadcast_if_small, lookup, union_all
from locusrank.plans.scratch import materialize_with_count, temporary_tables

# A shard's bitmap index needs at most (conversations x total turns) bits.
SHARD_CONVERSATIONS = 2048
_SHARD_TURNS = 1 << 16
_ROW_BYTES = 96
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_TYPES = {
    "node": pa.binary(),
    "parent": pa.binary(),
    "ends": pa.list_(pa.int64()),
    "shared": pa.bool_(),
}
_PARTIAL_NODE_SCHEMA = pa.schema(
    {field.name: _TYPES.get(field.name, pa.int64()) for field in fields(Node)}
)


class PrefixTrie:
    """A prefix trie over rows of ``conv_id``, ``turn``, ``role`` and ``text``, built eagerly and materialized.

    Each distinct prefix of (role, text) turns is a node, and the empty prefix is the root. A node's members are the
    conversations that start with its prefix. ``conversations`` can supply additional ids that have no turns.

    Null roles and texts are treated as empty, and null turns sort first. All rows with the same turn count, including
    duplicates, and are ordered deterministically by content. Rows with a null id and extra columns are ignored. With no
    conversations the trie has no nodes, not even a root. Each text is reduced to one digest regardless of length. A
    task holds even a very long conversation entirely in memory, at a few hundred bytes per turn.
    """

    def __init__(
        self, turns: DataFrame, conversations: DataFrame | None = None
    ) -> None:
        with temporary_tables() as keep:
            sliced = in_slices(_paths(turns, conversations), [], ["path", "conv_id"])
            partial_nodes = _build_partial_nodes(
                union_all([sliced, _get_adjacent_paths(sliced)]), SHARD_CONVERSATIONS
            )
            partial_nodes, self._shared_count = materialize_with_count(
                partial_nodes, col("shared")
            )
            self._pieces = keep(partial_nodes)

    def nodes(self) -> DataFrame:
        """Return one row per ``node`` (a digest), with its ``parent`` digest and ``depth``.

        ``conv_id`` is the smallest member id, which can be used to look up the node's text. ``parent_conv_id`` is the
        same for its parent. ``n_convs`` counts members and ``n_children`` counts children. Over the subtree, including
        the node itself, ``n_leaves`` counts leaves and ``saved_tokens`` sums the UTF-8 bytes of each node's last text
        times ``n_convs - 1``. ``ends_sha256`` hashes the node's :meth:`ends` as ascending, comma-separated decimal ids.
        """
        group_cols = ["node", "parent", "depth"]
        shared = self._pieces.where("shared")
        merged = shared.groupBy(*group_cols).agg(
            F.min("conv_id").alias("conv_id"), *(F.sum(n).alias(n) for n in _COUNTS)
        )
        local_nodes = self._pieces.where("NOT shared").withColumn(
            "ends_sha256", sha2(_format_ends(), 256)
        )
        nodes = union_all(
            [
                local_nodes.drop("ends", "shared"),
                merged.join(_compute_node_digests(shared), "node", "left"),
            ]
        )

        parents = merged.select("node", "conv_id").toDF("parent", "parent_conv_id")
        parents = broadcast_if_small(parents, _ROW_BYTES * self._shared_count)
        is_unresolved = isnull("parent_conv_id")
        resolved = lookup(
            nodes.where(is_unresolved).drop("parent_conv_id"), parents, "parent", "left"
        )
        return (
            nodes.where(~is_unresolved)
            .unionByName(resolved)
            .fillna({"ends_sha256": hashlib.sha256().hexdigest()})
        )

    def ends(self) -> DataFrame:
        """Return each ``conv_id`` with its terminal ``node``. Duplicate conversations end at the same node."""
        return self._pieces.select("node", explode("ends").alias("conv_id"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's ``path`` (concatenated turn digests) and text ``sizes`` in bytes."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    digest = left(
        sha2(concat_ws(":", octet_length(role), role, text), 256), lit(2 * DIGEST_BYTES)
    )
    step = struct("turn", digest.alias("digest"), octet_length(text).alias("size"))
    steps = turns.select(col("conv_id").cast("long"), step.alias("step"))
    if conversations is not None:
        steps = union_all([steps, conversations.select("conv_id")])
    grouped = steps.where("conv_id IS NOT NULL").groupBy("conv_id")
    grouped = grouped.agg(sort_array(collect_list("step")).alias("steps"))
    path = unhex(concat_ws("", "steps.digest"))
    return grouped.select(
        "conv_id", path.alias("path"), col("steps.size").alias("sizes")
    )


def _get_adjacent_paths(sliced: DataFrame) -> DataFrame:
    """Return the paths immediately ``before`` and ``after`` each slice. The global window has only one row per slice."""
    window = Window.orderBy(SLICE)
    before = lag(F.max("path")).over(window)
    after = lead(F.min("path")).over(window)
    return sliced.groupBy(SLICE).agg(before.alias("before"), after.alias("after"))


def _build_partial_nodes(slices: DataFrame, shard_conversations: int) -> DataFrame:
    def build_slice_nodes(rows: pa.RecordBatch) -> Iterator[Node]:
        (adjacent,) = rows.filter(rows["path"].is_null()).to_pylist()
        rows = rows.select(["conv_id", "path", "sizes"]).drop_null()
        rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
        paths = [adjacent["before"], *rows["path"].to_pylist(), adjacent["after"]]
        for shard_slice in chunk_slices(
            rows["sizes"].value_lengths().to_numpy(), _SHARD_TURNS, shard_conversations
        ):
            shard_rows = list(zip(*rows[shard_slice].to_pydict().values()))
            yield from Shard(
                shard_rows, paths[shard_slice.start], paths[shard_slice.stop + 1]
            ).nodes()

    def build_node_batches(
        groups: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nodes = (node for rows in groups for node in build_slice_nodes(rows))
        while chunk := list(islice(nodes, 8 * CHUNK_ROWS)):
            yield pa.record_batch(
                [
                    [getattr(node, name) for node in chunk]
                    for name in _PARTIAL_NODE_SCHEMA.names
                ],
                _PARTIAL_NODE_SCHEMA,
            )

    return map_groups(
        slices,
        SLICE,
        build_node_batches,
        from_arrow_schema(_PARTIAL_NODE_SCHEMA).toDDL(),
    )


def _format_ends() -> Column:
    return array_join(col("ends").cast("array<string>"), ",")


def _compute_node_digests(partial_nodes: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per node. Digests cannot be merged, so partial nodes are hashed in order, one at a time."""

    def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["listed"])
        )
        for node, node_rows in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256()
            for i, (_, ends_csv) in enumerate(node_rows):
                digest.update(b"," * bool(i) + ends_csv.as_py().encode())
            yield pa.record_batch({"node": [node], "ends_sha256": [digest.hexdigest()]})

    formatted_ends = partial_nodes.where(size("ends") > 0).select(
        "node", col("ends")[0], _format_ends()
    )
    sorted_ends = (
        formatted_ends.toDF("node", "first", "listed")
        .repartition("node")
        .sortWithinPartitions("node", "first")
    )
    return map_batches(sorted_ends, hash_ends, "node binary, ends_sha256 string")
