"""Iterative propagation of vectors between neighbouring genes, with each vector kept in a fixed partition.

Genes are grouped into cached blocks of bounded size, one per partition. Each iteration shuffles one packet per pair
of connected blocks; intra-block edges need no shuffle. The iterations use an RDD because it can preserve its
partitioning through a Python function, whereas a DataFrame would reshuffle every block.
"""

import pickle
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from locusrank.graph.messages import Graph
from locusrank.graph.placement import partition_genes
from locusrank.plans.joins import lookup
from locusrank.plans.scratch import release
from locusrank.plans.tasks import task_count
from locusrank.session import prepare_workers

_VALUES_PER_BLOCK = 8_000_000
_EDGES_PER_BLOCK = 2_000_000
_CHUNK_ROWS = 4096
_CODEC = "zstd"


class Route(NamedTuple):
    """A block's routing table for a packet of ``size`` rows: ``genes[i]`` adds to or reads from ``rows[i]``."""

    other_block: int
    outgoing: bool
    size: int
    genes: np.ndarray
    rows: np.ndarray


class Block(NamedTuple):
    """A partition of ``nodes``, with per-node ``damping`` and ``vectors`` and routes keyed by the other block's id."""

    nodes: pa.Table
    damping: np.ndarray
    vectors: np.ndarray
    outgoing: dict[int, Route]
    incoming: dict[int, Route]


@contextmanager
def mixed_vectors(
    graph: Graph, start: list[Column], damping: Column, steps: int
) -> Iterator[DataFrame]:
    """Yield the graph's nodes with their ``vector`` after ``steps`` propagation iterations.

    Each iteration scales every vector by its gene's ``damping``, adds the neighbours' scaled vectors, and scales by
    ``damping`` again. ``start`` holds the initial components. All values keep full double precision.

    Call this inside the graph's ``with`` block, and materialize any results before this context exits.
    """
    spark = prepare_workers(graph.nodes.sparkSession)
    num_tasks = task_count(spark, graph.edge_count)
    num_blocks = max(
        min(num_tasks, spark.sparkContext.defaultParallelism),
        graph.node_count * len(start) // _VALUES_PER_BLOCK + 1,
        graph.edge_count // _EDGES_PER_BLOCK + 1,
    )
    assignments = partition_genes(graph, num_blocks)
    nodes = (
        graph.nodes.join(assignments, "id")
        .select("block", *graph.nodes.columns)
        .repartition(num_blocks, "block")
    )
    nodes = nodes.withColumns({"damping": damping, "vector": array(*start)})
    messages = graph.send(
        assignments.select(
            "id", col("id").alias("sender"), col("block").alias("from_block")
        )
    )
    edges = lookup(messages, assignments, "id").repartition(
        num_tasks, "from_block", "block"
    )

    part_schema = "block long, part binary"
    node_parts = nodes.groupBy("block").applyInArrow(_serialise_nodes, part_schema)
    route_parts = edges.groupBy("from_block", "block").applyInArrow(
        _build_routes, part_schema
    )
    cached: list[RDD] = []

    def build_and_cache_blocks(
        parts: RDD, make_block: Callable[[int, list], Block]
    ) -> RDD:
        grouped = parts.partitionBy(num_blocks).mapPartitions(
            _group_by_block, preservesPartitioning=True
        )
        cached.append(
            grouped.map(
                lambda pair: (pair[0], make_block(*pair)), preservesPartitioning=True
            )
        )
        cached[-1].persist(StorageLevel.MEMORY_AND_DISK).count()
        if len(cached) > 1:
            cached.pop(0).unpersist()
        return cached[-1]

    try:
        blocks = build_and_cache_blocks(
            node_parts.unionByName(route_parts).rdd, _assemble_block
        )
        for _ in range(steps):
            # Both RDDs are co-partitioned, so the union keeps the partitioner and only the packets are shuffled.
            blocks = build_and_cache_blocks(
                blocks.union(blocks.flatMap(_emit_packets).partitionBy(num_blocks)),
                _update_block,
            )
        schema = graph.nodes.withColumn(
            "vector", lit(None).cast("array<double>")
        ).schema
        yield spark.createDataFrame(
            blocks.values().flatMap(_serialise_chunks), "chunk binary"
        ).mapInArrow(_deserialise_chunks, schema)
    finally:
        for rdd in cached:
            rdd.unpersist()
        release(assignments)


def _serialise_nodes(nodes: pa.Table) -> pa.Table:
    return pa.table(
        {
            "block": nodes["block"][:1],
            "part": [_serialise(nodes.drop_columns("block").sort_by("id"))],
        }
    )


def _build_routes(edges: pa.Table) -> pa.Table:
    """Build the outgoing and incoming routes for the packet covering all edges from one block to another.

    Each packet row holds either one sender's vector, shared by its receivers, or the partial sum for one receiver.
    Edges are grouped by the endpoint with the higher degree within this block pair, so a hub needs only one row
    and its own block stores none of its edges.
    """
    senders = edges["sender"].to_numpy()
    receivers = edges["id"].to_numpy()
    from_block = edges["from_block"][0].as_py()
    to_block = edges["block"][0].as_py()
    is_shared = _frequencies(senders) >= _frequencies(receivers)
    shared_senders, shared_rows = np.unique(senders[is_shared], return_inverse=True)
    summed_receivers, summed_rows = np.unique(
        receivers[~is_shared], return_inverse=True
    )
    sum_offset = len(shared_senders)
    size = len(shared_senders) + len(summed_receivers)
    outgoing = np.r_[shared_senders, senders[~is_shared]], np.r_[
        :sum_offset, sum_offset + summed_rows
    ].astype(np.int32)
    incoming = np.r_[receivers[is_shared], summed_receivers], np.r_[
        shared_rows, sum_offset:size
    ].astype(np.int32)
    routes = Route(to_block, True, size, *outgoing), Route(
        from_block, False, size, *incoming
    )
    return pa.table(
        {
            "block": [from_block, to_block],
            "part": [_serialise(route) for route in routes],
        }
    )


def _frequencies(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _serialise(part: pa.Table | Route) -> bytes:
    return zlib.compress(pickle.dumps(part), 1)


def _group_by_block(pairs: Iterable[tuple[int, Any]]) -> Iterable[tuple[int, list]]:
    parts_by_block = defaultdict(list)
    for block_id, part in pairs:
        parts_by_block[block_id].append(part)
    return parts_by_block.items()


def _assemble_block(_: int, dumped: list[bytes]) -> Block:
    """Build a block from its serialised nodes and routes, mapping the routes' gene ids to local row indices."""
    parts = [pickle.loads(zlib.decompress(part)) for part in dumped]
    nodes = next(part for part in parts if not isinstance(part, Route))
    ids = nodes["id"].to_numpy()
    outgoing = {}
    incoming = {}
    for route in (part for part in parts if part is not nodes):
        local_indices = np.searchsorted(ids, route.genes).astype(np.int32)
        (outgoing if route.outgoing else incoming)[route.other_block] = route._replace(
            genes=local_indices
        )
    vectors = (
        nodes["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    damping = nodes["damping"].to_numpy()[:, None]
    return Block(
        nodes.drop_columns(["damping", "vector"]), damping, vectors, outgoing, incoming
    )


def _emit_packets(
    pair: tuple[int, Block],
) -> Iterator[tuple[int, tuple[int, list[bytes]]]]:
    block_id, block = pair
    damped = block.vectors * block.damping
    for receiver, route in block.outgoing.items():
        if receiver != block_id:
            yield receiver, (block_id, _compress_vectors(_rows(route, damped)))


def _update_block(number: int, parts: list) -> Block:
    """Apply one iteration to a block. Packets are summed in a fixed order so task retries are deterministic."""
    block = next(part for part in parts if isinstance(part, Block))
    packets = dict(part for part in parts if part is not block)
    totals = block.vectors * block.damping
    if local_route := block.incoming.get(number):
        _scatter_add(
            totals,
            local_route.genes,
            _rows(block.outgoing[number], totals),
            local_route.rows,
        )
    for sender in sorted(packets):
        route = block.incoming[sender]
        _scatter_add(
            totals,
            route.genes,
            _decompress_vectors(packets[sender], route.size, totals.shape[1]),
            route.rows,
        )
    totals *= block.damping
    return block._replace(vectors=totals)


def _rows(route: Route, vectors: np.ndarray) -> np.ndarray:
    rows = np.zeros((route.size, vectors.shape[1]))
    _scatter_add(rows, route.rows, vectors, route.genes)
    return rows


def _scatter_add(
    totals: np.ndarray, targets: np.ndarray, vectors: np.ndarray, sources: np.ndarray
) -> None:
    """Add ``vectors[sources[i]]`` to ``totals[targets[i]]`` in place for every ``i``."""
    width = totals.shape[1]
    for offset in range(0, len(targets), _CHUNK_ROWS):
        chunk = slice(offset, offset + _CHUNK_ROWS)
        flat_indices = targets[chunk, None].astype(np.int64) * width + np.arange(width)
        np.add.at(
            totals.reshape(-1), flat_indices.ravel(), vectors[sources[chunk]].ravel()
        )


def _compress_vectors(rows: np.ndarray) -> list[bytes]:
    """Compress each byte plane of the doubles separately, since only the sign and exponent bytes compress well."""
    return [
        pa.compress(plane.tobytes(), _CODEC, asbytes=True)
        for plane in rows.view(np.uint8).reshape(-1, 8).T
    ]


def _decompress_vectors(planes: list[bytes], size: int, width: int) -> np.ndarray:
    decompressed = [
        np.frombuffer(pa.decompress(plane, size * width, _CODEC), np.uint8)
        for plane in planes
    ]
    return np.column_stack(decompressed).view(np.float64).reshape(size, width)


def _serialise_chunks(block: Block) -> Iterator[tuple[bytes]]:
    for indices in np.array_split(
        np.arange(len(block.nodes)), len(block.nodes) // _CHUNK_ROWS + 1
    ):
        offsets = np.arange(len(indices) + 1) * block.vectors.shape[1]
        vectors = pa.ListArray.from_arrays(
            offsets, block.vectors[indices].astype(np.float64).ravel()
        )
        yield (
            pickle.dumps(block.nodes.take(indices).append_column("vector", vectors)),
        )


def _deserialise_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in batch["chunk"]:
            yield from pickle.loads(chunk.as_py()).to_batches()
