"""Graph representation for iterative message-passing algorithms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from locusrank.operators.network import compute_degrees
from locusrank.plans.groups import max_group_rows
from locusrank.plans.joins import join_group_columns, flag_members
from locusrank.plans.scratch import materialize, materialize_with_metrics

_MAX_EDGES_PER_TASK = 5_000_000


class Graph:
    """A materialized, symmetric network with numeric node ids. Call :meth:`send` inside a ``with`` block.

    Within the block, edges are partitioned by sender once and cached, so each iteration shuffles only node values
    and partially aggregated messages. To limit skew, each hub's edges are sharded in proportion to its degree, and
    only hub values are replicated across shards.

    Attributes:
        nodes: ``id``, ``gene``, ``degree`` and, if known genes are given, ``known``. Ids increase with ``order``.
        edges: Every edge in both directions, from ``id`` to ``to``.
        hubs: The ``id`` and number of ``shards`` of each gene with too many edges for a single task.
    """

    def __init__(
        self,
        network: DataFrame,
        known: DataFrame | None = None,
        order: Column | str = "gene",
    ) -> None:
        nodes = (
            compute_degrees(network)
            if known is None
            else flag_members(compute_degrees(network), known, "known")
        )
        max_rows = max_group_rows(network.sparkSession)
        self.nodes, metrics = materialize_with_metrics(
            nodes.orderBy(order).withColumn("id", monotonically_increasing_id()),
            nodes=count("*"),
            edges=coalesce(F.sum("degree"), lit(0)),
            hubs=count_if(col("degree") > max_rows),
        )
        self.node_count: int = metrics["nodes"]
        self.edge_count: int = metrics["edges"]
        self.hub_count: int = metrics["hubs"]

        num_shards = ceil(col("degree") / max_rows).alias("shards")
        edges = join_group_columns(
            network.select("gene", "neighbour"),
            self.nodes.select("gene", "id", num_shards),
            "gene",
        )
        edges = join_group_columns(
            edges, self.nodes.select("gene", "id").toDF("neighbour", "to"), "neighbour"
        )
        self.edges = edges.select("id", "to")

        hubs = self.nodes.filter(col("degree") > max_rows).select("id", num_shards)
        self.hubs = materialize(hubs) if self.hub_count else hubs
        self._keys = ["id", "shard"] if self.hub_count else ["id"]
        parallelism = network.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            min(2 * self.edge_count // max_rows, parallelism),
            self.edge_count // _MAX_EDGES_PER_TASK + 2,
        )
        sharded = edges.withColumn("shard", pmod(xxhash64("to"), "shards")).select(
            *self._keys, "to"
        )
        self._by_sender = sharded.repartition(
            num_tasks, *self._keys
        ).sortWithinPartitions(*self._keys)

    def __enter__(self) -> "Graph":
        self._by_sender.persist()
        return self

    def __exit__(self, *_) -> None:
        self._by_sender.unpersist()

    def send(self, messages: DataFrame) -> DataFrame:
        """Send each row of ``messages`` to all neighbours of its ``id``. In the result, ``id`` is the receiver."""
        if "shard" in self._keys:
            shard_ids = explode(sequence(lit(0), coalesce("shards", lit(1)) - 1))
            messages = (
                messages.join(self.hubs, "id", "left")
                .withColumn("shard", shard_ids)
                .drop("shards")
            )
        return (
            self._by_sender.join(messages, self._keys)
            .drop(*self._keys)
            .withColumnRenamed("to", "id")
        )
