"""Multi-source breadth-first search using bitmasks with one bit per search (Then et al. 2014).

Only the bitmasks are sent across the full network. Values such as path counts are sent only along the few edges on a
shortest path to a target, packed into one row of ``entries`` for all searches that traverse an edge at the same step.
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    struct,
    when,
)

from locusrank.graph.messages import Graph
from locusrank.plans.joins import lookup, union_all
from locusrank.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from locusrank.plans.tasks import task_count

_WORD_BITS = 64


class Step(NamedTuple):
    """One BFS step: ``links`` from ``id`` to ``to`` with their search bitmasks, and the traversal count ``uses``."""

    links: DataFrame
    uses: int

    def backwards(self) -> "Step":
        return Step(
            self.links.withColumns({"id": col("to"), "to": col("id")}), self.uses
        )


class MultiSourceBFS:
    """Runs a BFS from each ``id`` in ``sources``, identified by a ``source`` index below ``width``.

    Searches in different connected components never overlap, so they may share an index.

    Attributes:
        levels: The frontiers after 0, 1, 2, ... hops, with a bitmask of the searches that first reach each gene there.
    """

    def __init__(self, graph: Graph, sources: DataFrame, width: int) -> None:
        self._graph = graph
        self._words = [f"bits_{offset}" for offset in range(0, width, _WORD_BITS)]
        word_index, bit_index = _source_bit_position()
        mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
        source_masks = (
            when(word_index == index, mask).otherwise(0).alias(name)
            for index, name in enumerate(self._words)
        )
        self.levels: list[DataFrame] = []
        frontier, frontier_size = materialize_with_count(
            sources.select("id", *source_masks)
        )
        while frontier_size:
            self.levels.append(frontier)
            frontier, frontier_size = materialize_with_count(self._next_level())

    def count(self) -> Column:
        """Count the searches (set bits) in a row of a level or step."""
        return sum(bit_count(name) for name in self._words)

    def steps_towards(self, targets: DataFrame) -> list[Step]:
        """Return the edges between consecutive levels that lie on a shortest path to any ``id`` in ``targets``."""
        merged_masks = [bit_or(name).alias(f"wanted_{name}") for name in self._words]
        common_masks = [
            col(name).bitwiseAND(col(f"wanted_{name}")).alias(name)
            for name in self._words
        ]
        steps: list[Step] = []
        for hops in range(len(self.levels) - 1, 0, -1):
            level_targets = lookup(
                self.levels[hops], targets.select("id"), "id", "semi"
            )
            path_nodes = (
                union_all(
                    [level_targets, *(step.links.drop("to") for step in steps[-1:])]
                )
                .groupBy("id")
                .agg(*merged_masks)
            )
            candidate_edges = lookup(
                self._graph.send(path_nodes.withColumn("asker", col("id"))),
                self.levels[hops - 1],
                "id",
            )
            path_edges = candidate_edges.select(
                "id", col("asker").alias("to"), *common_masks
            ).filter(self._has_any())
            links, metrics = materialize_with_metrics(
                path_edges, uses=F.sum(self.count())
            )
            if metrics["uses"]:
                steps.append(Step(links, metrics["uses"]))
        return steps[::-1]

    def carry(
        self, step: Step, node_entries: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        """Send the ``entries`` of each ``id`` along the edges their ``source`` traverses, and materialize the result.

        Entries that fail ``condition`` are dropped. Entries that differ only in ``value`` are summed.
        """

        def send_messages(links: DataFrame) -> DataFrame:
            # Force a sort-merge join: entries compress so well that Spark would wrongly choose to broadcast them.
            return (
                lookup(links, node_entries.hint("merge"), "id")
                .drop("id")
                .withColumnRenamed("to", "id")
            )

        def aggregate_messages(messages: DataFrame) -> DataFrame:
            word_index, bit_index = _source_bit_position()
            entries = messages.select("id", *self._words, inline("entries"))
            source_word = coalesce(
                *(
                    when(word_index == index, col(name))
                    for index, name in enumerate(self._words)
                )
            )
            is_on_path = bit_get(source_word, bit_index) == 1
            entries = entries.filter(
                is_on_path if condition is None else is_on_path & condition
            ).drop(*self._words)
            _, *fields = entries.columns
            sums = entries.groupBy("id", *(name for name in fields if name != "value"))
            sums = sums.agg(F.sum("value").alias("value"))
            return sums.groupBy("id").agg(
                collect_list(struct(*fields)).alias("entries")
            )

        tasks = task_count(node_entries.sparkSession, step.uses)
        if not self._graph.hub_count:
            return materialize(
                aggregate_messages(send_messages(step.links).repartition(tasks, "id"))
            )
        # Pre-aggregate messages to hubs before the shuffle. All other messages are exploded only after it.
        hubs = self._graph.hubs.select(col("id").alias("to"))
        non_hub_messages, hub_messages = (
            send_messages(lookup(step.links, hubs, "to", how))
            for how in ("anti", "semi")
        )
        return materialize(
            aggregate_messages(non_hub_messages.repartition(tasks, "id")).union(
                aggregate_messages(hub_messages)
            )
        )

    def _next_level(self) -> DataFrame:
        """Compute the next frontier. Undirected edges lead back at most one level, so only two levels are checked."""
        visited = [
            level.toDF("id", *(f"seen_{name}" for name in self._words))
            for level in self.levels[-2:]
        ]
        unvisited_masks = {
            name: bitwise_not(coalesce(bit_or(f"seen_{name}"), lit(0)))
            for name in self._words
        }
        frontier_masks = (
            bit_or(name).bitwiseAND(mask).alias(name)
            for name, mask in unvisited_masks.items()
        )
        return (
            union_all([self._graph.send(self.levels[-1]), *visited])
            .groupBy("id")
            .agg(*frontier_masks)
            .filter(self._has_any())
        )

    def _has_any(self) -> Column:
        return reduce(operator.or_, (col(name) != 0 for name in self._words))


def _source_bit_position() -> tuple[Column, Column]:
    return floor(col("source") / _WORD_BITS), col("source") % _WORD_BITS
