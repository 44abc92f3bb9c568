"""Incrementally update the scored genes' counts as protein links arrive.

Previously seen links are stored in the stream's keyed state, and each micro-batch looks up only its own links. A link
is counted on first arrival. It adds to a secondary count when it matches a marker indicating that its partner is
*shared* with a known gene. The match is emitted exactly once, whether the link or the marker arrives first.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from locusrank.functions.evidence import qualifies, unordered_pair
from locusrank.operators.mapping import map_identifiers, filter_links_by_species
from locusrank.operators.network import materialize_mapping, drop_unmapped_links
from locusrank.operators.proximity import COUNTS, label_known_genes
from locusrank.operators.revisions import LINK_KEY
from locusrank.plans.joins import fits_broadcast, flag_members, lookup, union_all
from locusrank.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_size,
)
from locusrank.rules import INTENDED, Rules
from locusrank.sources import files, readers, schemas
from locusrank.sources.versioned import VersionedTable
from locusrank.streaming.feeds import (
    StreamingTable,
    TriggerConfig,
    deduplicate_stream,
    start_table_sink,
    large_state,
    read_feed,
)

HUB_SHARDS = 16
_PROTEINS_PER_BLOCK = 8192
_PROTEINS_PER_TASK = 100_000
_ALL_COUNTS = ("neighbour_count", *COUNTS)


def follow_counts(
    spark: SparkSession,
    gene_list: str,
    aliases: str,
    links: str,
    scored: str,
    output: str,
    rules: Rules = INTENDED,
    pace: TriggerConfig = TriggerConfig(),
    hub_shards: int = HUB_SHARDS,
) -> StreamingTable:
    """Maintain ``gene_counts``: each scored gene's neighbour count, direct count and secondary count.

    Each micro-batch adds the deltas from its new links to the stored counts, reading state only for the affected
    protein blocks. Streaming queries do not handle skew automatically, so each block's state is sharded across
    ``hub_shards`` keys. Resuming fails if the static inputs, rules or shard count have changed.
    """
    rules.require_whole_symbols()
    mapping = map_identifiers(
        readers.read_gene_list(spark, gene_list),
        readers.read_aliases(spark, aliases),
        rules,
    )
    genes = label_known_genes(readers.read_candidates(spark, scored, rules), rules)
    link_stream = read_feed(
        spark,
        links,
        {name: schemas.LINKS[name] for name in (*LINK_KEY, *rules.channels)},
        pace,
    )
    (mapping, _), genes = materialize_mapping(mapping), materialize(genes)

    counts_table = VersionedTable(spark, f"{output}/gene_counts", ["gene"])
    settings = (
        rules.network_settings,
        rules.scored_settings,
        rules.known_label,
        hub_shards,
        _PROTEINS_PER_BLOCK,
    )
    initial_counts = genes.select(
        "gene", *(lit(0).cast("long").alias(name) for name in _ALL_COUNTS)
    )
    counts_table.create(
        initial_counts,
        files.fingerprint(spark, [gene_list, aliases, scored], *settings),
    )
    proteins, protein_count = materialize_with_count(
        flag_members(mapping, genes.where("known").select("gene"), "known")
        .groupBy("protein_id")
        .agg(count("*").alias("genes"), count_if("known").alias("known_genes"))
    )

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        deltas = lookup(
            mapping, _compute_count_deltas(batch_df, proteins), "protein_id"
        )
        totals = [
            (col(name) + col(f"{name}_gained")).alias(name) for name in _ALL_COUNTS
        ]
        counts_table.upsert(
            counts_table.read(version - 1).join(deltas, "gene").select("gene", *totals),
            version=version,
        )

    valid_links = drop_unmapped_links(
        filter_links_by_species(link_stream, rules).where(qualifies(rules)), mapping
    )
    known_proteins = proteins.where("known_genes > 0").select("protein_id")
    pair_events = _build_pair_events(
        valid_links.select(*unordered_pair()),
        known_proteins,
        hub_shards,
        protein_count // _PROTEINS_PER_BLOCK + 1,
    )
    with large_state(spark, protein_count // _PROTEINS_PER_TASK + 1):
        return start_table_sink(pair_events, counts_table, apply_batch, pace)


def _build_pair_events(
    links: DataFrame, known_proteins: DataFrame, num_shards: int, num_blocks: int
) -> DataFrame:
    """Emit each (``protein_id``, ``partner``) pair once when first linked, and again if it becomes ``shared``."""
    protein_shard = _shard_id("protein_id", num_shards)
    all_shards = explode(lit(list(range(num_shards))))
    known_proteins, size = materialize_with_size(known_proteins)
    if fits_broadcast(known_proteins.sparkSession, size):
        known_links = _symmetrize_links(links).join(
            broadcast(known_proteins), "protein_id"
        )
    else:
        salted_links = _symmetrize_links(links).withColumn(
            "shard", _shard_id("partner", num_shards)
        )
        known_links = salted_links.join(
            known_proteins.withColumn("shard", all_shards), ["protein_id", "shard"]
        )
    markers = deduplicate_stream(known_links.select("partner"), ["partner"]).withColumn(
        "shard", all_shards
    )

    pairs = _symmetrize_links(deduplicate_stream(links, links.columns)).withColumn(
        "shard", protein_shard
    )
    return _match_partner_markers(
        union_all([pairs, markers]).withColumn(
            "block", _shard_id("partner", num_blocks)
        )
    )


def _match_partner_markers(pairs_and_markers: DataFrame) -> DataFrame:
    """Emit each pair on arrival, and again as ``shared`` once its partner has a marker (a null ``protein_id`` row).

    Each shard of a partner block stores one serialized state value containing its markers and unmatched pairs.
    A stream-stream join would retain every pair indefinitely, plus a state entry for each shard's copy of a marker.
    """

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_frames = (
            [pd.read_parquet(pa.BufferReader(state.get[0]))] if state.exists else []
        )
        new_rows = pd.concat(list(batches))[["protein_id", "partner"]]
        rows = pd.concat([*state_frames, new_rows], ignore_index=True)
        is_marker = rows["protein_id"].isna()
        is_matched = ~is_marker & rows["partner"].isin(rows["partner"][is_marker])
        state.update((rows[~is_matched].to_parquet(index=False, compression="zstd"),))
        yield pd.concat(
            [
                new_rows.dropna().assign(shared=False),
                rows[is_matched].assign(shared=True),
            ],
            ignore_index=True,
        )

    return pairs_and_markers.groupBy("block", "shard").applyInPandasWithState(
        update_state,
        "protein_id string, partner string, shared boolean",
        "rows binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _symmetrize_links(links: DataFrame) -> DataFrame:
    endpoints = explode(
        array_distinct(
            array(array("protein_a", "protein_b"), array("protein_b", "protein_a"))
        )
    )
    return links.select(endpoints.alias("ends")).selectExpr(
        "ends[0] AS protein_id", "ends[1] AS partner"
    )


def _shard_id(protein_col: str, num_shards: int) -> Column:
    return pmod(xxhash64(protein_col), num_shards).cast("int")


def _compute_count_deltas(pair_events: DataFrame, proteins: DataFrame) -> DataFrame:
    """Compute the count deltas for each protein's genes, weighting each partner by its number of mapped genes."""
    linked = (~col("shared")).cast("long")
    shared = col("shared").cast("long")
    deltas = linked * col("genes"), linked * col("known_genes"), shared * col("genes")
    grouped_events = lookup(
        pair_events, proteins.withColumnRenamed("protein_id", "partner"), "partner"
    ).groupBy("protein_id")
    return grouped_events.agg(
        *(
            F.sum(delta).alias(f"{name}_gained")
            for name, delta in zip(_ALL_COUNTS, deltas)
        )
    )
