"""Jobs that incrementally merge revision feeds into versioned tables.

The first run stores the base table under ``output``. Every run, including the first, then writes only the changed
rows as a new version of a :class:`~locusrank.sources.versioned.VersionedTable`. Later runs with a different base
table or different rules are rejected, since the stored rows would not reflect them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from locusrank.operators import revisions as revise
from locusrank.operators.mapping import map_identifiers, filter_links_by_species
from locusrank.operators.network import (
    PAIR_KEY,
    build_network,
    materialize_mapping,
    to_adjacency_lists,
)
from locusrank.operators.selection import LOCUS_GENE_KEY
from locusrank.plans.joins import flag_members, lookup
from locusrank.plans.scratch import materialize, materialize_with_count
from locusrank.rules import INTENDED, Rules
from locusrank.sources import files, readers
from locusrank.sources.versioned import VersionedTable


def merge_links(
    spark: SparkSession, links: str, revisions: str, output: str
) -> DataFrame:
    """Apply corrections and withdrawals to the ``merged_links`` table and return its active links."""
    base_links = readers.read_links(spark, links)
    revisions_df = readers.read_link_revisions(spark, revisions)
    fingerprint = files.fingerprint(spark, [links])
    return revise.get_active_links(
        _merge_link_table(
            base_links, revisions_df, f"{output}/merged_links", fingerprint
        )
    )


def merge_scores(
    spark: SparkSession,
    scored: str,
    revisions: str,
    output: str,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Upsert revised scores and new candidates into the ``merged_scores`` table.

    Revisions with a missing locus or gene are quarantined in the ``unusable_revisions`` table.
    """
    revisions_df = readers.read_score_revisions(spark, revisions)
    table = VersionedTable(spark, f"{output}/merged_scores", LOCUS_GENE_KEY)
    base_scores = readers.read_candidates(spark, scored, rules)
    table.create(
        revise.to_revisable_scores(base_scores),
        files.fingerprint(spark, [scored], rules.scored_settings),
    )
    VersionedTable(spark, f"{output}/unusable_revisions", ["revision_id"]).upsert(
        revise.get_invalid_score_revisions(revisions_df)
    )
    table.upsert(revise.revised_scores(table.read(), revisions_df))
    return table.read()


def refresh_lists(
    spark: SparkSession,
    gene_list: str,
    aliases: str,
    links: str,
    revisions: str,
    output: str,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Incrementally refresh the ``stored_lists`` table from link revisions and return the lists that changed.

    Only revised protein pairs are re-evaluated, and only changed lists are rebuilt.
    To support this, the job stores the underlying edges in ``stored_network`` and all links revised so
    far in ``revised_links``.
    """
    rules.require_revisable_links()
    base_links = readers.read_links(spark, links)
    revisions_df = readers.read_link_revisions(spark, revisions)
    mapping = map_identifiers(
        readers.read_gene_list(spark, gene_list),
        readers.read_aliases(spark, aliases),
        rules,
    )
    mapping, _ = materialize_mapping(mapping)
    network_table = VersionedTable(spark, f"{output}/stored_network", PAIR_KEY)
    lists_table = VersionedTable(spark, f"{output}/stored_lists", ["gene"])
    fingerprint = files.fingerprint(
        spark, [gene_list, aliases, links], rules.network_settings
    )
    network_table.create(
        build_network(filter_links_by_species(base_links, rules), mapping, rules).drop(
            "strength"
        ),
        fingerprint,
    )
    if not lists_table.exists():
        lists_table.create(
            to_adjacency_lists(network_table.read()).select("gene", "interactors")
        )

    revised_links = _merge_link_table(
        base_links.limit(0), revisions_df, f"{output}/revised_links", fingerprint
    )
    # Lists are committed last, with the network's version number. A newer network version comes from an interrupted run.
    old_edges = network_table.read(lists_table.version())
    revised_pairs = materialize(
        revise.get_revised_gene_pairs(
            base_links, materialize(revised_links), mapping, rules
        )
    )
    flagged_pairs = flag_members(
        revised_pairs, lookup(old_edges, revised_pairs, PAIR_KEY, "semi"), "was_linked"
    )
    changes, change_count = materialize_with_count(
        flagged_pairs.filter(col("linked") != col("was_linked"))
    )

    affected_edges = lookup(
        old_edges, changes.select("gene").distinct(), "gene", "semi"
    )
    new_edges = materialize(
        lookup(affected_edges, changes, PAIR_KEY, "anti").unionByName(
            changes.filter("linked").select(*PAIR_KEY)
        )
    )
    refreshed = materialize(_describe_changes(changes, to_adjacency_lists(new_edges)))
    if change_count:
        network_table.upsert(
            revised_pairs.filter("linked").select(*PAIR_KEY),
            deleted=revised_pairs.filter("NOT linked"),
        )
        list_upserts = refreshed.filter("change != 'removed'").select(
            "gene", "interactors"
        )
        lists_table.upsert(
            list_upserts,
            deleted=refreshed.filter("change = 'removed'"),
            version=network_table.version(),
        )
    return refreshed


def _merge_link_table(
    base_links: DataFrame, revisions_df: DataFrame, path: str, fingerprint: str
) -> DataFrame:
    table = VersionedTable(base_links.sparkSession, path, revise.LINK_KEY)
    table.create(revise.to_revisable_links(base_links), fingerprint)
    table.upsert(revise.revised_links(table.read(), revisions_df))
    return table.read(sifted=True)


def _describe_changes(changes: DataFrame, new_lists: DataFrame) -> DataFrame:
    is_linked = col("linked")
    change_counts = changes.groupBy("gene").agg(
        count_if(is_linked).alias("gained"), count_if(~is_linked).alias("lost")
    )
    new_size = col("interactor_count")
    change_type = when(new_size.isNull(), "removed").when(
        new_size - col("gained") + col("lost") == 0, "added"
    )
    return change_counts.join(new_lists, "gene", "left").select(
        "gene",
        change_type.otherwise("changed").alias("change"),
        "interactors",
        "gained",
        "lost",
    )
