"""Audit dropped records and ambiguous mappings when building the network from gene symbols and links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    upper,
    when,
)

from locusrank.functions.evidence import has_evidence, qualifies, unordered_pair
from locusrank.functions.values import coalesce_false
from locusrank.operators.mapping import (
    get_distinct_genes,
    matches_species,
    get_protein_aliases,
)
from locusrank.plans.groups import collect_items
from locusrank.plans.joins import flag_members, lookup
from locusrank.plans.scratch import materialize
from locusrank.plans.spreading import SaltedJoinLayout, aggregate_small_groups
from locusrank.rules import INTENDED, Rules

LINK_STAGES = ("all", "one_end_mapped", "both_ends_mapped", "any_evidence", "confident")

# Status of a mapped gene, indexed by the furthest filter stage that any of its links reaches.
_LINK_STATUSES = ("no_listed_neighbour", "no_evidence", "not_confident", "connected")


def find_identifier_conflicts(
    gene_list: DataFrame, aliases: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Find unmapped genes, genes that match multiple proteins, and proteins assigned to multiple genes."""
    genes = get_distinct_genes(gene_list)
    protein_aliases = get_protein_aliases(aliases, rules).distinct()
    matches = materialize(
        lookup(protein_aliases, genes.withColumn("name", upper("gene")), "name").select(
            "gene", "protein_id"
        )
    )
    mapping = matches.groupBy("gene").agg(F.min("protein_id").alias("protein_id"))

    def find_one_to_many(
        pairs: DataFrame, kind: str, key_col: str, member_col: str
    ) -> DataFrame:
        duplicate_keys = (
            pairs.groupBy(key_col).count().filter("count > 1").select(key_col)
        )
        conflicts = lookup(pairs, duplicate_keys, key_col, "semi")
        return conflicts.select(
            lit(kind).alias("kind"),
            col(key_col).alias("subject"),
            col(member_col).alias("member"),
        )

    ambiguous = find_one_to_many(matches, "ambiguous_gene", "gene", "protein_id")
    shared = find_one_to_many(mapping, "shared_protein", "protein_id", "gene")
    unmapped = genes.join(mapping, "gene", "anti").select(
        lit("unmapped_gene").alias("kind"),
        col("gene").alias("subject"),
        array().alias("items"),
    )
    findings = collect_items(
        materialize(ambiguous.union(shared)), ["kind", "subject"], "member"
    ).union(unmapped)
    return findings.select(
        "kind",
        "subject",
        size("items").cast("long").alias("member_count"),
        col("items").alias("members"),
    )


def audit_gene_coverage(
    genes: DataFrame,
    gene_list: DataFrame,
    mapping: DataFrame,
    links: DataFrame,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Return each gene's ``status``: ``connected`` if it is in the network, otherwise the stage that drops it."""
    support_level = (
        when(qualifies(rules), 3).when(has_evidence(rules.channels), 2).otherwise(1)
    )
    species_links = links.filter(
        matches_species("protein1", rules) | matches_species("protein2", rules)
    )
    pairs = _flag_mapped_ends(
        species_links.groupBy(*unordered_pair()).agg(
            F.max(support_level).alias("support")
        ),
        mapping,
    )

    def build_endpoint(side: str, other_side: str) -> Column:
        stage_reached = when(col(f"mapped_{other_side}"), col("support")).otherwise(0)
        return struct(
            col(f"protein_{side}").alias("protein_id"), stage_reached.alias("reach")
        )

    endpoints = pairs.select(
        inline(array(build_endpoint("a", "b"), build_endpoint("b", "a")))
    )
    max_stages = endpoints.groupBy("protein_id").agg(F.max("reach").alias("reach"))
    listed_genes = gene_list.select("gene").distinct().withColumn("listed", lit(True))
    joined = genes.join(listed_genes, "gene", "left").join(
        lookup(mapping, max_stages, "protein_id", "left"), "gene", "left"
    )
    status = (
        when(col("listed").isNull(), "not_listed")
        .when(col("protein_id").isNull(), "unmapped")
        .when(col("reach").isNull(), "no_links")
        .otherwise(get(lit(list(_LINK_STATUSES)), "reach"))
    )
    return joined.select("gene", "protein_id", status.alias("status"))


def count_link_stages(
    links: DataFrame, mapping: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Count the link rows, protein pairs and proteins remaining after each of the ``LINK_STAGES``.

    Links are aggregated once by pair and then by protein. All distinct counts are derived from the last stage
    that each pair or protein reaches.
    """
    is_supported = has_evidence(rules.channels)
    pairs = aggregate_small_groups(
        links.select(
            *unordered_pair(),
            is_supported.alias("supported"),
            qualifies(rules).alias("qualifies"),
        ),
        ["protein_a", "protein_b"],
        F.count("*").alias("rows"),
        count_if("supported").alias("supported"),
        count_if(col("supported") & col("qualifies")).alias("confident"),
    )
    join_layout = SaltedJoinLayout(links.select(explode(array("protein1", "protein2"))))
    mapped_proteins = materialize(
        mapping.select("protein_id", lit(True).alias("mapped")).distinct()
    )
    for join_key, flag in (("protein_a", "mapped_a"), ("protein_b", "mapped_b")):
        pairs = join_layout.lookup(
            pairs, mapped_proteins.toDF(join_key, flag), join_key, "left"
        ).withColumn(flag, coalesce_false(flag))
    either_mapped = col("mapped_a") | col("mapped_b")
    both_mapped = col("mapped_a") & col("mapped_b")
    stage_filters = [
        (lit(True), "rows"),
        (either_mapped, "rows"),
        (both_mapped, "rows"),
        (both_mapped, "supported"),
        (both_mapped, "confident"),
    ]
    stage_counts = {
        stage: condition.cast("int") * col(count_col)
        for stage, (condition, count_col) in enumerate(stage_filters, start=1)
    }

    # Count each pair at its first endpoint only, to avoid double counting.
    endpoints = pairs.select("*", posexplode(array("protein_a", "protein_b")))
    is_first_endpoint = col("pos") == 0
    proteins = endpoints.groupBy("col").agg(
        F.max(sum((count > 0).cast("int") for count in stage_counts.values())).alias(
            "last_stage"
        ),
        *(
            F.sum(when(is_first_endpoint, count)).alias(f"rows_{stage}")
            for stage, count in stage_counts.items()
        ),
        *(
            count_if(is_first_endpoint & (count > 0)).alias(f"pairs_{stage}")
            for stage, count in stage_counts.items()
        ),
    )
    stage_structs = [
        struct(
            lit(stage).alias("stage"),
            lit(name).alias("stage_name"),
            coalesce(F.sum(f"rows_{stage}"), lit(0)).alias("link_rows"),
            coalesce(F.sum(f"pairs_{stage}"), lit(0)).alias("protein_pairs"),
            count_if(col("last_stage") >= stage).alias("proteins"),
        )
        for stage, name in enumerate(LINK_STAGES, start=1)
    ]
    return proteins.agg(array(*stage_structs).alias("stages")).select(inline("stages"))


def _flag_mapped_ends(pairs: DataFrame, mapping: DataFrame) -> DataFrame:
    proteins = mapping.select("protein_id").distinct()
    flagged = flag_members(pairs, proteins.toDF("protein_a"), "mapped_a")
    return flag_members(flagged, proteins.toDF("protein_b"), "mapped_b")
