"""Parse, repair and compare neighbour lists supplied as delimited text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
)

from locusrank.functions.lists import (
    MISSING,
    is_symbol,
    split_items,
    split_and_trim_items,
)
from locusrank.operators.network import split_lists_into_chunks, mentions
from locusrank.plans.groups import concat_group_items
from locusrank.plans.joins import lookup, lookup_counts, union_all
from locusrank.plans.scratch import materialize


def build_neighbour_table(lists: DataFrame) -> DataFrame:
    """Return one row per gene and distinct ``neighbour``, with a ``mentions`` count and a ``mutual`` flag.

    A gene whose list has no symbols keeps one row with a null neighbour. Both directions of a pair are counted in
    one aggregation to avoid a self-join.
    """
    is_ascending = col("gene") <= col("neighbour")
    pairs = (
        mentions(lists)
        .groupBy(
            least("gene", "neighbour").alias("low"),
            greatest("gene", "neighbour").alias("high"),
        )
        .agg(
            count_if(is_ascending).alias("by_low"),
            count_if(~is_ascending).alias("by_high"),
        )
    )

    def build_edge(gene_col: str, neighbour_col: str) -> Column:
        return struct(
            col(gene_col).alias("gene"),
            col(neighbour_col).alias("neighbour"),
            col(f"by_{gene_col}").alias("mentions"),
        )

    is_mutual = (col("low") == col("high")) | (least("by_low", "by_high") > 0)
    edges = pairs.select(
        inline(array(build_edge("low", "high"), build_edge("high", "low"))),
        is_mutual.alias("mutual"),
    )
    empty_list_genes = lookup(
        lists.select("gene"), mentions(lists).select("gene").distinct(), "gene", "anti"
    )
    placeholders = empty_list_genes.select(
        "gene", lit(0).alias("mentions"), lit(False).alias("mutual")
    )
    return union_all([edges.filter(col("mentions") > 0), placeholders])


def repair_lists(lists: DataFrame) -> DataFrame:
    """Deduplicate and sort each list's symbols, and count its formatting defects.

    ``glued_items`` counts items containing a bare comma, ``fused_symbols`` counts symbols with an inner space (which
    cannot be repaired), and ``hidden_neighbours`` counts those missed by splitting only on the full separator.
    """
    raw_items = split_lists_into_chunks(lists).select(
        "gene", explode(split_items(col("interactors"))).alias("plain")
    )
    parsed_items = raw_items.select(
        "gene",
        "plain",
        posexplode(split_and_trim_items(col("plain"))).alias("place", "item"),
    )
    item = col("item")
    is_valid_symbol = is_symbol(col("item"))
    item_stats = materialize(
        parsed_items.groupBy("gene", "item").agg(
            count_if(col("place") == 1).alias("glued_items"),
            count_if(item == MISSING).alias("na_markers"),
            (is_valid_symbol & item.contains(" ")).cast("long").alias("fused_symbols"),
            (is_valid_symbol & ~bool_or(item == col("plain")))
            .cast("long")
            .alias("hidden_neighbours"),
        )
    )
    defect_counts = item_stats.groupBy("gene").agg(
        *(F.sum(name).alias(name) for name in item_stats.columns[2:])
    )
    repaired = concat_group_items(
        item_stats.filter(is_valid_symbol), ["gene"], ["item"]
    ).select("gene", item.alias("interactors"))
    return lookup_counts(
        lookup(lists.select("gene"), repaired, "gene", "left"), defect_counts, ["gene"]
    )


def compare_networks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the neighbours ``kept``, ``gained`` and ``lost`` for each gene in either network."""
    edge_diff = (
        union_all(
            [
                old.select("gene", "neighbour", lit(-1).alias("sign")),
                new.withColumn("sign", lit(1)),
            ]
        )
        .groupBy("gene", "neighbour")
        .agg(F.sum("sign").alias("sign"))
    )
    signs = {"kept": 0, "gained": 1, "lost": -1}
    return edge_diff.groupBy("gene").agg(
        *(count_if(col("sign") == sign).alias(name) for name, sign in signs.items())
    )
