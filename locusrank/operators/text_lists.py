"""Legacy string-based adjacency lists and counts, including their known defects.

These operators reproduce older list files and reports, which processed the lists as plain text. See
:class:`~locusrank.Rules` for the effect of each defect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    posexplode,
    right,
    struct,
    when,
)

from locusrank.functions import lists as text
from locusrank.functions.evidence import qualifies
from locusrank.operators.network import (
    build_network,
    split_lists_into_chunks,
    aggregate_and_map_protein_pairs,
    explode_symbols,
    to_adjacency_lists,
)
from locusrank.operators.proximity import DIRECT, SECONDARY, count_neighbours, is_known
from locusrank.operators.substrings import (
    count_occurrences,
    get_separator_spanning_chars,
)
from locusrank.plans.groups import (
    dispatch_by_group_size,
    concat_group_items_in_slices,
    concat_sorted,
    with_running_aggregates,
)
from locusrank.plans.joins import (
    lookup,
    lookup_counts,
    union_all,
    with_group_aggregates,
)
from locusrank.plans.scratch import (
    known_row_count,
    materialize,
    materialize_with_count,
    store_and_track_row_count,
)
from locusrank.plans.tasks import task_count
from locusrank.rules import AS_WRITTEN, Rules

_SIDES = ("incoming", "outgoing")
_ENTRY_ORDER = ("protein", "neighbour")


def build_text_lists(links: DataFrame, mapping: DataFrame, rules: Rules) -> DataFrame:
    """Build each gene's ``interactors`` list in the legacy or clean format, depending on ``rules``."""
    if rules.glued_lists:
        return glued_lists(links, mapping, rules)
    return to_adjacency_lists(materialize(build_network(links, mapping, rules)))


def glued_lists(
    links: DataFrame,
    mapping: DataFrame,
    rules: Rules = AS_WRITTEN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build each gene's ``interactors`` by concatenating its incoming and outgoing lists with a bare comma.

    Each list is sorted by protein. With ``rules.file_order``, the links must have a ``line_no``, which replaces the
    second protein in the sort key. ``by`` lists grouping columns for independent sets of links, such as deliveries.

    For hub genes, items are built and deduplicated as rows, and only concatenated into a string in the final step.
    """

    def build_regular_lists(entries: DataFrame) -> DataFrame:
        directed_lists = entries.groupBy("gene").agg(
            *(concat_sorted(side, _ENTRY_ORDER) for side in _SIDES)
        )
        return directed_lists.select(
            "gene",
            text.deduplicate_items(text.concat_lists(*_stripped_sides())).alias(
                "interactors"
            ),
        )

    def build_hub_lists(entries: DataFrame) -> DataFrame:
        hub_lists = concat_group_items_in_slices(
            materialize(_build_concatenated_items(entries)),
            ["gene"],
            ["neighbour"],
            ["position"],
        )
        return hub_lists.select("gene", col("neighbour").alias("interactors"))

    lists = dispatch_by_group_size(
        _build_list_entries(links, mapping, rules, by),
        ["gene"],
        build_regular_lists,
        build_hub_lists,
    )
    return lists.select("gene.*", "interactors") if by else lists


def glued_items(
    links: DataFrame, mapping: DataFrame, rules: Rules = AS_WRITTEN
) -> DataFrame:
    """Return the items of :func:`glued_lists` as rows of ``gene``, ``neighbour`` and a ``position`` sort key.

    Regular-sized lists are concatenated and split again in a single shuffle. Only hub lists are processed as rows.
    """

    def build_regular_items(entries: DataFrame) -> DataFrame:
        directed_lists = entries.repartition(num_partitions, "gene").groupBy("gene")
        directed_lists = directed_lists.agg(
            *(concat_sorted(side, _ENTRY_ORDER) for side in _SIDES)
        )
        distinct_items = array_distinct(
            text.split_items(text.concat_lists(*_stripped_sides()))
        )
        items = directed_lists.select(
            "gene", posexplode(distinct_items).alias("place", "neighbour")
        )
        position = struct(lit(0).cast("long").alias("piece"), "place")
        return items.select("gene", "neighbour", position.alias("position"))

    entries = _build_list_entries(links, mapping, rules)
    num_partitions = task_count(links.sparkSession, known_row_count(entries))
    return dispatch_by_group_size(
        entries, ["gene"], build_regular_items, _build_concatenated_items
    )


def count_in_text(
    scored: DataFrame, lists: DataFrame, rules: Rules = AS_WRITTEN
) -> DataFrame:
    """Compute direct and secondary counts per scored gene, including null, with the defects enabled in ``rules``."""
    genes, spanning_chars = _summarise_scored_genes(scored, rules)
    chunks = materialize(
        split_lists_into_chunks(lists.dropna(subset="gene"), spanning_chars)
    )
    if rules.glued_lists:
        items = chunks.select(
            "gene", explode(text.split_items(col("interactors"))).alias("neighbour")
        )
    else:
        items = explode_symbols(chunks).distinct()
    counts = _count_items(genes, items, rules)
    return (
        _with_occurrences(counts, chunks, genes) if rules.substring_matches else counts
    )


def count_in_pairs(
    scored: DataFrame,
    items: DataFrame,
    rules: Rules,
    order: str = "neighbour",
    plain_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the same counts as :func:`count_in_text` from a materialized table with one row per list item.

    ``order`` names the column that sorts the items within a list. To count the same items under several rule sets,
    pass their materialized :func:`count_neighbours` result as ``plain_counts``.
    """
    genes, spanning_chars = _summarise_scored_genes(scored, rules)
    counts = _count_items(genes, items, rules, plain_counts)
    if not rules.substring_matches:
        return counts

    if spanning_chars:
        ends_run = (
            ~right(concat(lit(text.SEPARATOR), "neighbour"), lit(1)).isin(
                *spanning_chars
            )
        ).cast("int")
        runs = with_running_aggregates(
            items, ["gene"], [order], closed=ends_run
        ).groupBy("gene", (col("closed") - ends_run).alias("run"))
        items = runs.agg(concat_sorted("neighbour", [order]))
        order = "run"
    items = with_group_aggregates(items, ["gene"], start=F.min(order))
    chunks = items.select("gene", "neighbour", col(order) == col("start")).toDF(
        "gene", "interactors", "first"
    )
    return _with_occurrences(counts, materialize(chunks), genes)


def _build_list_entries(
    links: DataFrame, mapping: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize one row per gene and neighbour, with its text for the ``incoming`` and ``outgoing`` lists.

    With ``by``, ``gene`` is a struct of those columns and the gene. In file order, each input line gets its own rows.
    """
    pairs = aggregate_and_map_protein_pairs(
        links.filter(qualifies(rules)),
        mapping,
        [*by, "protein1", "line_no"] if rules.file_order else by,
        from_a=count_if(col("protein1") <= col("protein2")),
        from_b=count_if(col("protein1") >= col("protein2")),
    )

    def build_entry(endpoint: str, other: str) -> Column:
        gene = col(f"gene_{endpoint}").alias("gene")
        return struct(
            struct(*by, gene).alias("gene") if by else gene,
            (
                struct("protein1", "line_no")
                if rules.file_order
                else col(f"protein_{other}")
            ).alias("protein"),
            col(f"gene_{other}").alias("neighbour"),
            _repeat_symbol(col(f"gene_{other}"), col(f"from_{other}")).alias(
                "incoming"
            ),
            _repeat_symbol(col(f"gene_{other}"), col(f"from_{endpoint}")).alias(
                "outgoing"
            ),
        )

    num_endpoints = when(col("protein_a") == col("protein_b"), 1).otherwise(2)
    return store_and_track_row_count(
        pairs.select(
            inline(
                F.slice(
                    array(build_entry("a", "b"), build_entry("b", "a")),
                    1,
                    num_endpoints,
                )
            )
        )
    )


def _build_concatenated_items(entries: DataFrame) -> DataFrame:
    """Build deduplicated list items as rows, concatenating only the entries that merge in the legacy format.

    A symbol ending in NA merges with the next one, and the two entries at the incoming/outgoing boundary merge.
    Each segment (``piece``) is indexed from that boundary, decreasing in the incoming list and increasing in the
    outgoing list.
    """
    ends_segment = {
        side: (col(side).isNotNull() & ~col(side).endswith(text.MISSING)).cast("int")
        for side in _SIDES
    }
    indexed = with_running_aggregates(
        entries,
        ["gene"],
        _ENTRY_ORDER,
        **{f"{side}_piece": ends_segment[side] for side in _SIDES},
    )
    indexed = indexed.withColumns(
        {f"{side}_piece": col(f"{side}_piece") - ends_segment[side] for side in _SIDES}
    )
    indexed = materialize(indexed)
    incoming, outgoing = (
        indexed.select(
            "gene", *_ENTRY_ORDER, side, col(f"{side}_piece").alias("piece")
        ).dropna(subset=side)
        for side in _SIDES
    )
    segment_id = col("piece")
    incoming = with_group_aggregates(
        incoming, ["gene"], seam=F.max(segment_id)
    ).withColumn("piece", segment_id - col("seam"))
    segments = union_all([incoming, outgoing]).groupBy("gene", "piece")
    segments = segments.agg(*(concat_sorted(side, _ENTRY_ORDER) for side in _SIDES))
    segment_text = when(
        segment_id == 0, text.concat_lists(*_stripped_sides())
    ).otherwise(coalesce(*_stripped_sides()))
    items = segments.select(
        "gene",
        "piece",
        posexplode(text.split_items(segment_text)).alias("place", "neighbour"),
    )
    return items.groupBy("gene", "neighbour").agg(
        F.min(struct("piece", "place")).alias("position")
    )


def _stripped_sides() -> list[Column]:
    return [text.strip_missing_marker(col(side)) for side in _SIDES]


def _with_occurrences(
    counts: DataFrame, chunks: DataFrame, genes: DataFrame
) -> DataFrame:
    """Replace the direct count with the number of substring matches of known symbols in the gene's list."""
    chunk_text = concat(
        when(col("first"), "").otherwise(text.SEPARATOR), "interactors"
    ).alias("text")
    known = genes.filter("known").select("gene")
    occurrences = count_occurrences(
        chunks.select("gene", chunk_text), "gene", "text", known
    ).toDF("gene", DIRECT)
    return lookup_counts(counts.drop(DIRECT), occurrences, ["gene"]).select(
        "gene", DIRECT, SECONDARY
    )


def _summarise_scored_genes(scored: DataFrame, rules: Rules) -> tuple[DataFrame, str]:
    """Return each gene's row count and ``known`` flag, plus the separator-spanning characters of known symbols."""
    genes = scored.groupBy("gene").agg(
        count("*").alias("scored_rows"), bool_or(is_known(rules)).alias("known")
    )
    genes, num_with_commas = materialize_with_count(
        genes, col("known") & col("gene").contains(",")
    )
    return genes, (
        get_separator_spanning_chars(genes.filter("known").select("gene"))
        if num_with_commas
        else ""
    )


def _count_items(
    genes: DataFrame,
    items: DataFrame,
    rules: Rules,
    plain_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute each gene's direct and secondary counts from its list items.

    With ``rules.null_matches``, a gene without a list gets a null item. This does not affect the ``plain_counts``
    of genes that have a list.
    """
    count_dfs, pending_dfs = (
        ([], [items.select("gene", "neighbour")])
        if plain_counts is None
        else ([plain_counts], [])
    )
    if rules.null_matches:
        linked_genes = (
            (items if plain_counts is None else plain_counts).select("gene").distinct()
        )
        isolated_genes = materialize(
            lookup(genes.select("gene"), linked_genes, "gene", "anti")
        )
        pending_dfs.append(
            isolated_genes.withColumn("neighbour", lit(None).cast("string"))
        )
    if pending_dfs:
        count_dfs.append(
            count_neighbours(
                union_all(pending_dfs),
                materialize(genes.filter("known").select("gene")),
            )
        )
    counts = lookup_counts(genes, union_all(count_dfs), ["gene"])
    multiplier = col("scored_rows") if rules.count_repeats else 1
    return counts.select("gene", DIRECT, (col(SECONDARY) * multiplier).alias(SECONDARY))


def _repeat_symbol(symbol: Column, link_count: Column) -> Column:
    """Repeat the symbol once per link row, omitting copies that cannot affect the list. Return null for no rows.

    Three copies are enough: adjacent text can only alter the first and last, and those between deduplicate to one.
    The exception is a symbol ending in NA, which merges with its own repeats, so every copy is kept.
    """
    num_repeats = when(symbol.endswith(text.MISSING), link_count).otherwise(
        least(link_count, lit(3))
    )
    return when(
        link_count > 0,
        array_join(array_repeat(symbol, num_repeats.cast("int")), text.SEPARATOR),
    )
