"""Data profiling and consistency checks for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from locusrank.functions.evidence import qualifies, strength, unordered_pair
from locusrank.functions.lists import is_symbol
from locusrank.functions.values import finite_or_null, or_zero
from locusrank.operators.proximity import is_known
from locusrank.plans.groups import compute_weighted_quantiles
from locusrank.plans.joins import union_all, with_group_aggregates
from locusrank.plans.scratch import materialize
from locusrank.rules import INTENDED, Rules
from locusrank.sources.schemas import LINK_SCORES

_SKETCH_MERGE_PARTITIONS = 256


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column, with the table's shape and the column's exact null and distinct counts."""
    spark = next(iter(tables.values())).sparkSession
    column_metadata = _create_literal_df(
        spark,
        [
            {
                "table_name": name,
                "column_name": column,
                "column_position": position,
                "column_count": len(df.columns),
            }
            for name, df in tables.items()
            for position, column in enumerate(df.columns, start=1)
        ],
    )
    frequencies = union_all(
        _count_column_values(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    counts = frequencies.groupBy("table_name", "column_position").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("is_null"), col("count"))).alias("null_count"),
        count_if(~col("is_null")).alias("distinct_count"),
    )
    return column_metadata.join(
        counts, ["table_name", "column_position"], "left"
    ).select(
        *column_metadata.columns,
        or_zero("row_count"),
        or_zero("null_count"),
        or_zero("distinct_count"),
    )


def audit_scored_genes(scored: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """Return one row per locus, gene and data quality ``problem`` that would silently distort the selection."""
    score = finite_or_null(col("rf_score"))
    row_count = col("row_count")
    locus_genes = scored.groupBy("loci", "gene").agg(
        count("*").alias("row_count"),
        count(score).alias("scored_rows"),
        count_if(is_known(rules)).alias("known_rows"),
        (F.min(score) < F.max(score)).alias("scores_differ"),
    )
    locus_genes = with_group_aggregates(
        locus_genes,
        ["gene"],
        known=F.max("known_rows") > 0,
        loci_differ=F.min("loci") < F.max("loci"),
    )
    has_gene = col("gene").isNotNull()
    checks = {
        "missing_locus": col("loci").isNull(),
        "missing_gene": ~is_symbol(col("gene")),
        "missing_score": col("scored_rows") < row_count,
        "repeated_pair": row_count > 1,
        "conflicting_scores": col("scores_differ"),
        "conflicting_label": has_gene & col("known") & (col("known_rows") < row_count),
        "several_loci": has_gene & col("loci_differ"),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return locus_genes.select(
        "loci", "gene", explode(problems).alias("problem"), "row_count"
    )


def audit_link_pairs(links: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """Find protein pairs that do not appear exactly once per direction with identical, non-null evidence."""
    is_forward = col("protein1") <= col("protein2")
    versions = links.groupBy(*unordered_pair(), *rules.channels).agg(
        count_if(is_forward).alias("forward_rows"),
        count_if(~is_forward).alias("reverse_rows"),
    )
    direction_counts = F.sum("forward_rows"), F.sum("reverse_rows")
    pairs = versions.groupBy("protein_a", "protein_b").agg(
        direction_counts[0].alias("forward_rows"),
        direction_counts[1].alias("reverse_rows"),
        count("*").alias("versions"),
        (
            (col("protein_a") != col("protein_b")) & (least(*direction_counts) == 0)
        ).alias("one_way"),
        (greatest(*direction_counts) > 1).alias("repeated"),
        (count("*") > 1).alias("conflicting"),
        bool_or(strength(rules.channels).isNull()).alias("null_evidence"),
    )
    return pairs.filter("one_way OR repeated OR conflicting OR null_evidence")


def profile_channels(links: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """Count the rows where each link score is null, is positive, meets the cutoff, or meets it on an unused link.

    The links are scanned once to build a frequency table, which is also used to compute the exact median.
    """
    value, row_count = col("value"), col("rows")
    frequencies = materialize(
        links.withColumn("used", qualifies(rules))
        .unpivot("used", list(LINK_SCORES), "channel", "value")
        .filter(value.isNull() | (value > 0))
        .groupBy("channel", "value")
        .agg(count("*").alias("rows"), count_if(~col("used")).alias("unused"))
    )
    cutoff = rules.min_strength or 1
    count_exprs = {
        "null_rows": when(value.isNull(), row_count),
        "positive_rows": when(value > 0, row_count),
        f"rows_from_{cutoff}": when(value >= cutoff, row_count),
        "unused_rows": when(value >= cutoff, col("unused")),
    }
    totals = frequencies.groupBy("channel").agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items()),
        (
            F.sum(value.cast("double") * row_count)
            / F.sum(count_exprs["positive_rows"])
        ).alias("mean_positive"),
    )
    medians = compute_weighted_quantiles(
        frequencies.filter(value > 0), ["channel"], median_positive=0.5
    )
    channels = _create_literal_df(
        links.sparkSession, [{"channel": name} for name in LINK_SCORES]
    )
    profile = channels.join(totals, "channel", "left").join(medians, "channel", "left")
    return profile.select(
        "channel", *map(or_zero, count_exprs), "mean_positive", "median_positive"
    )


def find_hub_proteins(
    links: DataFrame, min_share: float = 0.0005, max_error: float = 0.00005
) -> DataFrame:
    """Find proteins with at least ``min_share`` of all link endpoints, using a frequent-items sketch.

    The sketch avoids shuffling by protein. Each estimate is off by at most ``max_error`` times the total endpoint
    count. There are no false negatives, and nothing below ``min_share - 2 * max_error`` is reported. Per-task
    sketches are merged in two stages so that no single task receives them all.
    """
    max_items_tracked = int(3 / max_error)
    top_k = int(1 / (min_share - 2 * max_error)) + 1
    sketches = (
        links.select(explode(array("protein1", "protein2")).alias("protein_id"))
        .groupBy(spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .agg(
            F.expr(f"approx_top_k_accumulate(protein_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("ends"),
        )
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    # Group by a constant so that empty input yields no rows; an empty sketch has no item type.
    merged = sketches.groupBy(lit("all")).agg(
        top_items.alias("top"), F.sum("ends").alias("total_ends")
    )
    hubs = merged.select(inline("top"), "total_ends").toDF(
        "protein_id", "estimated_ends", "total_ends"
    )
    return hubs.filter(
        col("estimated_ends") >= (min_share - max_error) * col("total_ends")
    )


def _count_column_values(df: DataFrame) -> DataFrame:
    """Count occurrences of each distinct value per column. Columns of the same type share a scan and a shuffle."""
    positional_df = df.toDF(
        *(str(position) for position in range(1, len(df.columns) + 1))
    )
    positions_by_type: dict[str, list[str]] = {}
    for position, data_type in positional_df.dtypes:
        positions_by_type.setdefault(data_type, []).append(position)
    return union_all(
        positional_df.select(
            inline(
                array(
                    *(
                        struct(lit(int(pos)).alias("at"), col(pos).alias("value"))
                        for pos in positions
                    )
                )
            )
        )
        .groupBy("at", "value")
        .count()
        .select(
            col("at").alias("column_position"),
            col("value").isNull().alias("is_null"),
            "count",
        )
        for positions in positions_by_type.values()
    )


def _create_literal_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.tvf.inline(array(*structs))
