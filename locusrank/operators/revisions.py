"""Versioned upserts for the link table and the scored table.

A revisable table tracks the revision that last wrote each row and soft-deletes withdrawn links. A revision is
applied only if it is newer than the stored version, so merging feeds is idempotent and order-independent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from locusrank.functions.evidence import qualifies
from locusrank.functions.values import finite_or_null
from locusrank.operators.network import gene_pairs
from locusrank.operators.selection import LOCUS_GENE_KEY, nullify_non_finite
from locusrank.plans.joins import lookup, union_all
from locusrank.plans.scratch import materialize
from locusrank.plans.sieve import split_by_bloom_filter
from locusrank.rules import CHANNELS, INTENDED, Rules

LINK_KEY = ("protein1", "protein2")
VERSION_COLUMNS = ("issued_at", "revision_id")


def latest_revision(*value_cols: str) -> Column:
    """Aggregate revisions into a struct of the latest one, ordered by ``issued_at`` and then ``revision_id``."""
    return F.max(struct(*VERSION_COLUMNS, *value_cols))


def to_revisable_links(links: DataFrame) -> DataFrame:
    """Convert the source links to a revisable table."""
    return _init_revision_columns(
        links.select(*LINK_KEY, *CHANNELS, lit(False).alias("withdrawn"))
    )


def revised_links(table: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the rows to upsert into a revisable link table, one per changed directed pair."""
    latest = materialize(_latest_per_key(revisions, LINK_KEY, *CHANNELS, "withdrawn"))
    possible_matches, _ = split_by_bloom_filter(table, latest.select(*LINK_KEY))
    existing = (
        lookup(possible_matches, latest.select(*LINK_KEY), LINK_KEY, "semi")
        .groupBy(*LINK_KEY)
        .agg(
            latest_revision().alias("stamp"),
            bool_or(col("change") != "inserted").alias("delivered"),
        )
    )
    upserts = latest.join(existing, list(LINK_KEY), "left").filter(
        _is_newer_than(col("stamp"))
    )
    return upserts.select(
        *LINK_KEY,
        "latest.*",
        when(col("delivered"), "updated").otherwise("inserted").alias("change")
    )


def get_active_links(table: DataFrame) -> DataFrame:
    """Return the links in a revisable table that have not been withdrawn."""
    return table.filter(~col("withdrawn")).select(
        *LINK_KEY, *CHANNELS, "revision_id", "change"
    )


def get_revised_gene_pairs(
    source_links: DataFrame,
    upserts: DataFrame,
    mapping: DataFrame,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Return each gene pair affected by the link ``upserts``, and whether it is now ``linked``.

    A link in either direction connects a pair, so source rows for an unrevised direction are also checked.
    """
    reverse_keys = (
        upserts.select(*LINK_KEY[::-1])
        .toDF(*LINK_KEY)
        .join(upserts, list(LINK_KEY), "anti")
    )
    unchanged_links = lookup(
        source_links.filter(qualifies(rules)), reverse_keys, LINK_KEY, "semi"
    )
    links = upserts.unionByName(to_revisable_links(unchanged_links))
    return gene_pairs(
        links, mapping, linked=bool_or(qualifies(rules) & ~col("withdrawn"))
    )


def has_locus_and_gene() -> Column:
    """Return whether a score revision has the non-null locus and gene needed to apply it."""
    return col("loci").isNotNull() & col("gene").isNotNull()


def get_invalid_score_revisions(revisions: DataFrame) -> DataFrame:
    """Return the distinct revisions that cannot be applied, with the rejection ``reason``."""
    reason = when(col("loci").isNull(), "missing_locus").otherwise("missing_gene")
    return (
        revisions.filter(~has_locus_and_gene()).distinct().withColumn("reason", reason)
    )


def to_revisable_scores(scored: DataFrame) -> DataFrame:
    """Convert the source scored rows to a revisable table. ``previous_score`` always holds the source score."""
    return _init_revision_columns(
        nullify_non_finite(scored).withColumn("previous_score", col("rf_score"))
    )


def revised_scores(table: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the rows to upsert into a revisable scored table, matched on locus and gene."""
    valid_revisions = revisions.filter(has_locus_and_gene()).withColumn(
        "rf_score", finite_or_null(col("rf_score"))
    )
    latest = _latest_per_key(valid_revisions, LOCUS_GENE_KEY, "rf_score")
    existing = lookup(table, latest, LOCUS_GENE_KEY)
    updates = existing.filter(_is_newer_than(struct(*VERSION_COLUMNS)))
    inserts = latest.join(
        existing.select(*LOCUS_GENE_KEY).distinct(), list(LOCUS_GENE_KEY), "anti"
    )
    change_type = when(col("change") != "inserted", "updated").otherwise("inserted")
    new_values = {name: col("latest")[name] for name in ("rf_score", *VERSION_COLUMNS)}
    return (
        union_all([updates, inserts])
        .withColumns({**new_values, "change": change_type})
        .drop("latest")
    )


def get_current_scores(table: DataFrame) -> DataFrame:
    """Drop the revision metadata from a revisable scored table, leaving only the source columns."""
    return table.drop("previous_score", *VERSION_COLUMNS, "change")


def _init_revision_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "issued_at": lit(None).cast("timestamp"),
            "revision_id": lit(None).cast("long"),
            "change": lit("kept"),
        }
    )


def _latest_per_key(
    revisions: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    return revisions.groupBy(*keys).agg(latest_revision(*value_cols).alias("latest"))


def _is_newer_than(stored_version: Column) -> Column:
    latest_version = struct(
        *(col("latest")[name].alias(name) for name in VERSION_COLUMNS)
    )
    return stored_version["revision_id"].isNull() | (latest_version > stored_version)
