"""Stateful streaming aggregations for the current state and daily volume of the revision feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from locusrank.functions.values import MICROS_PER_DAY, finite_or_null, utc_date
from locusrank.operators.revisions import LINK_KEY, latest_revision
from locusrank.operators.selection import LOCUS_GENE_KEY
from locusrank.plans.joins import union_all
from locusrank.rules import CHANNELS
from locusrank.sources import schemas
from locusrank.sources.versioned import VersionedTable
from locusrank.streaming.feeds import (
    StreamingTable,
    TriggerConfig,
    deduplicate_stream,
    start_aggregate_sink,
    read_feed,
)


def follow_link_state(
    spark: SparkSession,
    link_revisions: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingTable:
    """Maintain ``link_state``: the latest revision, revision count and first issue time of each directed pair."""
    revisions = deduplicate_stream(
        read_feed(spark, link_revisions, schemas.LINK_REVISIONS, pace), ["revision_id"]
    )
    pairs = revisions.groupBy(*LINK_KEY).agg(
        latest_revision(*CHANNELS, "withdrawn").alias("latest"),
        count("*").alias("revisions"),
        F.min("issued_at").alias("first_issued_at"),
    )
    latest_cols = [
        f"latest.{name}"
        for name in ("revision_id", *CHANNELS, "withdrawn", "issued_at")
    ]
    state = pairs.select(*LINK_KEY, *latest_cols, "revisions", "first_issued_at")
    return start_aggregate_sink(
        state, VersionedTable(spark, f"{output}/link_state", LINK_KEY), pace
    )


def follow_revision_days(
    spark: SparkSession,
    link_revisions: str,
    score_revisions: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingTable:
    """Maintain ``revision_days``: revision, late revision, removal and distinct pair counts by feed and issue date."""
    links = read_feed(spark, link_revisions, schemas.LINK_REVISIONS, pace)
    scores = read_feed(spark, score_revisions, schemas.SCORE_REVISIONS, pace)
    is_retracted = finite_or_null(col("rf_score")).isNull()
    events = _to_revision_events(links, "links", LINK_KEY, col("withdrawn")).union(
        _to_revision_events(scores, "scores", LOCUS_GENE_KEY, is_retracted)
    )

    # Streaming does not support exact distinct counts, so deduplicate revisions and pairs separately, then count.
    revisions = deduplicate_stream(
        events.drop("first", "second"), ["feed", "revision_id"]
    )
    daily_pair_key = ["feed", "issue_day", "first", "second"]
    pairs = deduplicate_stream(events.select(*daily_pair_key).dropna(), daily_pair_key)
    daily_counts = (
        union_all([revisions, pairs])
        .groupBy("feed", "issue_day")
        .agg(
            count("revision_id").alias("revisions"),
            count_if("late").alias("late_revisions"),
            count_if("removal").alias("removals"),
            count("first").alias("pairs_touched"),
        )
    )
    return start_aggregate_sink(
        daily_counts,
        VersionedTable(spark, f"{output}/revision_days", ["feed", "issue_day"]),
        pace,
    )


def _to_revision_events(
    revisions: DataFrame, feed_name: str, key_cols: tuple[str, str], is_removal: Column
) -> DataFrame:
    return revisions.select(
        lit(feed_name).alias("feed"),
        "revision_id",
        utc_date(col("issued_at")).alias("issue_day"),
        (unix_micros("received_at") - unix_micros("issued_at") > MICROS_PER_DAY).alias(
            "late"
        ),
        is_removal.alias("removal"),
        col(key_cols[0]).cast("string").alias("first"),
        col(key_cols[1]).alias("second"),
    )
