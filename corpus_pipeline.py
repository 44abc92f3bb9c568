"""Pipeline from raw documents to training token ids: filter, clean, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output and the data directory. All stages but the last preserve their
input columns, whatever their names. Every stage processes full texts and returns no rows for empty input.
Each output is checkpointed as Parquet in the shared checkpoint directory before the next stage reads it, so losing an
executor recomputes at most part of one stage.
"""

import argparse
import logging
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from locusrank.llm import bpe, mixing
from locusrank.llm.line_dedup import deduplicate_lines
from locusrank.llm.minhash import drop_near_duplicates
from locusrank.llm.quality_classifier import is_high_quality, train_quality_model
from locusrank.llm.queries import (
    SOURCE_WEIGHTS,
    TRAINING_RANKS,
    read_table,
    get_tokenizer_path,
)
from locusrank.llm.texts import null_to_empty
from locusrank.plans.scratch import materialize_with_count, release, temporary_tables
from locusrank.session import build_session, prepare_workers

logger = logging.getLogger(__name__)


class StageReport(NamedTuple):
    stage: str
    rows_in: int
    rows_out: int
    seconds: float


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table.

    Null texts and texts with no words are always dropped. A score of exactly 0.5 passes, and all other texts get that
    score when there are no labels. Duplicate rows are kept or dropped together.
    """
    return docs.filter(
        is_high_quality(train_quality_model(docs, read_table(spark, sf_dir, "labels")))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, and recompute ``n_chars`` if present.

    The first occurrence is kept, so a heavily duplicated text remains only in the document with the smallest id.
    Documents left with no words, including null texts, are dropped. Duplicate rows count as one document and are
    all kept.
    """
    prepare_workers(spark)
    cleaned = deduplicate_lines(docs, min_documents=10, keep_first=True).filter(
        col("text").rlike(r"\S")
    )
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (five-word shingle similarity of at least 0.8).

    Duplicate rows collapse to one. Rows with a null id or no words never match another row.
    """
    prepare_workers(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights. Copies keep their ``doc_id``.

    The null source sorts last. Null texts and texts with no words are never sampled, and duplicate rows are sampled
    equally often.
    """
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``token_ids`` and ``n_tokens``, with ``round_trip`` true if the ids decode to its text.

    Null texts produce no tokens, and duplicate rows are each encoded. Only the id, language and source pass through.
    """
    prepare_workers(spark)
    return bpe.encode_and_decode(docs, get_tokenizer_path(TRAINING_RANKS)).select(
        *("doc_id", "lang", "source", "token_ids"),
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == null_to_empty("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run_stages(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[StageReport]]:
    """Return the final output and a report for each stage. Rows are counted on write to avoid an extra scan."""
    docs = read_table(spark, sf_dir, "documents")
    reports = []
    rows_in = docs.count()
    for name, stage in STAGES:
        stage_input, start_time = docs, time.monotonic()
        with temporary_tables() as retain:
            docs, rows_out = materialize_with_count(stage(spark, stage_input, sf_dir))
            retain(docs)
        release(stage_input)
        reports.append(
            StageReport(name, rows_in, rows_out, time.monotonic() - start_time)
        )
        logger.info("%s: %d rows in, %d out, %.0f s", *reports[-1])
        rows_in = rows_out
    return docs, reports


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final output remains in the checkpoint directory."""
    return run_stages(spark, sf_dir)[0]


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
