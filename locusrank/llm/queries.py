"""Queries that run each operator over its full input table with production settings.

The data folder contains the ``documents``, ``labels`` and ``embeddings`` Parquet tables. Tokenizer files are loaded
from the ``tokenizers`` directory, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from locusrank.llm import (
    bpe,
    language,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
)
from locusrank.llm.embedding_dedup import find_near_duplicate_vectors
from locusrank.llm.line_dedup import deduplicate_lines
from locusrank.llm.lm_scoring import score_texts
from locusrank.llm.minhash import find_near_duplicate_texts
from locusrank.llm.sampling import bounded_sample, in_fold
from locusrank.llm.signatures import NearDuplicateConfig
from locusrank.llm.token_counts import count_tokens
from locusrank.llm.vector_codes import compress_vectors
from locusrank.plans.joins import join_group_columns, broadcast_if_small
from locusrank.plans.scratch import materialize_with_size
from locusrank.session import prepare_workers
from locusrank.sources.folder import DataFolder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = mixing.cyclic_weights(1, 2, 3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the data folder. Every job starts here, so this also prepares caller-provided sessions."""
    return prepare_workers(spark).read.parquet(DataFolder(spark, folder).path(name))


def get_tokenizer_path(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"),
        get_tokenizer_path(COUNTING_TOKENIZER, tokenizers),
    )
    return counts_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One of five folds, marked ``held_out``, is excluded from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    predictions_df = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings that share a label and are linked by a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return mixing.plan_source_mix(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    bpe_df = bpe.encode_and_decode(
        read_table(spark, folder, "documents"),
        get_tokenizer_path(TRAINING_RANKS, tokenizers),
    )
    return bpe_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, with flags for being too short or repetitive and for passing all rules."""
    docs = read_table(spark, folder, "documents")
    metrics = quality_rules.compute_text_metrics()
    rules = quality_rules.standard_rules({name: col(name) for name in metrics})
    order = quality_rules.estimate_rules(
        bounded_sample(docs, quality_rules.SAMPLE_ROWS).withColumns(metrics), rules
    )
    evaluated_df = quality_rules.apply_rules(docs.withColumns(metrics), rules, order)
    base_failed = rules["too_short"] | rules["repetitive"]
    return evaluated_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 over three-word shingles."""
    return find_near_duplicate_texts(
        read_table(spark, folder, "documents"),
        NearDuplicateConfig(shingle_words=3, percent=85),
    )


def repeated_line_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents. Return each document's line counts and a digest of its cleaned text."""
    deduped_df = deduplicate_lines(
        read_table(spark, folder, "documents"), min_documents=10, with_counts=True
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's secrets: base kind counts, a digest of base spans, all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. Labels in one of three folds, marked ``held_out``, are excluded from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    model = quality_classifier.train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scores_df = quality_classifier.score_quality(docs, model)
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model.

    One of five folds, marked ``held_out``, is excluded from training.
    """
    held_out = in_fold(1, 5)
    scores_df = score_texts(read_table(spark, folder, "documents"), training=~held_out)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's 16-byte code and quantization error, its label's total error, and the codebook digest."""
    compression = compress_vectors(
        read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    )
    label_errors = materialize_with_size(
        compression.codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return join_group_columns(
        compression.codes, broadcast_if_small(*label_errors), "label"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        *("error", "label_error"),
        lit(compression.digest()).alias("codebooks_sha256"),
    )
