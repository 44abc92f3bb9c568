"""Bounded-size sampling for plan tuning and model fitting."""

import zlib
from contextlib import suppress
from heapq import nsmallest

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

SAMPLED_FILES = 8


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows. If ``df`` is a scan of many files, read only a small random subset of them."""
    file_names = {path.rpartition("/")[2] for path in df.inputFiles()}
    if len(file_names) > SAMPLED_FILES:
        selected_files = nsmallest(
            SAMPLED_FILES, file_names, key=lambda name: zlib.crc32(name.encode())
        )
        with suppress(AnalysisException):
            df = df.filter(
                df.metadataColumn("_metadata")["file_name"].isin(selected_files)
            )
    return df.sample(min(1.0, max_rows / max(df.count(), 1)), seed=0).limit(max_rows)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
