"""Task sizing based on row counts.

Adaptive query execution sizes tasks by compressed bytes, but memory use for sorts and hash tables grows with row count.
"""

from pyspark.sql import SparkSession

from locusrank.plans.groups import max_group_rows

ROWS_PER_TASK = 500_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that keeps tasks within ``ROWS_PER_TASK`` and uses all cores if the input is large enough."""
    parallelism = min(
        2 * rows // max_group_rows(spark), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, rows // ROWS_PER_TASK + 2)
