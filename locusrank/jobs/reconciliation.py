"""Job that reconciles an archived report with a current one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, asc_nulls_last, desc, lit

from locusrank.audits.reports import compare_reports
from locusrank.functions.lists import SEPARATOR
from locusrank.operators.selection import LOCUS_GENE_KEY
from locusrank.plans.joins import lookup, union_all
from locusrank.plans.scratch import materialize, temporary_tables
from locusrank.sources import readers, writers


def reconcile_reports(
    spark: SparkSession, archived: str, current: str, output: str
) -> DataFrame:
    """Compare two report files, with legacy or current headers, and return the differences for each winner.

    Writes the ``reconciliation`` table and a ``differences`` CSV, which lists both reports' rows consecutively for
    each mismatched locus and gene.
    """
    with temporary_tables():
        reports = {
            True: readers.read_report(spark, archived),
            False: readers.read_report(spark, current),
        }
        combined = materialize(
            union_all(
                report.withColumn("archived", lit(is_archived))
                for is_archived, report in reports.items()
            )
        )
        comparison = writers.write_table(
            compare_reports(combined), f"{output}/reconciliation"
        )
        mismatches = lookup(
            combined, comparison.filter("status != 'same'"), LOCUS_GENE_KEY
        )
        mismatches = mismatches.withColumn(
            "differing_columns", array_join("differing_columns", SEPARATOR)
        )
        mismatches = mismatches.select(
            *dict.fromkeys([*comparison.columns, "archived", *combined.columns])
        )
        writers.write_csv(
            mismatches.orderBy(*map(asc_nulls_last, LOCUS_GENE_KEY), desc("archived")),
            f"{output}/differences",
        )
    return comparison
