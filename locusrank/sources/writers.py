"""Writers for job outputs.

Each output is a directory of part files that is overwritten on each run. Writing to a directory that contains
anything other than a previous run's output fails, so a mistyped path cannot destroy unrelated files.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    format_string,
    left,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    when,
)

from locusrank.functions.lists import MISSING
from locusrank.sources import files
from locusrank.sources.schemas import ARCHIVE_HEADINGS

# Report columns whose output header differs from the column name.
REPORT_HEADERS = {
    name: ARCHIVE_HEADINGS[name] for name in ("loci", "gene", "rf_score", "locus_genes")
}

_LIST_HEADERS = ("Gene", "interactors")
_TEXT_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_OPTIONS = dict(_TEXT_OPTIONS, nullValue=MISSING, escape='"')
# Spark quotes a line that starts with the comment character, so use one that no gene symbol starts with.
_UNQUOTED_OPTIONS = dict(
    _TEXT_OPTIONS, sep="\t", quote="", escapeQuotes=False, emptyValue="", comment="\t"
)

# Matches names that are not hidden and do not start with "part-".
_NON_OUTPUT_FILES_GLOB = "{[!_.p]*,p,p[!a]*,pa,pa[!r]*,par,par[!t]*,part,part[!-]*}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet and return a DataFrame that reads them back."""
    _overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header, using ``NA`` for nulls and preserving whitespace."""
    _overwrite_writer(rows, path).csv(path, **_CSV_OPTIONS)


def write_csv_partitions(
    rows: DataFrame, path: str, partition_column: str, header: bool = True
) -> None:
    """Write CSV partitioned by ``partition_column``, overwriting only the partitions present in ``rows``."""
    _partition_overwrite_writer(rows, path, partition_column).options(
        **_CSV_OPTIONS
    ).csv(path, header=header)


def partition_dir_name(value: Column, shown: Column) -> Column:
    """Build a path-safe name from ``shown`` plus a hash of ``value`` to avoid collisions. Null maps to ``none``."""
    slug = left(regexp_replace(shown, "[^A-Za-z0-9_]+", "-"), lit(60))
    return coalesce(
        concat(slug, lit("-"), left(sha2(value, 256), lit(12))), lit("none")
    )


def write_report(report: DataFrame, path: str, archive_headings: bool = False) -> None:
    """Write the selection report, sorted by locus (nulls last) across part files in filename order."""
    sorted_report = report.orderBy(asc_nulls_last("loci"), asc_nulls_last("gene"))
    write_csv(
        sorted_report.withColumnsRenamed(
            ARCHIVE_HEADINGS if archive_headings else REPORT_HEADERS
        ),
        path,
    )


def write_interactor_lists(lists: DataFrame, path: str) -> None:
    """Write interactor lists as unquoted TSV with the header ``Gene``, ``interactors``."""
    _overwrite_writer(_select_list_columns(lists), path).options(
        **_UNQUOTED_OPTIONS
    ).csv(path)


def write_list_partitions(
    lists: DataFrame, partition_values: DataFrame, path: str
) -> None:
    """Write one list partition per row of the single-column ``partition_values``. Empty partitions are header-only."""
    (partition_column,) = partition_values.columns
    header_rows = partition_values.join(
        lists.select(partition_column).distinct(), partition_column, "anti"
    ).select(*map(lit, _LIST_HEADERS), partition_column)
    for df, header in (
        (_select_list_columns(lists, partition_column), True),
        (header_rows, False),
    ):
        _partition_overwrite_writer(df, path, partition_column).options(
            **_UNQUOTED_OPTIONS
        ).csv(path, header=header)


def _select_list_columns(lists: DataFrame, *extra_columns: str) -> DataFrame:
    return lists.select(
        *(_require_single_line(name).alias(name) for name in _LIST_HEADERS),
        *extra_columns,
    )


def _partition_overwrite_writer(
    rows: DataFrame, path: str, partition_column: str
) -> DataFrameWriter:
    writer = _overwrite_writer(
        rows.hint("rebalance", partition_column), f"{path}/{partition_column}=*"
    )
    return writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_column
    )


def _require_single_line(name: str) -> Column:
    """Fail on tabs and line breaks, which unquoted fields cannot contain. Replacing them could merge two genes."""
    error_message = format_string(
        "the gene '%s' or a neighbour has a tab or a line break in its symbol", "gene"
    )
    return when(col(name).rlike("[\t\r\n]"), raise_error(error_message)).otherwise(
        col(name)
    )


def _overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    spark = rows.sparkSession
    if files.is_file(spark, path) or files.glob_entries(
        spark, f"{path}/{_NON_OUTPUT_FILES_GLOB}"
    ):
        raise FileExistsError(
            f"{path} is not the output of an earlier run; refusing to replace it"
        )
    return rows.write.mode("overwrite")
