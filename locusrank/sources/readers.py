"""Readers for input tables stored as Parquet or as delimited text with a header.

Types are declared, never inferred from the values. A missing column fails before any data is read, and a
malformed value fails the run. Parse files known to contain malformed lines with :mod:`.deliveries` first.
"""

import csv
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from locusrank.functions.lists import MISSING, is_symbol
from locusrank.rules import CHANNELS, Rules, RulesError
from locusrank.sources import files, schemas
from locusrank.sources.records import read_records

ColumnRenamer = Callable[[list[str]], list[str]]


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def read_gene_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the genes of interest."""
    return read_table(spark, path, schemas.GENE_LIST)


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Read protein aliases. The ID column may be named ``protein_id`` or ``STRING_id``."""

    def rename_columns(names: list[str]) -> list[str]:
        return (
            names
            if "protein_id" in names
            else ["protein_id" if name == "string_id" else name for name in names]
        )

    return read_table(spark, path, schemas.ALIASES, naming=rename_columns)


def read_links(
    spark: SparkSession,
    path: str,
    channels: Sequence[str] = CHANNELS,
    with_line_no: bool = False,
) -> DataFrame:
    """Read directed protein links. Unless ``protein1`` and ``protein2`` both exist, the first two columns are used.

    ``with_line_no`` adds ``line_no``, a sort key that orders rows by file path, then by position within the file.
    """
    endpoint_columns = ["protein1", "protein2"]

    def rename_columns(names: list[str]) -> list[str]:
        return (
            names
            if set(endpoint_columns) <= set(names)
            else endpoint_columns[: len(names)] + names[2:]
        )

    links = read_table(
        spark,
        path,
        schemas.LINKS,
        required=[*endpoint_columns, *channels],
        naming=rename_columns,
    )
    if not with_line_no:
        return links
    block_columns = (
        links.metadataColumn("_metadata")[name].alias(name)
        for name in ("file_path", "file_block_start")
    )
    return links.withColumn(
        "line_no", struct(*block_columns, monotonically_increasing_id().alias("place"))
    )


def read_candidates(spark: SparkSession, path: str, rules: Rules) -> DataFrame:
    """Read a scored table using the column settings in ``rules``."""
    return read_scored_genes(spark, path, *rules.scored_settings)


def read_scored_genes(
    spark: SparkSession,
    path: str,
    score_column: int | str = 4,
    column_mapping: Mapping[str, str] | None = None,
    optional_annotations: bool = False,
) -> DataFrame:
    """Read candidate genes and their loci. ``score_column``, a name or a 1-based position, becomes ``rf_score``.

    If it names another method's score, that column is also retained. ``column_mapping`` maps canonical column names
    to source names. A source column that collides with a mapped name is prefixed with ``other_``. With
    ``optional_annotations``, only the locus, gene, score and mapped columns are required; other missing ones are null.
    """
    sources = {
        canonical.lower(): source.lower()
        for canonical, source in (column_mapping or {}).items()
    }
    if unknown := sources.keys() - schemas.SCORED_GENES.keys():
        raise RulesError(
            f"a scored table has no column {', '.join(sorted(unknown))} to rename"
        )
    score_source = (
        score_column.lower() if isinstance(score_column, str) else score_column
    )
    score_target = score_source if score_source in schemas.SCORERS else "rf_score"
    sources = {**sources, score_target: score_source}

    def rename_columns(names: list[str]) -> list[str]:
        def resolve_name(position: int, name: str) -> str:
            matches = [
                canonical
                for canonical, source in sources.items()
                if source in (position, name)
            ]
            return (
                matches[-1] if matches else f"other_{name}" if name in sources else name
            )

        return [
            resolve_name(position, name) for position, name in enumerate(names, start=1)
        ]

    expected = [
        "loci",
        "gene",
        *(() if optional_annotations else ("training_score", *schemas.ANNOTATIONS)),
    ]
    df = read_table(
        spark,
        path,
        schemas.SCORED_GENES,
        required=dict.fromkeys([*expected, *sources]),
        naming=rename_columns,
    )
    null_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in schemas.SCORED_GENES.items()
        if name not in df.columns
    }
    return df.withColumns({**null_columns, "rf_score": col(score_target)})


def read_interactor_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read one neighbour list per gene. Text input is tab-separated and unquoted, with no line length limit."""
    return read_table(spark, path, schemas.INTERACTOR_LISTS, delimiter="\t", quote="")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a selection report with archived or current headers. Empty strings and ``NA`` become null."""
    header_to_column = {
        header.lower(): name for name, header in schemas.ARCHIVE_HEADINGS.items()
    }

    def rename_columns(names: list[str]) -> list[str]:
        return [header_to_column.get(name, name) for name in names]

    report = read_table(
        spark, path, schemas.REPORT, naming=rename_columns, multiline=True
    ).select(*schemas.REPORT)
    string_columns = [
        name for name, data_type in schemas.REPORT.items() if data_type == "string"
    ]
    return report.withColumns(
        {name: when(is_symbol(col(name)), col(name)) for name in string_columns}
    )


def read_link_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Read corrections and withdrawals of protein links."""
    return read_table(spark, path, schemas.LINK_REVISIONS)


def read_score_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Read revised model scores and new candidates."""
    return read_table(spark, path, schemas.SCORE_REVISIONS)


def read_table(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    *,
    required: Iterable[str] | None = None,
    naming: ColumnRenamer = list,
    delimiter: str | None = None,
    quote: str = '"',
    multiline: bool = False,
) -> DataFrame:
    """Read a file or directory, lowercasing column names and casting to ``schema``. Extra columns pass through.

    Args:
        required: Required columns. Defaults to all columns in ``schema``.
        naming: Maps the source column names to the output names.
        delimiter: Text only. Defaults to tab, comma or space, checked against the header in that order.
        multiline: Text only. Allows line breaks in quoted fields, at the cost of an extra pass over the files.
    """

    def resolve_columns(source_names: list[str]) -> list[str]:
        names = naming([name.strip().lower() for name in source_names])
        missing = [name for name in required or schema if name not in names]
        if missing:
            raise MissingColumnError(
                f"{path} lacks {', '.join(missing)}; it has {', '.join(source_names) or 'no header'}"
            )
        return names

    files.require_data(spark, path)
    if files.is_parquet(spark, path):
        df = spark.read.parquet(path)
        df = df.toDF(*resolve_columns(df.columns))
    else:
        df = _read_text(
            spark, path, schema, resolve_columns, delimiter, quote, multiline
        )
    columns_to_cast = [
        name
        for name, source_type in df.dtypes
        if schema.get(name, source_type) != source_type
    ]
    return (
        df.withColumns(
            {name: _cast_or_raise(name, schema[name]) for name in columns_to_cast}
        )
        if columns_to_cast
        else df
    )


def _read_text(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    naming: ColumnRenamer,
    delimiter: str | None,
    quote: str,
    multiline: bool,
) -> DataFrame:
    header = _read_first_line(spark, path)
    delimiter = delimiter or next((sep for sep in "\t, " if sep in header), "\t")
    source_names = next(csv.reader([header], delimiter=delimiter))
    names = naming(source_names)
    # Doubles are cast later because the CSV reader accepts only one spelling each of NaN and infinity.
    types = [schema.get(name, "string").replace("double", "string") for name in names]
    schema_ddl = schemas.to_ddl(dict(zip(source_names, types)))
    options = {
        "sep": delimiter,
        "quote": quote,
        "escape": '"',
        "nullValue": MISSING,
        "mode": "FAILFAST",
    }
    if multiline:
        fields = from_csv("record", schema_ddl, options)
        return (
            read_records(spark, path, header).select(inline(array(fields))).toDF(*names)
        )
    return spark.read.csv(
        path, schema=schema_ddl, header=True, enforceSchema=False, **options
    ).toDF(*names)


def _cast_or_raise(name: str, data_type: str) -> Column:
    value = col(name)
    error_message = concat(
        lit(f"{name} must be {data_type}, but holds "), value.cast("string")
    )
    return coalesce(
        value.try_cast(data_type), when(value.isNotNull(), raise_error(error_message))
    )


def _read_first_line(spark: SparkSession, path: str) -> str:
    first_block_lines = spark.read.text(path).filter(
        (col("_metadata.file_block_start") == 0) & (col("value") != "")
    )
    first_row = first_block_lines.first()
    return first_row.value if first_row else ""
