"""Reconcile two selection reports by locus-gene key and column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    rint,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from locusrank.operators.selection import LOCUS_GENE_KEY
from locusrank.plans.joins import lookup
from locusrank.plans.scratch import materialize
from locusrank.sources.schemas import ARCHIVE_HEADINGS, LOCUS_STATISTICS, REPORT

TOLERANCE = 1e-9
_COMPARED_COLUMNS = {
    name: position for position, name in enumerate(REPORT) if name not in LOCUS_GENE_KEY
}


def compare_reports(reports: DataFrame) -> DataFrame:
    """Return the ``status`` and ``differing_columns`` per locus-gene key, given a materialized union of both reports.

    The ``archived`` flag identifies each row's source. A column differs if any of the key's values in one report has
    no match in the other. Locus statistics must match within ``TOLERANCE``, and all other columns exactly. Keys with
    identical rows are detected by row hash, and keys with one row per report are compared with a join. The remaining
    keys are unpivoted and compared value by value, which supports any number of rows.
    """
    key_summary = materialize(_compare_row_hashes(reports))
    mismatched = key_summary.filter("archived AND current AND NOT same")
    single_row_keys, multi_row_keys = (
        materialize(mismatched.filter(condition).select(*LOCUS_GENE_KEY))
        for condition in ("rows = 2", "rows > 2")
    )
    diffs = _diff_single_row_keys(
        lookup(reports, single_row_keys, LOCUS_GENE_KEY, "semi")
    )
    diffs = diffs.unionByName(
        _diff_multi_row_keys(lookup(reports, multi_row_keys, LOCUS_GENE_KEY, "semi"))
    )

    status = when(~col("current"), "only_archived").when(
        ~col("archived"), "only_current"
    )
    status = status.when(col("columns").isNull(), "same").otherwise("differs")
    headings = transform(
        "columns", lambda position: lit(list(ARCHIVE_HEADINGS.values()))[position]
    )
    headings = (
        when(status == "differs", headings)
        .otherwise(array())
        .alias("differing_columns")
    )
    return lookup(key_summary, diffs, LOCUS_GENE_KEY, "left").select(
        *LOCUS_GENE_KEY, status.alias("status"), headings
    )


def _diff_single_row_keys(reports: DataFrame) -> DataFrame:
    """Return the positions of differing ``columns`` for keys with one row per report, omitting keys that match."""

    def position_if_different(position: int, name: str) -> Column:
        old, new = col(name), col(f"current_{name}")
        matches = old.eqNullSafe(new)
        if name in LOCUS_STATISTICS:
            matches |= F.abs(old - new) <= TOLERANCE
        return when(matches, None).otherwise(position)

    current = reports.filter("NOT archived").select(
        *LOCUS_GENE_KEY,
        *(col(name).alias(f"current_{name}") for name in _COMPARED_COLUMNS),
    )
    diff_positions = array_compact(
        array(
            *(
                position_if_different(position, name)
                for name, position in _COMPARED_COLUMNS.items()
            )
        )
    )
    compared = lookup(reports.filter("archived"), current, LOCUS_GENE_KEY).select(
        *LOCUS_GENE_KEY, diff_positions.alias("columns")
    )
    return compared.filter(size("columns") > 0)


def _diff_multi_row_keys(reports: DataFrame) -> DataFrame:
    """Return the positions of differing ``columns`` for keys with any number of rows, omitting keys that match."""
    cells = [
        _encode_cell(position, name) for name, position in _COMPARED_COLUMNS.items()
    ]
    values = reports.select(*LOCUS_GENE_KEY, "archived", inline(array(*cells))).groupBy(
        *LOCUS_GENE_KEY, "column", "text", "number"
    )
    values = materialize(
        values.agg(
            array_distinct(array(F.min("archived"), F.max("archived"))).alias("sides")
        )
    )
    one_sided = values.filter(size("sides") == 1).withColumn("side", col("sides")[0])
    unmatched = lookup(
        one_sided,
        _match_within_tolerance(one_sided, values),
        [*LOCUS_GENE_KEY, "column", "number"],
        "anti",
    )
    return unmatched.groupBy(*LOCUS_GENE_KEY).agg(
        sort_array(collect_set("column")).alias("columns")
    )


def _compare_row_hashes(reports: DataFrame) -> DataFrame:
    """Flag whether each key is in the ``archived`` and ``current`` reports and has the ``same`` row hashes in both."""
    archived = col("archived")
    current = col("current")
    row_hashes = reports.groupBy(
        *LOCUS_GENE_KEY, unhex(sha2(to_json(struct(*REPORT)), 256))
    )
    row_hashes = row_hashes.agg(
        bool_or(archived).alias("archived"),
        bool_or(~archived).alias("current"),
        count("*").alias("rows"),
    )
    presence_flags = (bool_or(side).alias(side) for side in ("archived", "current"))
    return row_hashes.groupBy(*LOCUS_GENE_KEY).agg(
        bool_and(archived & current).alias("same"),
        F.sum("rows").alias("rows"),
        *presence_flags,
    )


def _encode_cell(position: int, name: str) -> Column:
    """Encode a cell as a number or a hash of its text, since text can be as long as a locus's member list."""
    is_number = REPORT[name] == "double"
    text_hash = lit(None) if is_number else unhex(sha2(col(name).cast("string"), 256))
    number = col(name) if is_number else lit(None)
    return struct(
        lit(position).alias("column"), text_hash.alias("text"), number.alias("number")
    )


def _match_within_tolerance(one_sided: DataFrame, values: DataFrame) -> DataFrame:
    """Return the locus statistics that match a value in the other report within ``TOLERANCE``.

    Values are grouped into bins of width ``TOLERANCE``, so only each nearby bin's minimum and maximum need checking.
    """
    number = col("number")
    is_statistic = (
        col("column").isin([list(REPORT).index(name) for name in LOCUS_STATISTICS])
        & number.isNotNull()
    )
    join_keys = [*LOCUS_GENE_KEY, "column", "side", "bin"]
    bin_index = rint(number / TOLERANCE)
    bins = values.filter(is_statistic).select(
        "*", explode("sides").alias("side"), bin_index.alias("bin")
    )
    bins = bins.groupBy(*join_keys).agg(
        F.min(number).alias("lowest"), F.max(number).alias("highest")
    )
    probes = one_sided.filter(is_statistic).withColumn(
        "step", explode(lit([-2, -1, 0, 1, 2]))
    )
    probes = lookup(
        probes.withColumns({"side": ~col("side"), "bin": bin_index + col("step")}),
        bins,
        join_keys,
    )
    within_tolerance = (
        least(F.abs(number - col("lowest")), F.abs(number - col("highest")))
        <= TOLERANCE
    )
    return probes.filter(within_tolerance).select(*LOCUS_GENE_KEY, "column", "number")
