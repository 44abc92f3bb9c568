"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from locusrank.plans.groups import MAX_GROUP_ROWS
from locusrank.plans.joins import MAX_BROADCAST_BYTES
from locusrank.sources import schemas

# Force small tables through the large-data code paths: split groups, sharded hubs and shuffle joins.
LARGE_DATA_SETTINGS = {
    MAX_GROUP_ROWS: "4",
    MAX_BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SCHEMAS = {
    "gene_list": schemas.GENE_LIST,
    "protein_aliases": schemas.ALIASES,
    "protein_links": schemas.LINKS,
    "scored_genes": {**schemas.SCORED_GENES, "curator_note": "string"},
    "interactor_lists": schemas.INTERACTOR_LISTS,
    "link_lines": schemas.LINES,
    "scored_lines": schemas.LINES,
    "link_revisions": schemas.LINK_REVISIONS,
    "score_revisions": schemas.SCORE_REVISIONS,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from dicts or from tuples of the leading columns. Omitted columns are null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark, schema, rows):
    """Create a DataFrame. ``schema`` is an input table name or a DDL string such as ``"a int, b string"``."""
    columns = SCHEMAS.get(schema) or dict(
        column.split() for column in schema.split(",")
    )
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_rows(path: Path, table_name: str, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)
    return str(path)


def write_folder(folder: Path, **tables) -> Path:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def write_text(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_text(folder: Path) -> list[str]:
    """Read part files in filename order and return their shared header followed by all data lines."""
    parts = [
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(folder.glob("part-*"))
    ]
    assert len({lines[0] for lines in parts}) == 1
    return [parts[0][0], *(line for lines in parts for line in lines[1:])]


def final_plan(rows) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect(folder: Path):
    """Open an in-process DuckDB connection with a view for each table in the data folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = folder / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order, including duplicates. Doubles use a relative tolerance, so 0 must be exact."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_order)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_equal(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] + expected[len(actual):])[:5]}"


def _normalize_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _order(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-290)
    return a == b
