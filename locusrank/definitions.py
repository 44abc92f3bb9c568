"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package keeps its definitions in its ``sql`` directory. They are written for clarity rather than scale, and the
tests compare the Spark results against them. A ``$name`` placeholder expands to the contents of ``name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


class _SqlTemplateResolver(dict):
    def __missing__(self, name: str) -> str:
        return Template(_SQL_FILES[name].read_text(encoding="utf-8")).substitute(self)


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the SQL for ``name`` and expand its placeholders. It expects views named after the input tables."""
    return _SqlTemplateResolver()[name]
