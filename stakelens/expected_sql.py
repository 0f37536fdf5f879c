"""Reference DuckDB queries used to validate the output of the Spark jobs.

Each statement is a file in the ``sql`` folder of the package that defines the query. A ``${name}``
placeholder expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_expected_sql(name: str) -> bool:
    """Return whether a reference statement with this name exists."""
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Load the named statement and expand its includes. The SQL expects views named after the input tables."""
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_expected_sql(match[1])})", statement
    )
