"""Reference DuckDB SQL for validating query results independently of Spark.

Each statement is stored in the `sql` folder next to its query. A `$name` placeholder includes the
statement of that name as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$([a-z_]+)")


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named SQL statement with all includes expanded."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace each `$name` in `statement` with the named statement in parentheses."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql(match.group(1))})", statement
    )
