"""Reference implementations of the queries in plain SQL (DuckDB dialect) over the input tables.

The statements are not tuned for scale and share no code with the Spark jobs, so the tests can compare the two.
Each file is named after the result it computes, and may select from other files by name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*.sql")}
NAMES = frozenset(_SQL_FILES)

# The <space> placeholder in a regex character class expands to all Unicode whitespace.
_WHITESPACE_CHARS = r"\s\pZ\v\x1c-\x1f\x85"


def _read_sql(name: str) -> str:
    return (
        _SQL_FILES[name]
        .read_text(encoding="utf-8")
        .replace("<space>", _WHITESPACE_CHARS)
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    direct_deps = [
        source
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql(name))
        if source in NAMES
    ]
    return list(
        dict.fromkeys(
            dep
            for source in direct_deps
            for dep in [*_resolve_dependencies(source), source]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SELECT statement, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
