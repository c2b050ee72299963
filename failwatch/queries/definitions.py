"""Reference DuckDB SQL for each exact query. The tests compare the Spark results against it.

A SQL file declares its CTE dependencies on a ``-- uses:`` line, and a ``{name}`` placeholder inlines another file.
"""

import re
from importlib import resources

_SQL_DIR = resources.files("failwatch.queries") / "sql"


def has_definition(query: str) -> bool:
    """Return whether a query has reference SQL. Queries using fitted models, estimates or ZIP archives do not."""
    return (_SQL_DIR / f"{query}.sql").is_file()


def get_query_sql(query: str) -> str:
    """Return a query's reference SQL as a single statement over the input tables."""
    return prepend_ctes(_read_sql(query))


def prepend_ctes(sql: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} as (\n{text})" for name, text in _resolve_dependencies(sql).items()
    )
    return f"with {ctes}\nselect * from (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for name in " ".join(re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)).split():
        text = _read_sql(name)
        dependencies |= _resolve_dependencies(text) | {name: text}
    return dependencies


def _read_sql(name: str) -> str:
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"\n{_read_sql(match[1])}", text)
