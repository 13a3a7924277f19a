"""Independent DuckDB SQL implementations of the queries, run against views named after the input tables.

Each ``sql/<query>.sql`` file contains one statement. A ``-- uses: a, b`` directive prepends the common table
expressions defined in ``sql/_a.sql`` and ``sql/_b.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files("isopleth.plans") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Load every cross-check SQL statement with its CTEs included, keyed by query name."""
    names = sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if not entry.name.startswith("_")
    )
    return {name: _build_statement(name) for name in names}


def _build_statement(name: str) -> str:
    body = _read_sql(name)
    ctes = ",\n".join(
        _read_sql(f"_{dep}") for dep in dict.fromkeys(_resolve_dependencies(body))
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{body}\n)" if ctes else body


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        dep for directive in _USES_PATTERN.findall(sql) for dep in directive.split(", ")
    ]
    return [
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(_read_sql(f"_{dep}")), dep)
    ]


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
