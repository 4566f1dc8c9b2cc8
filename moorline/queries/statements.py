"""DuckDB SQL reference implementations that tests compare query results against.

``sql/<query>.sql`` holds one statement per query. A statement can reference other queries and the
shared CTEs in ``sql/terms`` by name, and call macros from ``terms/scalars.sql`` as ``@name(...)``.
A ``-- a: b`` line substitutes table ``b`` for ``a`` in the CTEs that the statement depends on.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_TERMS_DIR = SQL_DIR / "terms"
_MACRO_DEFINITION_PATTERN = re.compile(
    r"^@(\w+)\((.*?)\) :=(.*?);$", re.DOTALL | re.MULTILINE
)
_ALIAS_PATTERN = re.compile(r"^-- (\w+): (\w+)$", re.MULTILINE)
_MACRO_CALL_PATTERN = re.compile(r"@(\w+)\(([^()@]*)\)")


def _expand_scalar_macros(sql: str) -> str:
    definitions = _MACRO_DEFINITION_PATTERN.findall(
        (_TERMS_DIR / "scalars.sql").read_text(encoding="utf-8")
    )
    macros = {
        name: (parameters.split(", "), body) for name, parameters, body in definitions
    }

    def expand_macro(call: re.Match) -> str:
        parameters, body = macros[call[1]]
        for parameter, argument in zip(parameters, call[2].split(", "), strict=True):
            body = body.replace(f"${parameter}", f"({argument})")
        return f"({body.strip()})"

    return _MACRO_CALL_PATTERN.sub(expand_macro, sql)


def _resolve_cte_dependencies(
    sql: str, aliases: dict[str, str], resolved: dict[str, str]
) -> dict[str, str]:
    """Recursively collect the CTEs that a statement references, in dependency order."""
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        paths = [folder / f"{name}.sql" for folder in (_TERMS_DIR, SQL_DIR)]
        bodies = [path.read_text(encoding="utf-8") for path in paths if path.exists()]
        if name in aliases:
            bodies = [f"SELECT * FROM {aliases[name]}"]
        if bodies and name not in resolved:
            _resolve_cte_dependencies(bodies[0], aliases, resolved)[name] = bodies[0]
    return resolved


def _render_sql(sql: str) -> str:
    dependencies = _resolve_cte_dependencies(sql, dict(_ALIAS_PATTERN.findall(sql)), {})
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return _expand_scalar_macros(
        f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if dependencies else sql
    )


def load(*folders: Path) -> dict[str, str]:
    """Return self-contained SQL for each query file under ``folders``, keyed by query name."""
    paths = sorted(
        path for folder in folders or [SQL_DIR] for path in folder.rglob("*.sql")
    )
    return {
        path.stem: _render_sql(path.read_text(encoding="utf-8"))
        for path in paths
        if path.parent != _TERMS_DIR
    }
