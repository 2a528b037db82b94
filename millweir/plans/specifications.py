"""Independent reference queries for the jobs' expected output, in DuckDB SQL over views of the input tables.

Each ``sql/<job>.sql`` contains one query. A first-line directive such as ``-- uses: accepted, entries`` lists
the common table expressions (CTEs) it needs from ``sql/shared/``, which may declare dependencies the same way.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def _parse_uses_directive(sql_text: str) -> tuple[list[str], str]:
    first_line, _, rest = sql_text.partition("\n")
    if not first_line.startswith(_USES_DIRECTIVE):
        return [], sql_text.strip()
    return [
        name.strip() for name in first_line.removeprefix(_USES_DIRECTIVE).split(",")
    ], rest.strip()


def prepend_shared_ctes(sql_text: str) -> str:
    """Return the query as a single statement, with the shared CTEs it depends on prepended."""
    ctes: dict[str, str] = {}

    def load_ctes(names: list[str]) -> None:
        for name in names:
            if name not in ctes:
                cte_dependencies, body = _parse_uses_directive(
                    (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
                )
                load_ctes(cte_dependencies)
                ctes[name] = body

    query_dependencies, query = _parse_uses_directive(sql_text)
    load_ctes(query_dependencies)
    if not ctes:
        return query
    definitions = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query}\n)"


def load_specifications() -> dict[str, str]:
    """Return the reference SQL for every job that has it, keyed by job name."""
    sql_files = sorted(
        (path for path in _SQL_DIR.iterdir() if path.name.endswith(".sql")),
        key=lambda path: path.name,
    )
    return {
        path.name.removesuffix(".sql"): prepend_shared_ctes(
            path.read_text(encoding="utf-8")
        )
        for path in sql_files
    }
