"""Reference implementations of the queries in DuckDB SQL. Tests compare each query against them.

``<query>.sql`` is a single statement over the data folder's tables. A first line ``-- uses: a, b``
makes ``shared/a.sql`` and ``shared/b.sql`` available to it as CTEs with those names.
"""

from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_USES_PREFIX = "-- uses: "


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(file.stem for file in _SQL_FOLDER.glob("*.sql"))


def _resolve_shared_tables(sql: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a statement uses, in dependency order."""
    first_line = sql.partition("\n")[0]
    ctes: dict[str, str] = {}
    if first_line.startswith(_USES_PREFIX):
        for name in first_line.removeprefix(_USES_PREFIX).split(", "):
            body = (_SQL_FOLDER / "shared" / f"{name}.sql").read_text()
            ctes |= _resolve_shared_tables(body) | {name: body}
    return ctes


def load_statement(name: str) -> str:
    """Load a query's SQL, prepending the shared CTEs that it depends on."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text()
    ctes = _resolve_shared_tables(sql) | {"result": sql}
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"
