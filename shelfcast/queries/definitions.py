"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

The tests compare each query against its SQL definition, if it has one. Each file in `sql/` is named after its result
and may select from other files, which it declares as dependencies on its first line after `-- uses:`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Return a self-contained SQL statement for `name`, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    header = re.match(r"-- uses: (.+)", sql)
    ctes: dict[str, str] = {}
    for dependency in header[1].split(", ") if header else []:
        ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
