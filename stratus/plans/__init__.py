"""Jobs composed from the operators: layer refreshes and the named queries.

Queries whose result can be stated exactly in SQL ship a DuckDB version
beside their code (``<query>.sql`` in this folder), used to check them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what query ``name`` returns, or None when there is none."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of every query with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
