"""Load the ``.sql`` files that provide independent DuckDB reference implementations of the queries.

They favour obvious correctness over speed, and the tests compare each query against its reference.
A statement declares its dependencies in a ``-- uses:`` line and reads them as tables. A
``-- reading A as B`` line substitutes statement A for B throughout its dependencies.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_statements() -> dict[str, str]:
    """Return all statements by name, each with its dependencies prepended as common table expressions."""
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }
    return {name: _build_cte_query(name, sql_by_name) for name in sorted(sql_by_name)}


def _build_cte_query(name: str, sql_by_name: dict[str, str]) -> str:
    substitutions = re.findall(r"(?m)^-- reading (\w+) as (\w+)$", sql_by_name[name])
    sql_by_name = sql_by_name | {
        alias: f"-- uses: {source}\nSELECT * FROM {source}\n"
        for source, alias in substitutions
    }
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
        for cte in _resolve_dependencies(name, sql_by_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    direct_deps = " ".join(
        re.findall(r"(?m)^-- uses: (.*)$", sql_by_name[name])
    ).split()
    return list(
        dict.fromkeys(
            [
                *[
                    cte
                    for dep in direct_deps
                    for cte in _resolve_dependencies(dep, sql_by_name)
                ],
                name,
            ]
        )
    )
