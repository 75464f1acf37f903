"""Reference implementations of the queries in plain DuckDB SQL. Tests compare the Spark results against them.

Each file is named after its result and can reference any other file in this package as a table.
"""

import re
from importlib.resources import files

_SOURCE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for source in _SOURCE_NAME_PATTERN.findall(sql):
        if source not in ctes and has_statement(source):
            _collect_ctes(source, ctes)
    ctes[name] = sql
