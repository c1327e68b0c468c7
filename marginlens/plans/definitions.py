"""Reference SQL definitions of the queries, run in DuckDB over the same input tables.

Each file in `sql/` defines one result as simply as possible, without optimising for scale, and may
select from the others by name. The tests validate the Spark queries against these definitions.
"""

import re
from importlib import resources

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _load_sql_files() -> dict[str, str]:
    files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in files
    }


def list_definition_names() -> list[str]:
    return sorted(_load_sql_files())


def definition(name: str) -> str:
    """Build a self-contained statement for the named definition, with its dependencies as CTEs."""
    sql_by_name = _load_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql_by_name[cte_name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql_by_name[cte_name]}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
