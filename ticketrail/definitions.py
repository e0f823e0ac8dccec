"""Reference SQL definitions of the jobs, in the DuckDB dialect.

Each definition is named after its job and stored in the ``sql`` directory next to the job's code. Definitions
run on a single machine and favor clarity over scalability; the tests compare job output against them. A
``-- uses: a, b`` directive exposes other definitions as tables, and ``-- swaps: a for b`` redirects every
reference to ``a`` to ``b``, including references in dependencies.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("operators", "plans", "streaming")


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files("ticketrail").joinpath(package, "sql").iterdir()
    }


def has_definition(name: str) -> bool:
    """Return whether the job ``name`` has a reference SQL definition."""
    return name in _load_sql_statements()


def get_sql_definition(name: str) -> str:
    """Build a self-contained query that computes ``name`` from the source tables, with dependencies as CTEs."""
    statements = dict(_load_sql_statements())
    for old, new in re.findall(
        r"^-- swaps: (\w+) for (\w+)$", statements[name], re.MULTILINE
    ):
        statements[old] = f"-- uses: {new}\nSELECT * FROM {new}\n"

    def resolve_dependencies(cte_name: str) -> list[str]:
        deps = " ".join(
            re.findall(r"^-- uses: (.+)$", statements[cte_name], re.MULTILINE)
        )
        return [
            *(
                upstream
                for dep in re.findall(r"\w+", deps)
                for upstream in resolve_dependencies(dep)
            ),
            cte_name,
        ]

    ctes = [
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in dict.fromkeys(resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
