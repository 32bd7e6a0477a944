"""Load the ``.sql`` files next to the jobs, which are simple reference implementations of each result.

They are written for DuckDB over views named after the input tables, and the tests compare job output against
them. A file declares its dependencies on other files with a ``-- uses: first, second`` line.

The queries detect NaN by string comparison, because Parquet's min/max statistics ignore NaN and DuckDB can
infer from them that ``isnan`` is always false.
"""

from functools import cache
from pathlib import Path

USES_PREFIX = "-- uses: "


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> set[str]:
    """Return the names of all results that have a SQL definition."""
    return set(_load_definitions())


def _resolve_dependencies(name: str) -> list[str]:
    lines = _load_definitions()[name].splitlines()
    direct_deps = [
        dep
        for line in lines
        if line.startswith(USES_PREFIX)
        for dep in line[len(USES_PREFIX) :].split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def build_query(name: str) -> str:
    """Build a self-contained query for the result ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
