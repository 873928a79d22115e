"""Reference SQL that defines the expected output of each job.

Next to each job's code, `sql/<name>.sql` expresses the same logic in DuckDB SQL, written for
simplicity rather than scale. The tests compare the two. A file's `-- uses:` line lists the other
definitions that it references as tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Load the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def standalone_sql(name: str) -> str:
    """Return a definition as a single statement over the raw tables and change feeds."""
    return with_definitions(definitions()[name])


def with_definitions(query: str) -> str:
    """Prepend a query's transitive dependencies as CTEs, in topological order."""
    dependencies = {}
    pending = _parse_dependencies(query)
    while pending:
        name = pending.pop()
        dependencies[name] = _parse_dependencies(definitions()[name])
        pending.extend(dependencies[name])
    sorted_names = TopologicalSorter(dependencies).static_order()
    ctes = [f"{name} AS (\n{definitions()[name]})" for name in sorted_names]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{query})"])
        + "\nSELECT * FROM result"
    )


def _parse_dependencies(query: str) -> list[str]:
    return re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", query, re.MULTILINE))
    )
