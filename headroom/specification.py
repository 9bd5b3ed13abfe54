"""Reference SQL for each query, used to validate the Spark jobs against a second engine.

The files live in ``sql/`` next to each query's code and are written for DuckDB, for clarity rather than speed.
They read the source tables by name, and their header may declare dependencies on other queries:

    -- uses: originations, enabled_limits
    -- variant: earlier_snapshot = default_snapshot cutoff=2024-10-03
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from headroom.config import DEFAULT_POLICY


@cache
def specified_queries() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by query name."""
    files = sorted(Path(__file__).parent.rglob("sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def render_statement(name: str, **overrides: str) -> str:
    """Render a query as one self-contained statement, with ``$cutoff`` and ``$dpd`` substituted."""
    parameters = {
        "cutoff": str(DEFAULT_POLICY.cutoff),
        "dpd": str(DEFAULT_POLICY.dpd_threshold),
        **overrides,
    }
    ctes = {}
    for cte_name in TopologicalSorter(_build_dependency_graph(name)).static_order():
        sql = specified_queries()[cte_name]
        for alias, base, key, value in re.findall(
            r"^-- variant: (\w+) = (\w+) (\w+)=(\S+)$", sql, re.MULTILINE
        ):
            ctes[alias] = render_statement(base, **{key: value})
        ctes[cte_name] = re.sub(
            r"\$(cutoff|dpd)\b", lambda match: parameters[match[1]], sql
        )
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    dependencies = ", ".join(
        re.findall(r"^-- uses: (.+)$", specified_queries()[name], re.MULTILINE)
    )
    graph = {name: re.findall(r"\w+", dependencies)}
    for dependency in graph[name]:
        graph.update(_build_dependency_graph(dependency))
    return graph
