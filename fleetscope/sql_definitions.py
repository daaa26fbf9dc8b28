"""Independent SQL reference implementations of the jobs, used to verify their results in tests.

``NAME.sql`` is stored next to the code for ``NAME`` and runs on DuckDB over views of the input tables. A
``-- uses: a, b`` line declares dependencies on other SQL files, which become CTEs with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL definitions in the package and ``extra_dirs`` as self-contained statements, keyed by name."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    queries = {
        path.stem: path.read_text("utf-8")
        for directory in search_dirs
        for path in sorted(directory.rglob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(queries[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                resolved
                for dep in direct_deps
                for resolved in (*resolve_dependencies(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{queries[dep]})" for dep in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{queries[name]})" if ctes else queries[name]
        )

    return {name: build_statement(name) for name in queries}
