"""Independent DuckDB SQL reference implementations of each query, used to verify results.

Each statement has its own file, named after its result, in a ``sql`` directory next to the queries. A
statement can select from another by that name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


class SqlLibrary:
    """SQL statements loaded from this package and any extra directories with the same structure."""

    def __init__(self, *extra_dirs: Path) -> None:
        files = [
            file
            for root in (PACKAGE_DIR, *extra_dirs)
            for file in root.glob("*/sql/*.sql")
        ]
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build the named statement with its dependencies as CTEs, so it requires only the input tables."""
        dependencies, pending = {}, [name]
        while pending:
            current = pending.pop()
            sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self._texts[current])
            dependencies[current] = [source for source in sources if source in self]
            pending += [
                source for source in dependencies[current] if source not in dependencies
            ]
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]})"
            for cte in TopologicalSorter(dependencies).static_order()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
