"""Reference SQL definitions of the queries, for validating their results on a second engine.

Each package keeps them in its ``sql`` folder, one DuckDB ``SELECT`` per file. A file references input tables
by name and lists the files it depends on in ``-- uses:`` lines. A ``-- replaces: a by b`` line resolves ``a`` to
the file ``b`` in all of those dependencies. The definitions are written for clarity, not performance.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_REPLACES_PATTERN = re.compile(r"^-- replaces: (.+)$", re.MULTILINE)


def list_definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition, keyed by name."""
    return {
        file.stem: file for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def render_definition(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Render a self-contained SQL statement for ``name``, with its dependencies inlined as CTEs.

    ``overrides`` maps names of input tables or definition files, such as ``run_day``, to replacement SQL.
    """
    files = list_definition_files()
    overrides = overrides or {}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, file_name: str | None = None) -> None:
        if cte_name not in ctes:
            sql = overrides.get(cte_name) or files[file_name or cte_name].read_text(
                encoding="utf-8"
            )
            for line in _REPLACES_PATTERN.findall(sql):
                for replacement in line.split(","):
                    add_cte(*replacement.strip().split(" by "))
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(","):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    for cte_name in (*overrides, name):
        add_cte(cte_name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
