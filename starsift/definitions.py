"""Reference SQL definitions of the queries, in DuckDB's dialect, for validating results on small datasets.

Each package stores them in its ``sql`` directory, one file per result. A file can include another
as a subquery with a ``{name}`` placeholder.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

PACKAGE_ROOT = Path(__file__).parent

_SUBQUERY_PATTERN = re.compile(r"\{([a-z_]+)\}")


def find_definition_files(roots: Sequence[Path] = (PACKAGE_ROOT,)) -> dict[str, Path]:
    """Map each definition name to its SQL file in the packages under ``roots``."""
    return {
        file.stem: file for root in roots for file in sorted(root.glob("*/sql/*.sql"))
    }


def render_definition(name: str, roots: Sequence[Path] = (PACKAGE_ROOT,)) -> str:
    """Return the SQL for ``name`` with all subqueries inlined. It expects views named after the raw tables."""
    template = find_definition_files(roots)[name].read_text(encoding="utf-8")
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"(\n{render_definition(match[1], roots)})", template
    )
