"""Reference queries that specify the jobs' expected output in plain DuckDB SQL over the source tables.

Each query is stored in the ``sql`` directory next to its job and is written for simplicity rather than scale.
The tests compare job output against them. ``{{name}}`` expands to the query of that name, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_specification(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES


def load_specification(name: str) -> str:
    """Load the fully expanded reference query for a job or an intermediate result."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(query: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``query`` with the corresponding subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_specification(match[1])})", query
    )
