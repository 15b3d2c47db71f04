"""Independent DuckDB SQL reference implementations of the queries.

The statements live in the ``sql`` directory next to each ``queries`` module, and the tests compare
their results with the Spark jobs. A ``{{name}}`` placeholder expands to the text of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all statements in the package and ``extra_dirs`` by name, with placeholders expanded."""
    sql_files = {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }

    def render_statement(name: str) -> str:
        template = sql_files[name].read_text(encoding="utf-8")
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: render_statement(match[1]), template
        )

    return {name: render_statement(name) for name in sql_files}
