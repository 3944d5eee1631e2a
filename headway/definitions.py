"""Reference SQL definitions of the job and report outputs, in DuckDB's dialect.

Each is stored in the `sql` directory of the package that contains the Spark code. They share no logic with that
code, so the tests can compare the two implementations.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_sql_definition(name: str) -> str:
    """Render a SQL definition as one statement, recursively inlining each `${other}` reference as a subquery."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{render_sql_definition(match[1])})", template
    )
