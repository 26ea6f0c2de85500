"""DuckDB SQL reference implementations of the exact (non-approximate) plans, for cross-checking.

``NAME.sql`` computes the result of plan ``NAME`` from views named after the snapshot's tables. The
queries favor obvious correctness over speed. ``{{part}}`` expands to ``part.sql``, in parentheses.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def expand_template(sql: str) -> str:
    """Recursively expand every ``{{part}}`` placeholder in a SQL statement."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def load_statement(name: str) -> str:
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    return expand_template(path.read_text(encoding="utf-8"))


def load_statements() -> dict[str, str]:
    """Return the SQL statement of each plan that has one, keyed by plan name."""
    return {
        path.stem: load_statement(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))
    }
