"""Reference SQL used to verify job results in tests.

Each job has a `<job>.sql` file next to its module: a plain DuckDB query for the expected result, not optimized
for scale. A `{{name}}` placeholder expands to the shared subquery in `name.sql`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_sql_path(name: str) -> Path | None:
    """Return the path to `<name>.sql` in the package, or None if it doesn't exist."""
    return next(_PACKAGE_DIR.rglob(f"{name}.sql"), None)


def load_sql(path: Path) -> str:
    """Read a SQL file and recursively expand its `{{name}}` placeholders."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(find_sql_path(match[1]))})",
        path.read_text("utf-8"),
    )
