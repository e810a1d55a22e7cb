"""Reference SQL queries for job results, in DuckDB's dialect, over views named after the input tables.

The queries are stored in `sql/` next to the jobs, assume the jobs' default parameters, and are not designed to scale.
A `${name}` placeholder expands to the query or shared fragment of that name, in parentheses.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/**/*.sql"))
}


def list_sql_jobs() -> list[str]:
    return [name for name, path in _SQL_FILES.items() if path.parent.name == "sql"]


def load_sql(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"({load_sql(match[1])})", template)
