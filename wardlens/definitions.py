"""Reference SQL definitions of the job outputs.

Each package stores its definitions in its ``sql`` folder. They are DuckDB queries over the input tables and
assume the default study settings. They favour clarity over scalability, and the tests compare every job's
output against its definition. A ``$name`` placeholder expands to the contents of ``name.sql``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Check whether a result has a SQL definition. Fitted models and estimates do not."""
    return name in _find_sql_files()


@cache
def definition(name: str) -> str:
    """Return the SQL statement for a result, with all placeholders expanded recursively."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            identifier: f"\n{definition(identifier)}"
            for identifier in template.get_identifiers()
        }
    )
