"""Reference SQL queries that specify the expected output of the jobs.

A job whose result can be specified exactly has a DuckDB ``.sql`` file next to its code that queries
the source tables by name. The jobs never run these files; the tests compare against them.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def list_spec_names() -> set[str]:
    """Return the names of all SQL specs."""
    return {path.stem for path in Path(__file__).parent.rglob("*.sql")}


def render_spec_sql(name: str) -> str:
    """Render ``<name>.sql``, recursively inlining each ``${dependency}`` as a subquery."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{render_spec_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
