"""DuckDB reference implementations of the queries, written for clarity rather than speed.

They read the input tables by name. ``{{name}}`` expands to the common table expressions in ``shared/name.sql``.
"""

import re
from importlib.resources import files


def statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Load the SQL for query ``name``, recursively expanding shared CTE placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: statement(f"shared/{match[1]}"), template
    ).strip()
