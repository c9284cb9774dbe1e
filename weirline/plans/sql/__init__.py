"""Reference DuckDB SQL for the plans, written against views named after the input tables.

The statements favour clarity over scalability. Tests compare each plan's output with its
statement, which also serves as the plan's exact specification. A plan name in double braces
is a placeholder that expands to that plan's SQL as a subquery.
"""

import re
from importlib.resources import files

_SHARED_VIEWS = "shared_views"


def names() -> list[str]:
    """Return the sorted names of the plans that have a SQL statement."""
    stems = (file.name.removesuffix(".sql") for file in files(__name__).glob("*.sql"))
    return sorted(stem for stem in stems if stem != _SHARED_VIEWS)


def get_statement(name: str) -> str:
    """Return the SQL statement for the named plan."""
    return with_shared_views(_read(name))


def with_shared_views(query: str) -> str:
    """Prepend the shared views to a query to make it self-contained."""
    return f"{_read(_SHARED_VIEWS)}SELECT * FROM (\n{query}\n)"


def _read(name: str) -> str:
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"{{(\w+)}}", lambda match: f"({_read(match[1])})", template)
