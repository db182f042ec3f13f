"""DuckDB reference SQL shipped beside the jobs, used to test them.

Each ``<name>.sql`` file in this package states in SQL what the job of the
same name returns, over views named after the warehouse tables.  ``compose``
inlines the SQL of another query as a named CTE, so a file can read, e.g.,
``business_performance_mart`` as if it were a table.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL of ``name`` without comment lines."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def compose(body: str, **views: str) -> str:
    """Prefix ``body`` with one CTE per view; ``body`` may itself start with WITH."""
    if not views:
        return body
    ctes = ", ".join(f"{name} AS (\n{sql}\n)" for name, sql in views.items())
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return f"WITH {ctes},\n{stripped[4:].lstrip()}"
    return f"WITH {ctes}\n{stripped}"


def query(name: str, **views: str) -> str:
    """The SQL of ``name`` with the named queries inlined as CTEs."""
    return compose(load(name), **{view: load(source) for view, source in views.items()})
