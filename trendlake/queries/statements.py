"""Reference implementations of the queries in DuckDB SQL, used to cross-check results in tests."""

from importlib.resources import files
from string import Template

_SQL_DIR = files("trendlake.queries") / "sql"


def statement(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively inlining each ``${other}`` statement as a subquery."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip())
    subqueries = {ref: f"(\n{statement(ref)}\n)" for ref in template.get_identifiers()}
    return template.safe_substitute(subqueries)
