"""Reference implementations of the queries in plain SQL for DuckDB.

The statements share no code with the Spark jobs, and the tests compare the two. Each is stored in
the ``sql`` folder of its query's package and reads views named after the tables of a data folder.
``$name`` includes the file ``name.sql``; shared SQL fragments are in this package's own ``sql``
folder.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_statement(query_name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and trained models have none."""
    return query_name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the SQL of a query or fragment, expanding its includes recursively."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8").strip())
    return template.substitute(
        {ref: load_statement(ref) for ref in template.get_identifiers()}
    )
