"""DuckDB reference queries that define the expected job results for the tests.

Each query is named after its job and stored in the ``sql`` directory next to it. Queries refer to input tables by
name, and a ``${other}`` placeholder refers to the result of another query.
"""

import re
from pathlib import Path

SQL_PATHS = {
    path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
}


def load_expected_sql(name: str) -> str:
    """Load the query ``name``, recursively inlining the queries it references as subqueries."""
    sql = SQL_PATHS[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
