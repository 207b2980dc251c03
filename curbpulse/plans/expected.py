"""Load the DuckDB reference SQL used to test query results.

A query's reference SQL is in the ``.sql`` file of the same name next to its module. It may use the
CTEs in ``inputs.sql``, which reimplement the row and message validation rules.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INPUTS_SQL_PATH = Path(__file__).with_name("inputs.sql")


def expected_sql(query: Callable[..., object]) -> str | None:
    """Return self-contained reference SQL over the table views, or ``None`` if the query has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return prepend_input_ctes(path.read_text()) if path.exists() else None


def prepend_input_ctes(sql: str) -> str:
    """Prepend the CTEs that a statement depends on, directly or transitively."""
    statement = f"SELECT * FROM (\n{sql})"
    required_ctes: list[str] = []
    for cte in reversed(_INPUTS_SQL_PATH.read_text().strip().split("\n\n")):
        name = re.search(r"^(\w+) AS ", cte, re.MULTILINE).group(1)
        if re.search(rf"\b{name}\b", " ".join([*required_ctes, statement])):
            required_ctes.insert(0, cte)
    return (
        "WITH\n" + ",\n".join(required_ctes) + "\n" + statement
        if required_ctes
        else statement
    )
