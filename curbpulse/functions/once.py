"""Compute an expensive column once per row."""

from __future__ import annotations

from collections.abc import Mapping


def computed_once(columns: Mapping[str, str]) -> str:
    """Build a select expression that evaluates each named SQL expression once per row.

    Spark inlines a projected expression into every filter that references it, but a generator acts
    as an optimization barrier. Filters on other columns are still pushed down to the scan.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return f"inline(array(struct({fields})))"
