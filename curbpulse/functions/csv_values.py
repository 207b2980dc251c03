"""Parse CSV fields into typed values. Each parser returns null for a blank or invalid value.

Like the JSON parsers, these take and return SQL expressions. Spark's casts are too permissive on
their own (they accept tabs, ``NaN``, ``1d`` and dates without a time), so a regex validates the
format and the cast only checks the range.
"""

from __future__ import annotations

from curbpulse.feeds import Field, Kind

_INTEGER = r"\A *[+-]?\d+ *\z"
_NUMBER = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_BASE_CODE = r"\A *[A-Za-z]\d+ *\z"


def is_blank(text: str) -> str:
    """Check whether a value is null or empty. Whitespace-only strings are not blank."""
    return f"({text} IS NULL OR {text} = '')"


def or_empty(text: str) -> str:
    return f"coalesce({text}, '')"


def integer(text: str) -> str:
    """Parse a 32-bit integer from ASCII digits, allowing a sign and surrounding spaces."""
    return _if_matching(text, _INTEGER, f"try_cast({text} AS INT)")


def number(text: str) -> str:
    """Parse a finite decimal number with an optional exponent. ``.00`` parses as 0."""
    value_expr = f"try_cast({text} AS DOUBLE)"
    return _if_matching(
        text, _NUMBER, f"IF(abs({value_expr}) < double('inf'), {value_expr}, NULL)"
    )


def time(text: str) -> str:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return _if_matching(text, _TIME, f"try_cast({text} AS TIMESTAMP_NTZ)")


def base_code(text: str) -> str:
    """Validate, trim and uppercase a dispatch base code (one letter followed by digits)."""
    return _if_matching(text, _BASE_CODE, f"upper(trim({text}))")


_PARSERS = {
    Kind.TEXT: or_empty,
    Kind.INTEGER: integer,
    Kind.NUMBER: number,
    Kind.TIME: time,
}


def convert_field(field: Field) -> str:
    """Convert a raw column to its message field's type."""
    return _PARSERS[field.kind](field.column)


def _if_matching(text: str, pattern: str, value_expr: str) -> str:
    return f"IF({text} RLIKE r'{pattern}', {value_expr}, NULL)"
