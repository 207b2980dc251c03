"""Parse CSV content stored in a string column. All functions take and return SQL expressions.

Spark's CSV reader requires a path and ``from_csv`` requires a single record with a known field
count, so files stored as column values, each with its own header, are split with regexes. A quote
is special only at the start of a field. All quantifiers are possessive, so matching runs in linear
time without growing the stack, regardless of field length.
"""

from __future__ import annotations

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_INSIDE_QUOTES}"?+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{_QUOTED})?+{_UNQUOTED}"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def extract_first_record(content: str) -> str:
    return f"regexp_extract({content}, r'{_RECORD}')"


def split_records(content: str) -> str:
    """Split content into records without LF or CRLF endings. Empty lines yield empty strings."""
    return rf"""IF(contains({content}, '"'),
        regexp_extract_all({content}, r'{_RECORD}'),
        split(replace({content}, '\r\n', '\n'), '\n'))"""


def fields(record: str) -> str:
    """Split a record into raw fields, preserving quotes. An empty line yields an empty array."""
    return f"""CASE
        WHEN {record} = '' THEN array()
        WHEN contains({record}, '"') THEN regexp_extract_all(',' || {record}, r',({_FIELD})')
        ELSE split({record}, ',') END"""


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape the doubled quotes between them."""
    quoted_text = rf"""regexp_extract({field}, r'\A"({_INSIDE_QUOTES})')"""
    suffix = rf"regexp_replace({field}, r'\A{_QUOTED}', '')"
    return f"""IF(startswith({field}, '"'), replace({quoted_text}, '""', '"') || {suffix}, {field})"""
