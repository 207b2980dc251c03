"""Strict JSON message parsing with Spark's built-in functions.

The functions build SQL expressions so that DataFrames and persistent catalog views share one
definition. A payload is decoded in three steps:

1. ``parse_payload`` parses it once, skipping the JSON parser if the payload has a known layout
   and only simple scalar values.
2. ``extract_token`` returns the token for a key: null for a missing key or JSON null, the content
   prefixed with one double quote for a string, or the raw text for any other value.
3. A ``ValueParser`` converts the token to a typed value, or to null if it is invalid for the type.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable

ValueParser = Callable[[str], str]

_PLAIN_VALUE = r'(?:"[^"\\\x00-\x1f]*"|-?(?:0|[1-9]\d*)(?:\.\d+)?|null)'
_PARSER_OPTIONS = """map(
    'columnNameOfCorruptRecord', 'malformed',
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false')"""
# Stay safely below the JSON parser's limits of 1,000 digits and 1,000 nesting levels.
_PARSER_LIMIT = 900
_NUMBER = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
# Matches a string, a candidate number, a bracket, or a sequence of other characters.
_LEXEME = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-+.\deE]++|[\[\]{}]|[^-+.\deE"\[\]{}]++'


def parse_payload(
    payload: str, keys: Collection[str], layouts: Iterable[Iterable[str]]
) -> str:
    """Parse a JSON payload, or return null if it qualifies for the regex fast path.

    The fast path requires exactly the keys of one layout, in order, with simple scalar values.

    On its own, ``from_json`` cannot distinguish ``{}`` from malformed input, ignores text after the
    first value, unwraps arrays, and reads ``5`` and ``"5"`` as the same string. Two preprocessing
    steps work around this:

    * Insert a space after every quote. This does not affect JSON validity, and ensures that only
      keys and strings start with a space.
    * Wrap the payload in an array, followed by an end marker. The marker's key has no leading
      space, so the payload cannot forge it. The payload is a single value if and only if the
      marker is the second element.
    """
    field_ddl = ", ".join([*(f"` {key}` STRING" for key in keys), "marker INT"])
    schema = f"parts ARRAY<STRUCT<{field_ddl}>>, malformed STRING"
    padded_payload = f"""replace(coalesce({payload}, ''), '"', '" ')"""
    envelope_prefix = f"""IF(octet_length({payload}) > {_PARSER_LIMIT},
        {_apply_parser_limits(padded_payload)}, concat('{{"parts":[', {padded_payload}))"""
    envelope = f"""concat({envelope_prefix}, ',{{"marker":1}}]}}')"""
    parsed = f"from_json({envelope}, '{schema}', {_PARSER_OPTIONS})"
    layout_regex = "|".join(
        ", ?".join(f'"{key}": ?{_PLAIN_VALUE}' for key in keys) for keys in layouts
    )
    return rf"IF({payload} RLIKE r'\A\{{(?:{layout_regex})\}}\z', NULL, {parsed})"


def is_object(parsed: str) -> str:
    """Check whether a ``parse_payload`` result represents exactly one JSON object."""
    return f"""({parsed} IS NULL OR {parsed}.malformed IS NULL
        AND get({parsed}.parts, 0) IS NOT NULL AND get({parsed}.parts, 1).marker IS NOT NULL)"""


def extract_token(payload: str, parsed: str, key: str) -> str:
    """Extract the token for a case-sensitive top-level key. Duplicate keys use the last value."""
    # Strings in fast-path payloads contain no quotes, so the regex can only match at a key.
    fast_path_value = f"""regexp_extract({payload}, '"{key}": ?("[^"]*|[-.0-9]*)')"""
    unpadded_value = f"""replace(get({parsed}.parts, 0).` {key}`, '" ', '"')"""
    raw_token = f"""CASE
        WHEN {parsed} IS NULL THEN {fast_path_value}
        WHEN {is_object(parsed)} THEN regexp_replace({unpadded_value}, '^ ', '"') END"""
    return f"nullif({raw_token}, '')"


def text(token: str) -> str:
    """Parse a JSON string token."""
    return f"""IF(startswith({token}, '"'), substr({token}, 2), NULL)"""


def integer(token: str) -> str:
    """Parse an unquoted 32-bit integer with no fraction or exponent."""
    return _cast_unquoted(token, "INT")


def big_integer(token: str) -> str:
    """Parse an unquoted 64-bit integer with no fraction or exponent."""
    return _cast_unquoted(token, "BIGINT")


def number(token: str) -> str:
    """Parse an unquoted number as a finite double."""
    value_expr = _cast_unquoted(token, "DOUBLE")
    return f"IF(abs({value_expr}) < double('inf'), {value_expr}, NULL)"


def iso_time(token: str) -> str:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` string with up to 3 fractional digits and no time zone."""
    return _parse_timestamp(token, "T")


def sql_time(token: str) -> str:
    """Parse a timestamp like ``iso_time``, but with a space separator instead of ``T``."""
    return _parse_timestamp(token, " ")


def _apply_parser_limits(padded_payload: str) -> str:
    """Build the envelope prefix for a payload that may exceed the JSON parser's limits.

    Oversized numeric literals are rounded to doubles. Values nested too deeply are replaced with
    ``[]`` and moved ahead of the payload, where the parser still validates them.
    """

    def build_state(
        depth: str, text: str, stack: str = "s.around", moved: str = "s.moved"
    ) -> str:
        return f"struct({depth} AS depth, {text} AS text, {stack} AS around, {moved} AS moved)"

    is_opening = "piece IN ('[', '{')"
    is_closing = "piece IN (']', '}')"
    depth = f"s.depth + int({is_opening}) - int({is_closing})"
    normalized_lexeme = f"""IF(octet_length(piece) > {_PARSER_LIMIT} AND piece RLIKE r'{_NUMBER}',
        replace(string(double(piece)), 'Infinity', '1e999'), piece)"""
    parent_state = "get(s.around, 0) || '[]'", "slice(s.around, 2, size(s.around))"
    return f"""aggregate(
        regexp_extract_all({padded_payload}, r'{_LEXEME}', 0),
        {build_state("0", "''", "CAST(array() AS ARRAY<STRING>)", "'0'")},
        (s, piece) -> CASE
            WHEN {is_opening} AND s.depth % {_PARSER_LIMIT} = {_PARSER_LIMIT - 1}
                THEN {build_state(depth, "piece", "array(s.text) || s.around")}
            WHEN {is_closing} AND s.depth % {_PARSER_LIMIT} = 0 AND s.depth > 0
                THEN {build_state(depth, *parent_state, "s.moved || ',' || s.text || piece")}
            ELSE {build_state(depth, f"s.text || {normalized_lexeme}")} END,
        s -> concat('{{"moved":[', s.moved, '],"parts":[', s.text))"""


def _cast_unquoted(token: str, sql_type: str) -> str:
    return f"""IF(startswith({token}, '"'), NULL, try_cast({token} AS {sql_type}))"""


def _parse_timestamp(token: str, separator: str) -> str:
    pattern = rf'\A"(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(\.\d{{1,3}})?\z'
    return f"IF({token} RLIKE r'{pattern}', try_cast(substr({token}, 2) AS TIMESTAMP_NTZ), NULL)"
