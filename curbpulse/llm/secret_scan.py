"""Find and redact credentials, with all rules combined in one deterministic finite automaton (DFA).

The DFA is compiled before the job starts. It reads each text once, backwards, and accepts
wherever a match of any rule begins, so a scan costs the same per byte for any number of rules and
never backtracks. Only the bytes of a match are read again, forwards, to find where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.arrays import lengths_to_offsets
from curbpulse.llm.automaton import SEPARATOR, compile_patterns
from curbpulse.llm.texts import map_texts, unique_name


class SecretRule(NamedTuple):
    """Detection rule: a greedy ``context`` pattern followed by a ``secret`` pattern.

    A match whose secret is shorter than ``min_length`` bytes is dropped but still consumes input.
    """

    kind: str
    context: str
    secret: str
    min_length: int = 0


# Generic secrets: credential assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        12,
    ),
    SecretRule("access", "", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", "", r"[0-9a-f]{16,}"),
)
# The published formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("github", "", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 24),
    SecretRule("slack", "", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    SecretRule("stripe", "", r"[rs]k_(live|test)_[A-Za-z0-9]+", 24),
    SecretRule("google", "", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule("bearer", r"Bearer\x20", r"[A-Za-z0-9+/_.=~-]+", 24),
    SecretRule("url_login", r"://", r"[A-Za-z0-9_.%+-]+:[^\x00-\x20/?#@\x7f-\xff]+@"),
    SecretRule(
        "private_key",
        r"-----BEGIN[A-Z\x20]*PRIVATE KEY-----",
        r"[\r\nA-Za-z0-9+/=]+",
        32,
    ),
)
RULES = BASE_RULES + FORMAT_RULES

_SCHEMA = "secrets ARRAY<STRUCT<kind STRING, start INT, end INT, secret_start INT>>"
_MATCH_DTYPE = np.dtype(
    [(name, np.int64) for name in ("start", "rule", "end", "secret_start")]
)
_OFFSET_FIELDS = ("start", "end", "secret_start")


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and ``secret_start`` of every match.

    Offsets are zero-based code point indices with exclusive ends. Matches of the same rule are
    leftmost-longest and non-overlapping; different rules may overlap. Matches are sorted by start,
    then rule. Null or empty text has no matches. Rows are scanned independently, including
    duplicates. An existing ``secrets`` column is replaced and all other columns pass through.
    """
    scanner = _Scanner(rules)
    return map_texts(docs, lambda texts: {"secrets": scanner.secrets(texts)}, _SCHEMA)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, keeping its context and other columns.

    Adjacent or overlapping secrets share one placeholder. Null text stays null.
    """
    redacted_col = unique_name("redacted")
    scanner = _Scanner(rules)

    def redact_batch(texts: pa.Array) -> dict[str, list]:
        return {redacted_col: scanner.redacted(texts, placeholder.encode())}

    redacted_df = map_texts(docs, redact_batch, f"{redacted_col} STRING")
    return redacted_df.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


class _Scanner:
    """Scans text batches on the executors using precompiled rules."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        full_patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        forward_dfa = compile_patterns(full_patterns + [rule.context for rule in rules])
        self._rules = rules
        self._backward = compile_patterns(full_patterns, find_starts=True)
        if self._backward.matches[0]:
            raise ValueError("a rule must not match the empty text")
        self._classes = forward_dfa.byte_classes
        self._moves = forward_dfa.transitions.tolist()
        self._matches = forward_dfa.matches.tolist()
        self._dead_state = self._moves[0][self._classes[SEPARATOR[0]]]

    def secrets(self, texts: pa.Array) -> list[list[tuple]]:
        return [
            self._in_code_points(text, matches)
            for text, matches in self._by_text(texts)
        ]

    def redacted(self, texts: pa.Array, placeholder: bytes) -> list[bytes | None]:
        """Return the redacted texts, using None for unchanged ones to avoid sending them back."""
        scan_results = self._by_text(texts)
        return [
            _redact_text(text, matches, placeholder) if len(matches) else None
            for text, matches in scan_results
        ]

    def _by_text(self, batch: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
        """Scan the whole batch in one pass and pair each text with its matches."""
        texts = batch.to_pylist()
        offsets = lengths_to_offsets([len(text) + len(SEPARATOR) for text in texts])
        matches = np.array(sorted(self._scan(SEPARATOR.join(texts))), _MATCH_DTYPE)
        bounds = np.searchsorted(matches["start"], offsets)
        for field in _OFFSET_FIELDS:
            matches[field] -= np.repeat(offsets[:-1], np.diff(bounds))
        return zip(texts, np.split(matches, bounds[1:-1]))

    def _scan(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule_index, end, secret_start)`` for each match, using byte offsets."""
        states = self._backward.states_after(data[::-1])[::-1]
        match_starts = np.flatnonzero((self._backward.matches > 0).take(states))
        rule_masks = self._backward.matches[states[match_starts]]
        for rule_index, rule in enumerate(self._rules):
            starts = match_starts[rule_masks >> rule_index & 1 == 1]
            index = 0
            while index < len(starts):
                start = int(starts[index])
                secret_start, end = self._longest_match(data, start, rule_index)
                if end - secret_start >= rule.min_length:
                    yield start, rule_index, end, secret_start
                index = np.searchsorted(starts, end)

    def _longest_match(
        self, data: bytes, start: int, rule_index: int
    ) -> tuple[int, int]:
        state = 0
        context_end = start
        longest = (start, start)
        for end, byte in enumerate(memoryview(data)[start:], start + 1):
            state = self._moves[state][self._classes[byte]]
            if state == self._dead_state:
                break
            if self._matches[state] >> rule_index & 1:
                longest = context_end, end
            if self._matches[state] >> (rule_index + len(self._rules)) & 1:
                context_end = end
        return longest

    def _in_code_points(self, text: bytes, matches: np.ndarray) -> list[tuple]:
        if not len(matches):
            return []
        char_offsets = lengths_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        kinds = [self._rules[rule_index].kind for rule_index in matches["rule"]]
        return list(
            zip(
                kinds,
                *(char_offsets[matches[field]].tolist() for field in _OFFSET_FIELDS),
            )
        )


def _redact_text(text: bytes, matches: np.ndarray, placeholder: bytes) -> bytes:
    segments, redacted_end = [], 0
    for start, end in sorted(zip(matches["secret_start"], matches["end"])):
        if start > redacted_end or not segments:
            segments.append(text[redacted_end:start])
        redacted_end = max(redacted_end, end)
    return placeholder.join([*segments, text[redacted_end:]])
