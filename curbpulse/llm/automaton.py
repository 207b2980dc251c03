"""Compile regular expressions into the transition table of a single minimal DFA.

Patterns are parsed with Python's regex parser. The resulting position automaton (Glushkov, 1961) is
converted to a DFA by subset construction and minimised with Moore's partition refinement.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = b"\xff"
MAX_PATTERNS = 64
_TEXT_BYTES = frozenset(range(SEPARATOR[0]))


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. Bytes that no pattern distinguishes share an equivalence class."""

    byte_classes: bytes
    # Next state, indexed by current state and byte class.
    transitions: np.ndarray
    # Bitmask of the patterns accepted in each state.
    matches: np.ndarray

    def states_after(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte of a single scan over ``data``.

        The input is split into lanes that run in lockstep, each speculatively from the start state.
        A lane whose initial state was mispredicted is rerun only until it converges with its first
        run (Mytkowicz et al., 2014), which usually takes a few bytes.
        """
        lane_length = math.isqrt(len(data)) // 4 | 1
        padded = data + SEPARATOR * (lane_length - len(data) % lane_length)
        classes = np.frombuffer(padded.translate(self.byte_classes), np.uint8)
        lanes = np.ascontiguousarray(classes.reshape(-1, lane_length).T)
        states = np.empty(lanes.shape, self.transitions.dtype)
        current = np.zeros(lanes.shape[1], np.intp)
        for step, row in enumerate(lanes):
            states[step] = self.transitions.take(current + row)
            np.multiply(states[step], np.intp(self.transitions.shape[1]), out=current)

        initial_states = np.zeros(lanes.shape[1], states.dtype)
        while len(
            mispredicted := np.flatnonzero(initial_states[1:] != states[-1, :-1]) + 1
        ):
            current = initial_states[mispredicted] = states[-1, mispredicted - 1]
            for step, row in enumerate(lanes):
                current = self.transitions[current, row[mispredicted]]
                differs = current != states[step, mispredicted]
                mispredicted = mispredicted[differs]
                current = current[differs]
                if not len(mispredicted):
                    break
                states[step, mispredicted] = current
        return states.T.ravel()[: len(data)]


def compile_patterns(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Compile the patterns into one DFA over UTF-8 bytes, anchored at the start of the scan.

    With ``find_starts``, build a reverse DFA that scans backwards and accepts at every byte where a
    match starts. Patterns may use literals, ASCII character classes, groups, alternation, greedy
    quantifiers and the ``i`` flag. Anything else raises ``ValueError``.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"an automaton holds at most {MAX_PATTERNS} patterns")
    nfa = _PositionAutomaton(backwards=find_starts)
    accept_sets = []
    for pattern in patterns:
        tree = regex_parser.parse(pattern.encode())
        fragment = nfa.sequence(tree, tree.state.flags)
        nfa.follow[0] |= fragment.first
        accept_sets.append(fragment.last | ({0} if fragment.is_optional else set()))

    positions_by_byte = [frozenset(nfa.taking(byte)) for byte in range(256)]
    classes = list(dict.fromkeys(positions_by_byte))
    always_active = frozenset({0} if find_starts else ())
    subsets = [frozenset({0})]
    state_ids = {frozenset({0}): 0}
    transitions = []
    for subset in subsets:
        successors = frozenset().union(*(nfa.follow[position] for position in subset))
        targets = [
            successors & class_positions | always_active for class_positions in classes
        ]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    matches = [
        sum(1 << n for n, last in enumerate(accept_sets) if subset & last)
        for subset in subsets
    ]
    byte_classes = bytes(map(classes.index, positions_by_byte))
    return Automaton(
        byte_classes,
        *_minimise_dfa(np.array(transitions), np.array(matches, np.uint64)),
    )


def _minimise_dfa(
    transitions: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states using Moore's partition refinement."""
    groups = np.unique(matches, return_inverse=True)[1]
    n_groups = 0
    while n_groups <= groups.max():
        n_groups = groups.max() + 1
        signatures = np.column_stack([groups, groups[transitions]])
        _, first_states, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    representatives = np.sort(first_states)
    new_ids = np.searchsorted(representatives, first_states)[groups].astype(
        np.min_scalar_type(n_groups)
    )
    return new_ids[transitions[representatives]], matches[representatives]


class _Fragment(NamedTuple):
    """The first and last position sets of a subexpression."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    is_optional: bool = True


class _PositionAutomaton:
    """A Glushkov NFA with one state per byte-consuming position. Position 0 is the start state."""

    def __init__(self, backwards: bool) -> None:
        self.follow: list[set[int]] = [set()]
        self._bytes = [frozenset()]
        self._backwards = backwards

    def taking(self, byte: int) -> Iterable[int]:
        return (
            position
            for position, byte_set in enumerate(self._bytes)
            if byte in byte_set
        )

    def sequence(self, nodes: Iterable[tuple], flags: int) -> _Fragment:
        fragments = [self._node(opcode.name, value, flags) for opcode, value in nodes]
        return self._chained(reversed(fragments) if self._backwards else fragments)

    def _node(self, opcode: str, value, flags: int) -> _Fragment:
        if opcode == "SUBPATTERN":
            _, flags_on, flags_off, nodes = value
            return self.sequence(nodes, (flags | flags_on) & ~flags_off)
        if opcode == "BRANCH":
            first_sets, last_sets, optional = zip(
                *(self.sequence(nodes, flags) for nodes in value[1])
            )
            return _Fragment(
                frozenset().union(*first_sets),
                frozenset().union(*last_sets),
                any(optional),
            )
        if opcode == "MAX_REPEAT":
            return self._repeated(*value, flags)
        position = frozenset({len(self.follow)})
        self.follow.append(set())
        self._bytes.append(
            _to_byte_set(opcode, value, bool(flags & regex_parser.SRE_FLAG_IGNORECASE))
        )
        return _Fragment(position, position, is_optional=False)

    def _repeated(
        self, min_count: int, max_count: int, nodes: Iterable[tuple], flags: int
    ) -> _Fragment:
        is_unbounded = max_count == regex_parser.MAXREPEAT
        copies = [
            self.sequence(nodes, flags)
            for _ in range(max(min_count, 1) if is_unbounded else max_count)
        ]
        if is_unbounded:
            self._link(copies[-1], copies[-1])
        optional = [copy._replace(is_optional=True) for copy in copies[min_count:]]
        return self._chained(copies[:min_count] + optional)

    def _chained(self, fragments: Iterable[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments:
            self._link(combined, fragment)
            combined = _Fragment(
                (
                    combined.first | fragment.first
                    if combined.is_optional
                    else combined.first
                ),
                (
                    combined.last | fragment.last
                    if fragment.is_optional
                    else fragment.last
                ),
                combined.is_optional and fragment.is_optional,
            )
        return combined

    def _link(self, source: _Fragment, target: _Fragment) -> None:
        for position in source.last:
            self.follow[position] |= target.first


def _to_byte_set(opcode: str, value, ignore_case: bool) -> frozenset[int]:
    if opcode in ("LITERAL", "RANGE"):
        low, high = (value, value) if opcode == "LITERAL" else value
        byte_values = bytes(range(low, high + 1))
        return _TEXT_BYTES & frozenset(
            byte_values + byte_values.swapcase() if ignore_case else byte_values
        )
    if opcode == "NOT_LITERAL":
        return _TEXT_BYTES - _to_byte_set("LITERAL", value, ignore_case)
    if opcode == "IN":
        is_negated = value[0][0].name == "NEGATE"
        member_sets = (
            _to_byte_set(op.name, arg, ignore_case) for op, arg in value[is_negated:]
        )
        byte_values = frozenset().union(*member_sets)
        return _TEXT_BYTES - byte_values if is_negated else byte_values
    raise ValueError(f"patterns cannot use {opcode}")
