"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over UTF-8 bytes.

Patterns may use literals, ``.``, ASCII character classes and their negations, ``\\d \\s \\w``,
``\\xHH``, groups, ``|``, ``? * + {m} {m,} {m,n}`` and a leading ``(?i)`` (ASCII letters only).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = b"\xff"
MAX_STATES = 50_000

_LANE_BYTES = 512
_TOKEN_PATTERN = re.compile(
    r"\[\^?(?:\\.|[^\]\\])+\]|\\x[0-9a-fA-F]{2}|\\.|\(\?:|\{\d+(?:,\d*)?\}|.", re.DOTALL
)
_QUANTIFIER_RANGES = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_UNSUPPORTED_TOKEN_PATTERN = re.compile(
    r"[$^?*+\[]|\{.+|\\[0-9AbBZ]|\[.*[^\x00-\x7f].*", re.DOTALL
)
_UTF8_CONTINUATION_NODE = ("byte", frozenset(range(0x80, 0xC0)))
_UTF8_LEAD_BYTES = {1: range(0xC2, 0xE0), 2: range(0xE0, 0xF0), 3: range(0xF0, 0xF5)}


class Automaton(NamedTuple):
    """A table-driven DFA. State 0 is the start state."""

    steps: np.ndarray  # transition table, indexed by state and byte
    accepts: (
        np.ndarray
    )  # per-state bitmask of the patterns that match on entering that state
    dead: int  # dead state from which no match is possible, or -1 if there is none

    def matches_at(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position of each match and the bitmask of patterns that match there.

        The input is split into lanes that are scanned in lockstep, each from the start state. Each lane is
        then rescanned from its actual entry state until the states converge, usually within a few bytes.
        """
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        table = self.steps.ravel()
        states = np.empty(lanes.shape, np.int32)
        current = np.zeros(lanes.shape[1], np.int32)
        for column, next_states in zip(lanes, states):
            current = table.take(current << 8 | column, out=next_states, mode="clip")
        states = states.T.ravel()[: len(data)]

        transitions = memoryview(table)
        text = data.tobytes()
        state_view = memoryview(states)
        for pos in range(_LANE_BYTES, len(text), _LANE_BYTES):
            while (
                pos < len(text)
                and (state := transitions[state_view[pos - 1] << 8 | text[pos]])
                != state_view[pos]
            ):
                state_view[pos] = state
                pos += 1
        positions = np.flatnonzero((self.accepts != 0).take(states))
        return positions, self.accepts[states[positions]]

    def longest_match(self, text: bytes, start: int) -> tuple[int, int]:
        """Find the first pattern's longest match from ``start``.

        Return its exclusive end offset and the bitmask of all patterns that match exactly that span.
        """
        transitions = memoryview(self.steps.ravel())
        accepts = memoryview(self.accepts)
        state, longest = 0, (start, 0)
        for pos in range(start, len(text)):
            state = transitions[state << 8 | text[pos]]
            if state == self.dead:
                break
            if accepts[state] & 1:
                longest = pos + 1, accepts[state]
        return longest


def compile_patterns(
    patterns: Sequence[str], anchored: bool, backward: bool = False
) -> Automaton:
    """Compile up to 63 patterns into a minimal DFA. No pattern may match the empty string.

    Unless ``anchored`` is set, a match may start at any byte. Set ``backward`` to scan text in reverse.
    """
    if len(patterns) > 63:
        raise ValueError("One automaton takes at most 63 patterns.")
    nfa, first, finals = _PositionNFA(backward), 0, []
    for pattern in patterns:
        nullable, pattern_first, pattern_last = nfa.add(_parse_regex(pattern))
        if nullable:
            raise ValueError(f"{pattern!r} matches the empty text.")
        first |= pattern_first
        finals.append(pattern_last)

    # Bytes accepted by the same positions are equivalent, so compute transitions once per equivalence class.
    byte_masks = [
        sum(1 << pos for pos, byte_set in enumerate(nfa.bytes) if byte in byte_set)
        for byte in range(256)
    ]
    byte_classes = list(dict.fromkeys(byte_masks))
    transitions, accepts = _subset_construction(
        nfa.follow, first, finals, byte_classes, anchored
    )
    transitions, accepts = _minimise_dfa(transitions, accepts)
    dead_states = np.flatnonzero(
        (transitions == np.arange(len(transitions))[:, None]).all(axis=1)
        & (accepts == 0)
    )
    byte_transitions = np.ascontiguousarray(
        transitions[:, [byte_classes.index(mask) for mask in byte_masks]], np.int32
    )
    return Automaton(
        byte_transitions, accepts, int(dead_states[0]) if len(dead_states) else -1
    )


def _parse_regex(pattern: str) -> tuple:
    """Parse a regex into an AST of ``("byte", set)``, ``("all", nodes)``, ``("any", nodes)`` and ``("loop", node)``."""
    flags = re.ASCII | (re.IGNORECASE if pattern.startswith("(?i)") else 0)
    re.compile(pattern)
    groups, repeatable = [[[]]], False
    for token in _TOKEN_PATTERN.findall(pattern.removeprefix("(?i)")):
        quantifier = re.fullmatch(
            r"\{(\d+)(,?)(\d*)\}", _QUANTIFIER_RANGES.get(token, token)
        )
        if token in ("(", "(?:"):
            groups.append([[]])
        elif token == ")":
            branches = groups.pop()
            groups[-1][-1].append(("any", [("all", branch) for branch in branches]))
        elif token == "|":
            groups[-1].append([])
        elif quantifier and repeatable:
            node = groups[-1][-1].pop()
            min_count = int(quantifier[1])
            optional = [("any", [node, ("all", [])])] * (
                int(quantifier[3] or min_count) - min_count
            )
            groups[-1][-1] += [node] * min_count + (
                [("loop", node)] if quantifier[2] and not quantifier[3] else optional
            )
        elif _UNSUPPORTED_TOKEN_PATTERN.fullmatch(token):
            raise ValueError(f"{token!r} in {pattern!r} is not supported.")
        else:
            groups[-1][-1].append(_parse_char_token(token, flags))
        repeatable = not quantifier and token not in ("(", "(?:", "|")
    return "any", [("all", branch) for branch in groups[0]]


def _parse_char_token(token: str, flags: int) -> tuple:
    if not token.isascii():
        return "all", [("byte", {byte}) for byte in token[-1].encode()]
    matches = re.compile(token, flags).fullmatch
    ascii_node = "byte", {code for code in range(128) if matches(chr(code))}
    if not matches("\N{REPLACEMENT CHARACTER}"):
        return ascii_node
    return "any", [
        ascii_node,
        *(
            ("all", [("byte", lead), *[_UTF8_CONTINUATION_NODE] * count])
            for count, lead in _UTF8_LEAD_BYTES.items()
        ),
    ]


def iter_set_bits(mask: int) -> Iterator[int]:
    """Yield the indices of the set bits in ``mask``, least significant first."""
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


class _PositionNFA:
    """A Glushkov NFA with one state per byte position in a pattern. State sets are stored as integer bitmasks."""

    def __init__(self, backward: bool):
        self.bytes = []
        self.follow = []
        self._direction = -1 if backward else 1

    def add(self, node: tuple) -> tuple[bool, int, int]:
        """Add an AST node and return whether it matches the empty string, plus its first and last position sets."""
        kind, content = node
        if kind == "byte":
            position_mask = 1 << len(self.bytes)
            self.bytes.append(content)
            self.follow.append(0)
            return False, position_mask, position_mask
        if kind == "loop":
            _, first, last = self.add(content)
            self._link(last, first)
            return True, first, last
        nullable, first, last = kind == "all", 0, 0
        for child_nullable, child_first, child_last in map(
            self.add, content[:: self._direction]
        ):
            if kind == "any":
                nullable = nullable or child_nullable
                first = first | child_first
                last = last | child_last
            else:
                self._link(last, child_first)
                first = first | (child_first if nullable else 0)
                last = child_last | (last if child_nullable else 0)
                nullable = nullable and child_nullable
        return nullable, first, last

    def _link(self, sources: int, targets: int) -> None:
        for source in iter_set_bits(sources):
            self.follow[source] |= targets


def _subset_construction(
    follow: list[int],
    first: int,
    finals: list[int],
    byte_classes: list[int],
    anchored: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA whose states pair the possible next positions with the patterns just matched."""
    states = [(first, 0)]
    state_ids = {(first, 0): 0}
    target_cache = {}
    transitions = []

    def get_or_create_state(matched_positions: int) -> int:
        next_positions = 0 if anchored else first
        for position in iter_set_bits(matched_positions):
            next_positions |= follow[position]
        state = next_positions, sum(
            1 << index
            for index, final in enumerate(finals)
            if matched_positions & final
        )
        if state not in state_ids:
            state_ids[state] = len(states)
            states.append(state)
        return state_ids[state]

    for next_positions, _ in states:
        if len(states) > MAX_STATES:
            raise ValueError(
                "The patterns need too many states; state long repeats as a least length instead."
            )
        for matched_positions in {
            next_positions & mask for mask in byte_classes
        }.difference(target_cache):
            target_cache[matched_positions] = get_or_create_state(matched_positions)
        transitions.append(
            [target_cache[next_positions & mask] for mask in byte_classes]
        )
    return np.array(transitions), np.array(
        [accept_mask for _, accept_mask in states], np.int64
    )


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply Moore's algorithm: partition states by accepted patterns, then refine by transitions until stable."""
    blocks, block_count = accepts, 0
    while True:
        signatures = np.column_stack([blocks, blocks[transitions]])
        block_ids = {}
        blocks = np.array(
            [
                block_ids.setdefault(signature.tobytes(), len(block_ids))
                for signature in signatures
            ]
        )
        if len(block_ids) == block_count:
            representatives = np.unique(blocks, return_index=True)[1]
            return blocks[transitions[representatives]], accepts[representatives]
        block_count = len(block_ids)
