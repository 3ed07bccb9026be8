"""Compile multiple regular expressions into a single minimal DFA over bytes.

Patterns may use literals, escapes, character classes, groups, ``|`` and greedy quantifiers, with
the same semantics as ``re`` on UTF-8 bytes. Anchors, lookarounds and backreferences are rejected.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tablewright.errors import ConfigError

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = b"\xff"
START_STATE = 0
MAX_STATES = 1 << 16

_LANE_BYTES = 256
_TOKEN = re.compile(
    rb"\(\?:|\[\^?\]?(?:\\.|[^\]\\])*\]|\{(?:\d+,?\d*|,\d*)\}|\\x[0-9A-Fa-f]{2}|\\.|.",
    re.DOTALL,
)
_QUANTIFIER_RANGES = {b"?": b"{0,1}", b"*": b"{0,}", b"+": b"{1,}"}
_RANGE_QUANTIFIER = re.compile(rb"\{(\d*)(,?)(\d*)\}")
_UNSUPPORTED = re.compile(rb"[$^?*+]|\{.+|\\[0-9AbBZ]")


@dataclass(frozen=True, eq=False)
class Automaton:
    """A multi-pattern DFA. ``transitions[state, byte]`` is the next state, and bit ``i`` of
    ``accepts[state]`` is set if the state is accepting for pattern ``i``."""

    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def of(
        cls,
        patterns: Sequence[re.Pattern],
        *,
        anywhere: bool = False,
        backward: bool = False,
    ) -> "Automaton":
        """Compile byte patterns into a DFA by subset construction, then minimize it.

        With ``anywhere``, matching is unanchored: a match may start at any byte. With
        ``backward``, the automaton expects reversed input.
        """
        if len(patterns) > 63:
            raise ConfigError("one automaton holds at most 63 patterns")
        nfa = _PositionAutomaton(backward)
        fragments = [nfa.add(pattern) for pattern in patterns]
        byte_classes = list(dict.fromkeys(nfa.matching_byte))
        transitions, accepts = _minimize_dfa(
            *_build_dfa(nfa, fragments, byte_classes, anywhere)
        )
        byte_transitions = transitions[
            :, [byte_classes.index(mask) for mask in nfa.matching_byte]
        ]
        return cls(np.ascontiguousarray(byte_transitions, np.uint16), accepts)

    @cached_property
    def is_dead(self) -> np.ndarray:
        """Boolean mask of the dead states, from which no accepting state is reachable."""
        is_sink = (self.transitions == np.arange(len(self.accepts))[:, None]).all(
            axis=1
        )
        return is_sink & (self.accepts == 0)

    def match_ends(self, text: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches beginning at ``start``, in ascending order."""
        transitions, accepts, is_dead = map(
            memoryview, (self.transitions, self.accepts, self.is_dead)
        )
        state = START_STATE
        ends = [start] if accepts[START_STATE] else []
        for position in range(start, len(text)):
            state = transitions[state, text[position]]
            if is_dead[state]:
                break
            if accepts[state]:
                ends.append(position + 1)
        return ends

    def scan(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that are scanned speculatively in lockstep, each from
        ``START_STATE``. Each lane is then rescanned from its actual initial state until the two
        scans converge, which usually takes a byte or two on ordinary text.
        """
        padded = np.append(data, np.zeros(-len(data) % _LANE_BYTES, np.uint8))
        bytes_by_step = padded.reshape(-1, _LANE_BYTES).T.copy()
        flat_table = self.transitions.ravel()
        states_by_step = np.empty(bytes_by_step.shape, np.uint16)
        state = np.full(bytes_by_step.shape[1], START_STATE)
        for step_bytes, step_states in zip(bytes_by_step, states_by_step, strict=True):
            step_states[:] = state = flat_table.take(
                state.astype(np.intp) << 8 | step_bytes
            )
        states = states_by_step.T.ravel()[: len(data)]

        states_view, text, transitions = map(
            memoryview, (states, data, self.transitions)
        )
        position = 0
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            position = max(position, lane_start)
            while position < len(data):
                actual_state = transitions[states_view[position - 1], text[position]]
                if actual_state == states_view[position]:
                    break
                states_view[position] = actual_state
                position += 1
        return states


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and its first and last position sets."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _PositionAutomaton:
    """A Glushkov NFA with one state per byte-matching token. State sets are stored as bitmasks."""

    def __init__(self, backward: bool):
        self.backward = backward
        self.following: list[int] = []
        self.matching_byte = [0] * 256

    def add(self, pattern: re.Pattern) -> _Fragment:
        return self._alternatives(
            [*_TOKEN.findall(pattern.pattern), b")"], 0, pattern.flags
        )[0]

    def _alternatives(
        self, tokens: list[bytes], index: int, flags: int
    ) -> tuple[_Fragment, int]:
        """Parse through the closing parenthesis and return the fragment and next token index."""
        fragment, branch = _Fragment(optional=False), _Fragment()
        while True:
            if tokens[index] in (b"|", b")"):
                fragment = _Fragment(
                    *(a | b for a, b in zip(fragment, branch, strict=True))
                )
                if tokens[index] == b")":
                    return fragment, index + 1
                branch, index = _Fragment(), index + 1
            else:
                term, index = self._repeated(tokens, index, flags)
                branch = (
                    self._chain(term, branch)
                    if self.backward
                    else self._chain(branch, term)
                )

    def _repeated(
        self, tokens: list[bytes], index: int, flags: int
    ) -> tuple[_Fragment, int]:
        atom, end = self._atom(tokens, index, flags)
        quantifier = _RANGE_QUANTIFIER.fullmatch(
            _QUANTIFIER_RANGES.get(tokens[end], tokens[end])
        )
        if not quantifier:
            return atom, end
        min_count = int(quantifier[1] or 0)
        is_unbounded = quantifier[2] and not quantifier[3]
        count = max(min_count, 1) if is_unbounded else int(quantifier[3] or min_count)
        copies = [
            atom,
            *(self._atom(tokens, index, flags)[0] for _ in range(count - 1)),
        ][:count]
        if is_unbounded:
            self._chain(copies[-1], copies[-1])
        fragment = _Fragment()
        for i, copy in enumerate(copies):
            fragment = self._chain(
                fragment, copy._replace(optional=copy.optional or i >= min_count)
            )
        return fragment, end + 1

    def _atom(
        self, tokens: list[bytes], index: int, flags: int
    ) -> tuple[_Fragment, int]:
        if tokens[index] in (b"(", b"(?:"):
            return self._alternatives(tokens, index + 1, flags)
        if _UNSUPPORTED.fullmatch(tokens[index]):
            raise ConfigError(
                f"an automaton cannot express {b''.join(tokens[:-1]).decode()!r}"
            )
        position_bit = 1 << len(self.following)
        self.following.append(0)
        for (byte,) in re.findall(tokens[index], bytes(range(SEPARATOR[0])), flags):
            self.matching_byte[byte] |= position_bit
        return _Fragment(False, position_bit, position_bit), index + 1

    def _chain(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _iter_set_bits(head.last):
            self.following[position] |= tail.first
        return _Fragment(
            head.optional and tail.optional,
            head.first | (tail.first if head.optional else 0),
            tail.last | (head.last if tail.optional else 0),
        )


def _build_dfa(
    nfa: _PositionAutomaton,
    fragments: Sequence[_Fragment],
    byte_classes: Sequence[int],
    anywhere: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a DFA with one state per reachable set of NFA states and one column per byte class."""
    initial = 1 << len(nfa.following)
    first_set = sum(fragment.first for fragment in fragments)
    follow_sets = [*nfa.following, first_set]
    last_sets = [
        fragment.last | (initial if fragment.optional else 0) for fragment in fragments
    ]
    subsets = [initial]
    state_ids = {initial: START_STATE}
    transitions = []
    accepts = []
    for subset in subsets:
        reachable = first_set if anywhere else 0
        for position in _iter_set_bits(subset):
            reachable |= follow_sets[position]
        targets = [reachable & mask for mask in byte_classes]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ConfigError(
                f"the patterns need over {MAX_STATES} states; use fewer counts"
            )
        transitions.append([state_ids[target] for target in targets])
        accepts.append(
            sum(1 << i for i, last_set in enumerate(last_sets) if subset & last_set)
        )
    return np.array(transitions), np.array(accepts, np.int64)


def _minimize_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    groups, num_groups = accepts, 0
    while True:
        signatures = np.column_stack([groups, groups[transitions]])
        group_ids: dict[bytes, int] = {}
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures]
        )
        if len(group_ids) == num_groups:
            representatives = np.unique(groups, return_index=True)[1]
            return groups[transitions[representatives]], accepts[representatives]
        num_groups = len(group_ids)


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (position := mask.bit_length() - 1)
        mask ^= 1 << position
