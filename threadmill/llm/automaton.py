"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = 0xFF

MAX_STATES = 50_000

_LANE_BYTES = 256
_ATOM = re.compile(
    r"\[\^?(?:\\.|[^\]\\])+\]|\\x[0-9A-Fa-f]{2}|\\[dDsSwWtnrfv\W]|[^\\()|*+?{}\[^$]"
)
_GROUP = re.compile(r"\((\?i?:)?")
_REPEAT = re.compile(r"[*+?]|\{(\d+)(,?)(\d*)\}")
_SHORT_REPEATS = {"*": (0, None), "+": (1, None), "?": (0, 1)}


@dataclass(frozen=True)
class Automaton:
    """Table-driven DFA with start state 0. Bit i of `accepts[state]` is set if a match of pattern i ends there."""

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that advance in lockstep. Each lane runs speculatively from the start state; if
        the previous lane ends in a different state, it is rerun from that state until it converges with its prior run.
        """
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES), constant_values=SEPARATOR)
        classes_by_step = self.byte_classes.take(padded.reshape(-1, _LANE_BYTES).T)
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        states = np.empty(classes_by_step.shape, table.dtype)
        state = entry_states = np.zeros(classes_by_step.shape[1], table.dtype)
        for step, classes in enumerate(classes_by_step):
            state = states[step] = table.take(state * num_classes + classes)

        while len(lanes := np.flatnonzero(states[-1, :-1] != entry_states[1:]) + 1):
            state = entry_states[lanes] = states[-1, lanes - 1]
            for step, classes in enumerate(classes_by_step):
                state = table.take(state * num_classes + classes[lanes])
                diverged = state != states[step, lanes]
                state, lanes = state[diverged], lanes[diverged]
                if not len(lanes):
                    break
                states[step, lanes] = state
        return states.T.ravel()[: len(data)]


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile up to 63 patterns into one DFA. Matches are anchored at the first byte unless `anywhere` is set.

    Patterns must be ASCII and may use literals, character classes, `|`, groups, `(?i:...)`, `*`, `+`, `?` and `{m,n}`.
    With `backwards`, the DFA expects reversed input and accepts at the start of each match.
    """
    if len(patterns) > 63:
        raise ValueError(
            f"one automaton holds at most 63 patterns, not {len(patterns)}"
        )
    nfa = _PositionGraph(backwards)
    fragments = [nfa.add(pattern) for pattern in patterns]
    byte_classes, transitions, subsets = _subset_construction(nfa, anywhere)
    accepts = [
        sum(
            1 << bit for bit, fragment in enumerate(fragments) if fragment.last & subset
        )
        for subset in subsets
    ]
    return Automaton(byte_classes, *_minimise(transitions, np.array(accepts, np.int64)))


@dataclass(frozen=True)
class _Fragment:
    """The first and last position sets of a subexpression, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _PositionGraph:
    """Glushkov NFA with start state 0 and one state for each atom in the patterns."""

    def __init__(self, backwards: bool):
        self.matches = [np.zeros(256, bool)]
        self.follows: list[set[int]] = [set()]
        self._backwards = backwards

    def add(self, pattern: str) -> _Fragment:
        fragment, end = self._choice(pattern, 0, re.NOFLAG)
        if end < len(pattern):
            raise ValueError(f"can't compile {pattern!r} from position {end} on")
        if fragment.optional:
            raise ValueError(f"{pattern!r} matches the empty text")
        self.follows[0] |= fragment.first
        return fragment

    def _choice(
        self, pattern: str, offset: int, flags: re.RegexFlag
    ) -> tuple[_Fragment, int]:
        left = _Fragment()
        while _ATOM.match(pattern, offset) or _GROUP.match(pattern, offset):
            fragment, offset = self._repeat(pattern, offset, flags)
            left = self._chain(left, fragment)
        if not pattern.startswith("|", offset):
            return left, offset
        right, offset = self._choice(pattern, offset + 1, flags)
        return (
            _Fragment(
                left.first | right.first,
                left.last | right.last,
                left.optional or right.optional,
            ),
            offset,
        )

    def _repeat(
        self, pattern: str, offset: int, flags: re.RegexFlag
    ) -> tuple[_Fragment, int]:
        fragment, end = self._unit(pattern, offset, flags)
        if not (quantifier := _REPEAT.match(pattern, end)):
            return fragment, end
        min_count, max_count = _SHORT_REPEATS.get(
            quantifier[0]
        ) or _parse_repeat_bounds(*quantifier.groups())
        count = max(min_count, 1) if max_count is None else max_count
        copies = [
            fragment,
            *(self._unit(pattern, offset, flags)[0] for _ in range(count - 1)),
        ][:count]
        if max_count is None:
            self._connect(copies[-1], copies[-1])
        copies[min_count:] = [
            _Fragment(copy.first, copy.last) for copy in copies[min_count:]
        ]
        return reduce(self._chain, copies, _Fragment()), quantifier.end()

    def _unit(
        self, pattern: str, offset: int, flags: re.RegexFlag
    ) -> tuple[_Fragment, int]:
        if group := _GROUP.match(pattern, offset):
            inner, end = self._choice(
                pattern, group.end(), re.IGNORECASE if group[1] == "?i:" else flags
            )
            if not pattern.startswith(")", end):
                raise ValueError(f"can't compile {pattern!r} from position {end} on")
            return inner, end + 1
        atom = _ATOM.match(pattern, offset)
        matcher = re.compile(atom[0].encode("ascii"), flags)
        self.matches.append(
            np.array(
                [
                    byte != SEPARATOR and bool(matcher.match(bytes([byte])))
                    for byte in range(256)
                ]
            )
        )
        self.follows.append(set())
        position = frozenset([len(self.follows) - 1])
        return _Fragment(position, position, optional=False), atom.end()

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        if self._backwards:
            left, right = right, left
        self._connect(left, right)
        first = left.first | right.first if left.optional else left.first
        last = left.last | right.last if right.optional else right.last
        return _Fragment(first, last, left.optional and right.optional)

    def _connect(self, left: _Fragment, right: _Fragment) -> None:
        for position in left.last:
            self.follows[position] |= right.first


def _parse_repeat_bounds(
    min_count: str, comma: str, max_count: str
) -> tuple[int, int | None]:
    return int(min_count), (
        None if comma and not max_count else int(max_count or min_count)
    )


def _subset_construction(
    nfa: _PositionGraph, anywhere: bool
) -> tuple[np.ndarray, np.ndarray, list[frozenset[int]]]:
    """Convert the NFA to a DFA, returning the byte equivalence classes, transitions and each state's position set."""
    signatures, byte_classes = np.unique(
        np.array(nfa.matches).T, axis=0, return_inverse=True
    )
    positions_by_class = [
        frozenset(np.flatnonzero(signature).tolist()) for signature in signatures
    ]
    always_active = frozenset([0] if anywhere else [])
    subsets = [frozenset([0])]
    state_ids = {frozenset([0]): 0}
    transitions = []
    for subset in subsets:
        reachable = set().union(*(nfa.follows[position] for position in subset))
        targets = [
            always_active | (positions & reachable) for positions in positions_by_class
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; count fewer overlapping classes in them"
            )
        transitions.append([state_ids[target] for target in targets])
    return byte_classes.astype(np.uint8), np.array(transitions), subsets


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA with Moore's algorithm: partition states by accept mask, refine by transitions until stable."""
    blocks, num_blocks = accepts, 0
    while True:
        block_ids: dict[bytes, int] = {}
        signatures = np.column_stack([blocks, blocks[transitions]])
        blocks = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures],
            np.int32,
        )
        if len(block_ids) == num_blocks:
            _, representatives = np.unique(blocks, return_index=True)
            return blocks[transitions[representatives]], accepts[representatives]
        num_blocks = len(block_ids)
