"""Compile regular expressions into minimal deterministic finite automata (DFAs) over bytes."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

MAX_PATTERNS = 63
MAX_STATES = 50_000

_ONE_BYTE = (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY)


@dataclass(frozen=True)
class Automaton:
    """A DFA. `transitions[state, byte]` is the next state; bit i of `accepts[state]` is set if pattern i matched."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int


def compile_patterns(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Compile all patterns into a single DFA, anchored at the first input byte.

    With `find_starts`, the DFA instead expects reversed input and accepts at every position where a match starts.
    Patterns use Python syntax and apply to UTF-8 bytes. Character classes, alternation, groups, flags and greedy
    quantifiers are supported; anchors, lookarounds and backreferences are not. No pattern may match the empty string.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _Thompson(backwards=find_starts)
    start = nfa.new_state()
    if find_starts:
        nfa.moves[start].append((frozenset(range(256)), start))
    trees = [_parser.parse(pattern.encode()) for pattern in patterns]
    final_states = [nfa.add(tree, start, tree.state.flags) for tree in trees]
    dfa = _minimise_dfa(*_subset_construction(nfa, start, final_states))
    if dfa.accepts[dfa.start]:
        raise ValueError("a pattern matches the empty text")
    return dfa


class _Thompson:
    """A nondeterministic finite automaton (NFA) built from `re` parse trees using Thompson's construction."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.skips: list[list[int]] = []

    def new_state(self, *predecessors: int) -> int:
        state = len(self.moves)
        self.moves.append([])
        self.skips.append([])
        for predecessor in predecessors:
            self.skips[predecessor].append(state)
        return state

    def add(self, tree: _parser.SubPattern, state: int, flags: int) -> int:
        """Add the NFA fragment for `tree` starting at `state`, and return its end state."""
        for opcode, value in reversed(tree) if self.backwards else tree:
            if opcode in _ONE_BYTE:
                self.moves[state].append(
                    (
                        _matching_bytes(opcode, value, flags),
                        next_state := self.new_state(),
                    )
                )
                state = next_state
            elif opcode is _parser.SUBPATTERN:
                _, added_flags, removed_flags, subpattern = value
                state = self.add(
                    subpattern, state, (flags | added_flags) & ~removed_flags
                )
            elif opcode is _parser.BRANCH:
                state = self.new_state(
                    *[self.add(branch, state, flags) for branch in value[1]]
                )
            elif opcode is _parser.MAX_REPEAT:
                state = self._repeat(*value, state, flags)
            else:
                raise ValueError(f"a finite automaton cannot express {opcode}")
        return state

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        tree: _parser.SubPattern,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self.add(tree, state, flags)
        if max_count is _parser.MAXREPEAT:
            loop_state = self.new_state(state)
            self.skips[self.add(tree, loop_state, flags)].append(loop_state)
            return self.new_state(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self.add(tree, exit_states[-1], flags))
        return self.new_state(*exit_states)

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)


def _matching_bytes(opcode: object, value: object, flags: int) -> frozenset[int]:
    """Return the bytes matched by a literal or character class, as evaluated by `re`."""
    byte_pattern: re.Pattern = _compiler.compile(
        _parser.SubPattern(_parser.State(), [(opcode, value)]), flags
    )
    return frozenset(b"".join(byte_pattern.findall(bytes(range(256)))))


def _subset_construction(
    nfa: _Thompson, start: int, final_states: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA with start state 0, and return its transition table and accept bitmasks."""
    byte_sets = {byte_set for moves in nfa.moves for byte_set, _ in moves}
    # Group bytes that no pattern distinguishes into equivalence classes, so each class is evaluated only once.
    byte_classes = defaultdict(list)
    for byte in range(256):
        byte_classes[tuple(byte in byte_set for byte_set in byte_sets)].append(byte)

    subsets = [nfa.closure([start])]
    state_ids, rows = {subsets[0]: 0}, []
    for subset in subsets:
        moves = [move for state in subset for move in nfa.moves[state]]
        rows.append(np.empty(256, np.int32))
        for byte_class in byte_classes.values():
            next_subset = nfa.closure(
                state for byte_set, state in moves if byte_class[0] in byte_set
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            rows[-1][byte_class] = state_ids[next_subset]
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; counted repeats multiply them"
            )
    accepts = [
        sum(1 << bit for bit, final in enumerate(final_states) if final in subset)
        for subset in subsets
    ]
    return np.stack(rows), np.array(accepts, np.int64)


def _minimise_dfa(transitions: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Minimise a DFA with Moore's algorithm, splitting states that transition to different blocks on some byte."""
    distinct_columns = np.unique(transitions, axis=1)
    block_ids, num_blocks = accepts, 0
    while True:
        signatures = np.column_stack([block_ids, block_ids[distinct_columns]])
        _, representatives, block_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_blocks:
            return Automaton(
                block_ids[transitions[representatives]].astype(np.int32),
                accepts[representatives],
                int(block_ids[0]),
            )
        num_blocks = len(representatives)
