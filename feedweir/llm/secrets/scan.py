"""Scan text for all secret types in a single pass over its bytes.

The rules are compiled into one combined DFA, so each byte costs one table lookup regardless of the number of rules.
The DFA scans in reverse, so it accepts at match start positions. Each rule's own DFA then runs forward from only
those few positions to find the end of the match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from feedweir.llm.batches import get_bytes_and_offsets, map_texts
from feedweir.llm.secrets.automaton import Automaton, compile_patterns


@dataclass(frozen=True)
class Rule:
    """A detection rule: the non-overlapping leftmost-longest matches of `pattern` that also fully match `required`.

    Put minimum lengths in `required`, where they do not multiply the state count of the combined DFA.
    """

    kind: str
    pattern: str
    required: str = "(?s).+"


_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN + "+", required=_ASSIGNMENT_PATTERN + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", required=".{20,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    Rule(
        "service_token",
        r"(gh[pousr]_|xox[abprs]-|[rs]k_live_)[A-Za-z0-9-]+",
        required=".{24,}",
    ),
    Rule("bearer", r"Bearer [\w.~+/-]+=*", required=".{27,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)

# The input is split into lanes of this length and scanned in lockstep, so each step is one vectorised operation.
LANE_BYTES = 256

# This byte never occurs in valid UTF-8, so it is a safe delimiter between texts.
_BOUNDARY = 0xFF
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add a `secrets` column listing each match's `kind`, `start` and exclusive `end`, with offsets in code points.

    Matches are sorted by start offset, then by rule, and matches from different rules may overlap. Null and empty
    texts have no matches. No shuffle is required.
    """
    spans = map_texts(
        text,
        _compile_scanner(tuple(rules)).spans,
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Replace each secret, or each group of overlapping secrets, with `[kind]`. Nulls become empty strings."""
    return map_texts(text, _compile_scanner(tuple(rules)).redact, "string")


class _Matcher:
    """Resolves candidate start offsets into validated matches for a single rule."""

    def __init__(self, kind: str, pattern: Automaton, required: Automaton):
        self.kind = kind
        self._pattern, self._required = (
            (dfa.start, dfa.transitions.tolist(), dfa.accepts.tolist())
            for dfa in (pattern, required)
        )
        is_sink = (pattern.transitions.T == np.arange(len(pattern.accepts))).all(axis=0)
        self._dead = set(np.flatnonzero(is_sink & (pattern.accepts == 0)).tolist())

    def matches(
        self, data: memoryview, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Given all match start offsets, yield the leftmost non-overlapping spans that satisfy `required`."""
        while len(starts):
            start = int(starts[0])
            end = start + self._longest(data[start:])
            if self._is_as_required(data[start:end]):
                yield start, end
            starts = starts[starts.searchsorted(end) :]

    def _longest(self, data: memoryview) -> int:
        state, transitions, accepts = self._pattern
        longest = 0
        for length, byte in enumerate(data, 1):
            state = transitions[state][byte]
            if accepts[state]:
                longest = length
            elif state in self._dead:
                break
        return longest

    def _is_as_required(self, data: memoryview) -> bool:
        state, transitions, accepts = self._required
        for byte in data:
            state = transitions[state][byte]
        return bool(accepts[state])


class _Scanner:
    """Finds and redacts secrets using a compiled rule set."""

    def __init__(self, combined_dfa: Automaton, matchers: Sequence[_Matcher]):
        self._combined = combined_dfa
        self._matchers = matchers

    def spans(self, texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, data, matches in self._matches(texts):
            continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
            for start, rule_index, end in matches:
                code_point_span = (start, end) - continuation_offsets.searchsorted(
                    (start, end)
                )
                spans_by_row[row].append(
                    (self._matchers[rule_index].kind, *code_point_span)
                )
        return pa.array(spans_by_row, _SPANS_TYPE)

    def redact(self, texts: pa.Array) -> pa.Array:
        redacted = texts.to_pylist()
        for row, data, matches in self._matches(texts):
            parts, cursor = [], 0
            for start, rule_index, end in matches:
                if start >= cursor:
                    parts += [
                        str(data[cursor:start], "utf-8"),
                        f"[{self._matchers[rule_index].kind}]",
                    ]
                cursor = max(cursor, end)
            redacted[row] = "".join(parts) + str(data[cursor:], "utf-8")
        return pa.array(redacted, pa.string())

    def _matches(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, list[tuple[int, int, int]]]]:
        """Yield the row index, bytes and (start, rule index, end) byte spans of each text with a candidate match."""
        data, offsets = get_bytes_and_offsets(texts)
        stream = np.insert(data, offsets[1:], _BOUNDARY)
        reversed_positions, rule_masks = _find_accepting_positions(
            self._combined, stream[::-1]
        )
        starts = (len(stream) - 1 - reversed_positions)[::-1]
        rule_masks = rule_masks[::-1]
        text_starts = offsets + np.arange(len(offsets))
        for row, (first, last) in enumerate(
            pairwise(starts.searchsorted(text_starts).tolist())
        ):
            if first < last:
                text = data[offsets[row] : offsets[row + 1]]
                relative_starts, masks = (
                    starts[first:last] - text_starts[row],
                    rule_masks[first:last],
                )
                matches = (
                    (start, rule_index, end)
                    for rule_index, matcher in enumerate(self._matchers)
                    for start, end in matcher.matches(
                        text.data, relative_starts[masks >> rule_index & 1 == 1]
                    )
                )
                yield row, text, sorted(matches)


def _find_accepting_positions(
    dfa: Automaton, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the bytes that leave the DFA in an accepting state, and the accept bitmask at each.

    Every lane is first scanned speculatively from the start state. If the previous lane ended in a different state,
    the lane is rescanned until it converges with the speculative run, usually within a byte or two.
    """
    lanes = (
        np.pad(data, (0, -len(data) % LANE_BYTES), constant_values=_BOUNDARY)
        .reshape(-1, LANE_BYTES)
        .T.copy()
    )
    transitions = dfa.transitions.ravel() << 8
    states = np.empty(lanes.shape, np.int32)
    state = np.full(lanes.shape[1], dfa.start << 8, np.int32)
    for step in range(LANE_BYTES):
        state = states[step] = transitions.take(state + lanes[step])

    pending_lanes = np.arange(lanes.shape[1])
    while len(pending_lanes := pending_lanes[pending_lanes < lanes.shape[1] - 1] + 1):
        state = states[-1, pending_lanes - 1]
        for step in range(LANE_BYTES):
            state = transitions.take(state + lanes[step, pending_lanes])
            differs = state != states[step, pending_lanes]
            pending_lanes = pending_lanes[differs]
            state = state[differs]
            if not len(pending_lanes):
                break
            states[step, pending_lanes] = state

    states >>= 8
    steps, lane_indices = np.nonzero((dfa.accepts != 0).take(states))
    order = np.lexsort((steps, lane_indices))
    return (lane_indices * LANE_BYTES + steps)[order], dfa.accepts[
        states[steps, lane_indices]
    ][order]


@cache
def _compile_scanner(rules: tuple[Rule, ...]) -> _Scanner:
    combined_dfa = compile_patterns([rule.pattern for rule in rules], find_starts=True)
    combined_dfa.transitions[:, _BOUNDARY] = combined_dfa.start
    matchers = [
        _Matcher(
            rule.kind,
            compile_patterns([rule.pattern]),
            compile_patterns([rule.required]),
        )
        for rule in rules
    ]
    return _Scanner(combined_dfa, matchers)
