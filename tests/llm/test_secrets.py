"""The secret-scanning automaton finds the same matches as `re`. All credentials here are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import product
from random import Random

import pyarrow as pa
import pytest

from feedweir.llm import queries
from feedweir.llm.secrets import scan
from feedweir.llm.secrets.automaton import compile_patterns
from feedweir.llm.secrets.scan import (
    BASE_RULES,
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    read_input_rows,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

# Maps each base rule kind to (pattern, capture group to length-check, minimum length).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    *"token Token API_KEY apikey passwd to\u212aen secret ghp_ eyJ .eyJ".split(),
    *"AKIA AKIAQQ ABCDEFGH 01234567 abcdef é 😀".split(),
    *"=:'\" \n.@-",
    *(
        "://",
        "Bearer ",
        " = ",
        "-----BEGIN RSA PRIVATE KEY-----",
        "-----END RSA PRIVATE KEY-----",
    ),
]


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def all_spans(text: str | None) -> list[tuple[str, int, int]]:
    extra_spans = [
        (rule.kind, *match.span())
        for rule in RULES[len(BASE_RULES) :]
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if re.fullmatch(rule.required, match[0])
    ]
    return sorted(find_reference_spans(text) + extra_spans, key=lambda span: span[1])


@pytest.mark.parametrize("lane_bytes", [3, 256])
def test_spans_match_re_on_random_texts(monkeypatch, lane_bytes):
    monkeypatch.setattr(scan, "LANE_BYTES", lane_bytes)
    rng = Random(lane_bytes)
    texts = [
        "".join(rng.choices(rng.sample(TEXT_FRAGMENTS, 7), k=rng.randint(0, 40)))
        for _ in range(5_000)
    ]
    expected = list(map(all_spans, texts))
    assert {span[0] for spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    actual = scan._compile_scanner(RULES).spans(pa.array(texts)).to_pylist()
    assert [[tuple(span.values()) for span in spans] for spans in actual] == expected


def test_find_secrets_handles_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        "0123456789ab",
        "0123456789ab",
        "é" * 700_000 + " token=abcdef",
    ]
    texts += ["password" + " " * 20_000 + "= " + "0f" * 50_000]
    rows = [(None, text) for text in texts]
    result_df = find_secrets(with_clashing_columns(create_df(spark, rows)))
    assert "Exchange" not in get_physical_plan(result_df)
    assert [
        list(map(tuple, spans)) for *_, spans in without_clashing_columns(result_df)
    ] == list(map(all_spans, texts))
    assert collect_rows(find_secrets(create_df(spark, []))) == []


def test_overlapping_secrets_are_redacted_as_one_span(spark):
    docs_df = create_df(spark, [(1, f"é token={'ab' * 12}, PIN 1234."), (2, None)])
    redacted_df = docs_df.select(
        redact_secrets("text", [*RULES, Rule("pin", r"PIN \d{4}")])
    )
    assert collect_rows(redacted_df) == [("é [assign], [pin].",), ("",)]


@pytest.mark.parametrize(
    "pattern", ["(a|b)*abb", "(ab|a)(ba){0,2}c?", "(a*b*)*c", "(?i:a)[^b]|a+"]
)
def test_automaton_matches_re_and_is_minimal(pattern):
    automaton = compile_patterns([pattern])
    fullmatch = re.compile(pattern.encode()).fullmatch
    texts = [
        bytes(chars) for length in range(7) for chars in product(b"abcA", repeat=length)
    ]
    prefix_by_state = {}
    for text in texts:
        state = automaton.start
        for byte in text:
            state = automaton.transitions[state, byte]
        assert bool(automaton.accepts[state]) == bool(fullmatch(text))
        prefix_by_state.setdefault(state, text)
    state_signatures = {
        tuple(bool(fullmatch(prefix + suffix)) for suffix in texts)
        for prefix in prefix_by_state.values()
    }
    assert len(state_signatures) == len(automaton.accepts)


@pytest.mark.parametrize("pattern", [r"(a)\1", "^a", "a(?=b)", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_query_matches_re(spark, data_dir):
    def format_spans(spans) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(doc: dict) -> tuple:
        base_spans = find_reference_spans(doc["text"])
        counts = (
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
            format_spans(all_spans(doc["text"])),
        )

    result_df = queries.secret_spans(spark, data_dir)
    assert get_physical_plan(result_df).count("by_chunk(") == 1
    assert_same_rows(
        result_df, map(build_expected_row, read_input_rows(data_dir, "documents"))
    )
