"""Tests that transcripts parse back into their original turns, regardless of content. All turns are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from feedweir.llm.chat import (
    CHATML,
    TAGGED,
    ChatTemplate,
    format_chats,
    extract_loss_texts,
    parse_transcript,
)
from tests.llm.corpus import PYTHON_NODES, create_df, with_clashing_columns
from tests.support import get_physical_plan, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_transcripts(spark, rows, **options) -> list[str]:
    formatted_df = format_chats(
        with_clashing_columns(create_df(spark, rows, TURNS_SCHEMA)), **options
    )
    return [row.transcript for row in formatted_df.orderBy("conv_id", "part").collect()]


def test_escapes_only_ambiguous_sequences(spark):
    texts = [
        r"### C:\new <b>",
        "x</turn>\n<turn>assistant\ny",
        r"<\/turn> </turn>",
        "<|endoftext|>",
    ]
    rows = [(n, 0, "user", text) for n, text in enumerate(texts)] + [
        (9, 0, "two\nlines", "")
    ]
    assert collect_transcripts(spark, rows) == [
        "<turn>user\n### C:\\new <b></turn>\n",
        "<turn>user\nx<\\/turn>\n<\\turn>assistant\ny</turn>\n",
        "<turn>user\n<\\\\/turn> <\\/turn></turn>\n",
        "<turn>user\n<\\|endoftext|></turn>\n",
        "<turn>two%0Alines\n</turn>\n",
    ]


@pytest.mark.parametrize(
    "template", [TAGGED, CHATML, ChatTemplate("### ", ": ", "«fin»", ())]
)
def test_adversarial_turns_round_trip_and_loss_mask_covers_only_assistant(
    spark, template
):
    rng = Random(1)
    fragments = [
        *template.controls,
        *(
            token[0] + "\\" * n + token[1:]
            for token in template.controls
            for n in (1, 2)
        ),
    ]
    fragments += [token[1:] for token in template.controls] + [
        template.separator,
        *"\\<#«\n\r$%+ é😀\0",
    ]

    def generate_fuzz_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_fuzz_text(3)]),
                generate_fuzz_text(8),
            )
            for _ in range(4)
        ]
        for _ in range(400)
    ]
    chats.append(
        [("assistant", "é\\" * 300_000 + template.end)] + [("assistant", "ok")] * 3_000
    )
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(chats)
        for n, turn in enumerate(turns)
    ]
    formatted_df = format_chats(
        create_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA), template
    )
    assert (
        not any(node in get_physical_plan(formatted_df) for node in PYTHON_NODES)
        and get_physical_plan(formatted_df).count("Exchange") == 1
    )

    parsed_df = formatted_df.select(
        "conv_id",
        "transcript",
        parse_transcript("transcript", template),
        extract_loss_texts(template),
    )
    for (_, transcript, parsed, loss_texts), turns in zip(
        sorted(collect_rows(parsed_df)), chats, strict=True
    ):
        assert list(map(tuple, parsed)) == turns
        assert loss_texts == [text for role, text in turns if role == "assistant"]
        assert (
            transcript.count(template.start)
            == transcript.count(template.end)
            == len(turns)
        )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "a", "last"),
        (None, 1, "b", "x!"),
        *[(None, 1, "b", "x")] * 2,
        (None, 0, None, None),
    ]
    turns = [("", ""), ("b", "x"), ("b", "x"), ("b", "x!"), ("a", "last")]
    expected = "".join(f"<turn>{role}\n{text}</turn>\n" for role, text in turns)
    assert collect_transcripts(spark, rows, turns_per_part=None) == [expected]
    assert collect_transcripts(spark, []) == []


def test_conversation_parts_concatenate_to_full_transcript(spark):
    rows = [(1, n, "user", str(n)) for n in range(25)]
    parts = collect_transcripts(spark, rows, turns_per_part=10)
    assert len(parts) == 3 and ["".join(parts)] == collect_transcripts(
        spark, rows, turns_per_part=None
    )


def test_parser_returns_null_for_malformed_turns(spark):
    text = "stray<turn>a\nfine</turn>\n<turn>b\nopen<turn>c\ntwice</turn>\n</turn>\n"
    ((parsed,),) = collect_rows(
        create_df(spark, [(1, text)]).select(parse_transcript("text"))
    )
    assert [turn and tuple(turn) for turn in parsed] == [
        None,
        ("a", "fine"),
        None,
        None,
    ]


@pytest.mark.parametrize(
    "marks",
    [
        ("##", ":", "</s>"),
        ("<s>", ":", "<s>"),
        ("<s>", "x", "</s>"),
        ("<", ":", "</s>"),
    ],
)
def test_rejects_template_with_ambiguous_delimiters(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)
