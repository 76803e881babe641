"""Format conversations for training, with round-trip validation, using only DataFrame operations.

    transcript = turn*
    turn       = start role separator body end newline

Each turn is rendered unescaped, parsed, and compared with its source. If they differ, progressively stricter
escaping is applied until they match. This leaves nearly all text unchanged.

A control string inside a body is escaped with a backslash after its first character, as in `<\\/turn>`, so that no
tokenizer mistakes it for a control token. Text that already looks escaped gets an extra backslash. All other
backslashes are literal. Roles are escaped with URL encoding.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
    substring_index,
)

from feedweir.functions.binding import let, with_columns_evaluated_once
from feedweir.functions.sql import Sql, matches, text_literal
from feedweir.llm.rows import clean_text


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters of a turn. `reserved` lists other control strings that must be escaped in a body."""

    start: str = "<turn>"
    separator: str = "\n"
    end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        if not re.match(r"[^\w.*%+-]", self.separator):
            raise ValueError(
                "the separator must begin with a character that no escaped role holds"
            )
        if any(
            len(token) < 2 or "\\" in token or not re.match(r"[^\w.*%+\s-]", token)
            for token in self.controls
        ):
            raise ValueError(
                "a control string has two characters or more, begins with a symbol and has no backslash"
            )
        for left, right in product(self.controls, repeat=2):
            suffix_overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if (
                suffix_overlaps
                or (left in right and left != right)
                or self.start == self.end
            ):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    def render(self, role: Sql, body: Sql) -> Sql:
        start, separator, end = map(
            text_literal, (self.start, self.separator, self.end + "\n")
        )
        return f"concat({start}, {role}, {separator}, {body}, {end})"

    def parse(self, transcript: Sql) -> Sql:
        """Build SQL that extracts the `role` and `text` of each turn. Malformed input becomes a null turn."""
        start, separator, end = map(
            re.escape, (self.start, self.separator, self.end + "\n")
        )
        ends_at_first_control = (
            rf"(?=(?>.*?(?={'|'.join(map(re.escape, self.controls))})){end}\z)"
        )
        turn_pattern = (
            rf"(?s)\A{start}{ends_at_first_control}(.*?){separator}(.*){end}\z"
        )
        role, body = (
            f"regexp_extract(piece, {text_literal(turn_pattern)}, {group})"
            for group in (1, 2)
        )
        parsed = f"named_struct('role', try_url_decode({role}), 'text', {self.unescape(body)})"
        raw_turns = f"split({transcript}, {text_literal(f'(?={start})')})"
        return f"transform({raw_turns}, piece -> if({matches('piece', turn_pattern)}, {parsed}, NULL))"

    def escape(self, text: Sql, include_escaped: bool) -> Sql:
        """Build SQL that escapes control strings, optionally including those that already look escaped."""
        backslashes = r"\\*" if include_escaped else ""
        pattern = "|".join(
            f"{re.escape(token[0])}(?={backslashes}{re.escape(token[1:])})"
            for token in self.controls
        )
        return (
            f"regexp_replace({text}, {text_literal(pattern)}, {text_literal(r'$0\\')})"
        )

    def unescape(self, body: Sql) -> Sql:
        pattern = "|".join(
            rf"(?<={re.escape(token[0])}\\)(?=\\*{re.escape(token[1:])})"
            for token in self.controls
        )
        return f"regexp_replace({body}, {text_literal(rf'\\(?:{pattern})')}, '')"


TAGGED = ChatTemplate()
CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


def parse_transcript(transcript: Sql, template: ChatTemplate = TAGGED) -> Column:
    """Parse a formatted conversation into an array of turns, each with `role` and `text`."""
    return expr(template.parse(transcript))


def _render_escaped_turn(template: ChatTemplate) -> Sql:
    """Build SQL that renders `role` and `text` with the minimum escaping needed for an exact round trip."""
    role = "url_encode(role)"
    attempts = [
        ("role", "text"),
        (role, template.escape("text", False)),
        (role, template.escape("text", True)),
    ]
    round_trip_check = (
        f"if({template.parse('draft')} <=> array(struct(role, text)), draft, NULL)"
    )
    validated = [
        let("draft", template.render(*attempt), round_trip_check)
        for attempt in attempts
    ]
    return f"coalesce({', '.join(validated)}, raise_error('the chat template cannot express a turn'))"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = TAGGED,
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int | None = 4096,
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into training transcripts.

    Returns `conv_id`, `part`, `n_turns`, `transcript` and `loss_spans`. The spans mark the bodies written by
    `loss_roles`, as UTF-8 byte offsets `start` and `end` (exclusive). To bound row size, a conversation is split at
    each multiple of `turns_per_part`; concatenating the parts gives the full transcript. Pass None to keep each
    conversation in one row, as part 0.

    Null roles and texts are treated as empty, rows with a null `conv_id` form one conversation, and null turns sort
    last, in a null part. Rows with the same turn are all kept, ordered by role and then text. Other columns are ignored.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    cleaned_df = turns.select(
        "conv_id",
        part.alias("part"),
        "turn",
        *(clean_text(name).alias(name) for name in ("role", "text")),
    )
    # Strip the common suffix before the shuffle so that tied turns sort by their text.
    suffix = f"{template.end}\n"
    without_suffix = f"substring_index({_render_escaped_turn(template)}, {text_literal(template.end)}, 1)"
    rendered_df = with_columns_evaluated_once(cleaned_df, rendered=without_suffix).drop(
        "text"
    )

    window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "role", "rendered"
    )
    size = octet_length("rendered") + len(suffix.encode())
    offsets_df = rendered_df.withColumn(
        "offset",
        F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size,
    )
    role = substring_index(
        expr(f"substring(rendered, {len(template.start) + 1})"), template.separator, 1
    )
    turn_struct = struct(
        (
            col("offset")
            + octet_length(role)
            + len(f"{template.start}{template.separator}".encode())
        ).alias("start"),
        (col("offset") + octet_length("rendered")).alias("end"),
        col("role").isin(*loss_roles).alias("learned"),
        "rendered",
    )
    conversations_df = offsets_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn_struct)).alias("pieces")
    )
    return conversations_df.selectExpr(
        "conv_id",
        "part",
        "CAST(size(pieces) AS long) AS n_turns",
        f"array_join(array_append(pieces.rendered, ''), {text_literal(suffix)}) AS transcript",
        "transform(filter(pieces, it -> it.learned), it -> struct(it.start AS start, it.end AS end)) AS loss_spans",
    )


def extract_loss_texts(template: ChatTemplate = TAGGED) -> Column:
    """Extract and unescape the text of each loss span in a `format_chats` row."""
    body = "CAST(substring(bytes, CAST(span.start + 1 AS int), CAST(span.end - span.start AS int)) AS string)"
    texts = f"transform(loss_spans, span -> {template.unescape(body)})"
    return expr(let("bytes", "CAST(transcript AS binary)", texts))
