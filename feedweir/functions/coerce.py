"""Coerce raw strings to column types. Blank and malformed values become null instead of raising an error.

A `column` argument is a struct of `name`, `data_type`, `max_length` and `is_key`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from feedweir.functions.numerals import is_numeral, is_integral, to_decimal
from feedweir.functions.sql import Sql, is_one_of, matches, text_literal
from feedweir.functions.text import blank_to_null, strip_whitespace
from feedweir.registry import FLAG

STRING_TYPE = "string"
TIMESTAMP_TYPE = "timestamp_ntz"

# The number of digits that each integer type can always hold without overflow.
INTEGER_DIGITS = {"smallint": 4, "int": 9, "bigint": 18}

# Fast path: nearly all doubles match this pattern and need no further validation.
_PLAIN_DOUBLE = r"\A-?\d{1,20}+\.?\d{0,20}+\z"

# The source's two timestamp formats: epoch milliseconds and ISO 8601.
_EPOCH_TIME = r"\A/Date\((\d+)\)/\z"
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?)?\z"
_END_OF_YEAR_9999_MS = 253_402_300_799_999


def is_supported_type(data_type: str) -> bool:
    """Return whether a column of this type can be loaded from a feed."""
    return data_type in (
        STRING_TYPE,
        TIMESTAMP_TYPE,
        "double",
        *INTEGER_DIGITS,
    ) or data_type.startswith("decimal")


def parse_timestamp(text: Sql) -> Sql:
    """Parse `/Date(ms)/` or an ISO string as a UTC `timestamp_ntz`. Epochs with a sign or offset become null.

    Epochs after the year 9999 also become null, since neither the ISO format nor Python can represent them.
    """
    millis = f"TRY_CAST(regexp_extract({text}, {text_literal(_EPOCH_TIME)}) AS bigint)"
    return f"""
        CASE WHEN {matches(text, _ISO_TIME)} THEN TRY_CAST({text} AS {TIMESTAMP_TYPE})
             WHEN {matches(text, _EPOCH_TIME)} AND {millis} <= {_END_OF_YEAR_9999_MS}
             THEN timestampadd(MILLISECOND, {millis}, TIMESTAMP_NTZ '1970-01-01 00:00:00') END"""


def castable_text(text: Sql, data_type: str) -> Sql:
    """Normalize `text` for a plain cast to `data_type`, or return null if the type cannot represent the value.

    Keeping values as strings lets a single query plan process the rows of all tables.
    """
    if data_type == STRING_TYPE:
        return blank_to_null(text)
    if data_type == TIMESTAMP_TYPE:
        return f"CAST({parse_timestamp(text)} AS string)"
    if data_type in INTEGER_DIGITS:
        is_plain_integer = matches(
            text, rf"\A[1-9]\d{{0,{INTEGER_DIGITS[data_type] - 1}}}\z"
        )
        normalized = f"CAST(TRY_CAST({to_decimal(text, 'decimal(38,0)')} AS {data_type}) AS string)"
        return f"CASE WHEN {is_plain_integer} THEN {text} WHEN {is_numeral(text)} AND {is_integral(text)} THEN {normalized} END"
    if data_type == "double":
        is_finite = (
            f"{is_numeral(text)} AND abs(TRY_CAST({text} AS double)) < double('inf')"
        )
        return f"if({matches(text, _PLAIN_DOUBLE)} OR ({is_finite}), {text}, NULL)"
    if data_type.startswith("decimal"):
        return f"if({is_numeral(text)}, CAST({to_decimal(text, data_type)} AS string), NULL)"
    raise ValueError(f"feeds cannot carry values of type {data_type}")


def coerce(text: Sql, data_type: str) -> Sql:
    """Cast a raw string to `data_type`, returning null if it is invalid."""
    return f"CAST({castable_text(text, data_type)} AS {data_type})"


def dispatch_by_type(
    column: Sql, data_types: Iterable[str], build_expr: Callable[[str], Sql]
) -> Sql:
    """Build a CASE expression over `data_types` that evaluates `build_expr(data_type)` for the column's type."""
    cases = " ".join(
        f"WHEN {text_literal(data_type)} THEN {build_expr(data_type)}"
        for data_type in data_types
    )
    return f"CASE {column}.data_type {cases} END"


def first_violated_constraint(text: Sql, value: Sql, column: Sql) -> Sql:
    """Return the first constraint that a value violates: fraction, out_of_range, null_key or too_long.

    `text` is the raw input and `value` is its `castable_text` result. Malformed non-key values are not violations.
    """
    stored_value = f"if({column}.name = '{FLAG}', {strip_whitespace(value)}, {value})"
    is_too_long = f"{column}.max_length < length({value}) AND {column}.max_length < length({stored_value})"
    is_numeric = f"{text} IS NOT NULL AND {column}.data_type NOT IN ('{STRING_TYPE}', '{TIMESTAMP_TYPE}') AND {is_numeral(text)}"
    is_fractional = f"{is_one_of(f'{column}.data_type', INTEGER_DIGITS)} AND NOT {is_integral(text)}"
    return f"""
        CASE WHEN {value} IS NOT NULL THEN if({is_too_long}, 'too_long', NULL)
             WHEN {is_numeric} THEN if({is_fractional}, 'fraction', 'out_of_range')
             WHEN {column}.is_key THEN 'null_key' END"""
