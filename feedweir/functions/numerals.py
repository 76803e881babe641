"""Decimal numerals as text. Working on the digits keeps answers exact where a double would blur them."""

from __future__ import annotations

from feedweir.functions.binding import let
from feedweir.functions.sql import Sql, matches

# Optional sign, digits with an optional point, optional exponent, optional spaces around it all.
NUMERAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# The digits of the widest decimal type.
DECIMAL_DIGITS = 38


def is_numeral(text: Sql) -> Sql:
    return matches(text, NUMERAL)


def _digits(numeral: Sql) -> Sql:
    return rf"regexp_replace({numeral}, r'[eE].*|\D', '')"


def _exponent(numeral: Sql) -> Sql:
    return rf"regexp_extract({numeral}, r'[eE]([+-]?\d+)')"


def _digits_before_point(numeral: Sql) -> Sql:
    return rf"length(regexp_extract({numeral}, r'\A[ +-]*(\d*)'))"


def is_integral(numeral: Sql) -> Sql:
    """True for 12, 12.0 and 1.2e1; false for 1.5 and for 1e-60."""
    significant = f"length(trim(TRAILING '0' FROM {_digits(numeral)}))"
    point = f"{_digits_before_point(numeral)} + coalesce(TRY_CAST({_exponent(numeral)} AS double), 0)"
    return f"({significant} <= greatest({point}, 0))"


def to_decimal(numeral: Sql, data_type: str) -> Sql:
    """The numeral in a decimal type, null if it is too large.

    Extreme values never reach the cast, which takes minutes to rescale 1e-99999999 and throws on 1e2147483647.
    """
    size = f"abs(TRY_CAST({numeral} AS double))"
    beyond = DECIMAL_DIGITS + 2
    usable = f"CASE WHEN {size} < 1e-{beyond} THEN '0' WHEN {size} < 1e{beyond} THEN {numeral} END"
    return f"TRY_CAST({usable} AS {data_type})"


def canonicalize_number(number: Sql) -> Sql:
    """The spelling that all JSON numbers of the same value share, however many digits they have.

    It is plain if a decimal type can hold the value, and otherwise like -0.15e400.
    """
    digits = f"trim(LEADING '0' FROM {_digits(number)})"
    shift = (
        f"{_digits_before_point(number)} - length({_digits(number)}) + length({digits})"
    )
    parts = f"""struct(
        if(startswith({number}, '-'), '-', '') AS sign, trim(TRAILING '0' FROM {digits}) AS digits,
        if({_exponent(number)} = '', 0, TRY_CAST({_exponent(number)} AS decimal(36,0))) + {shift} AS point)"""
    point = "CAST(it.point AS int)"
    spelled = f"""
        CASE WHEN it.digits = '' THEN '0'
             WHEN it.point IS NULL THEN lower({number})
             WHEN greatest(it.point, length(it.digits), length(it.digits) - it.point) > {DECIMAL_DIGITS}
             THEN concat(it.sign, '0.', it.digits, 'e', it.point)
             WHEN it.point <= 0 THEN concat(it.sign, '0.', repeat('0', -{point}), it.digits)
             WHEN it.point >= length(it.digits) THEN concat(it.sign, rpad(it.digits, {point}, '0'))
             ELSE concat(it.sign, overlay(it.digits PLACING '.' FROM {point} + 1 FOR 0)) END"""
    return let("it", parts, spelled)
