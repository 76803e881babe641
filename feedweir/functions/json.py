"""Strict JSON parsing, canonicalization and fingerprinting."""

from __future__ import annotations

import re
import uuid

from feedweir.functions.binding import let
from feedweir.functions.numerals import DECIMAL_DIGITS, canonicalize_number
from feedweir.functions.sql import Sql, matches, text_literal

# The Spark type of a JSON object. The map preserves field order; variants preserve each value's type and precision.
RECORD_TYPE = "map<string,variant>"

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_AFTER_VALUE = r"(?=\s*+(?:[,\]}]|\z))"

# The parser reads a number as a double if it has an exponent or is very long. Few inputs contain such numbers.
_SHORT_DIGITS = rf"[\d.]{{1,{DECIMAL_DIGITS}}}+(?![\d.])"
_PARSES_EXACTLY = rf"\A(?:\D++|{_SHORT_DIGITS}(?![eE][+-]?\d++{_AFTER_VALUE}))*+\z"
_UP_TO_INEXACT_NUMBER = (
    rf'\G((?:{_STRING}|[^"\d-]++|-?{_SHORT_DIGITS}(?![eE]))*+)({_NUMBER}){_AFTER_VALUE}'
)
_TOKENS = rf'{_STRING}|-?\d[\d.eE+-]*+(?:\s*+:)?|[^"\d-]++|["-]'

# A marked number is a string prefixed with U+0000 and `n`. This escape is the only way to write U+0000 in JSON.
_NUMBER_MARKER = r'"\u0000'

# A random key that the input cannot predict, so it cannot break out of the envelope it is parsed in.
_SENTINEL = uuid.uuid4().hex


def parse_json_strict(text: Sql, data_type: str) -> Sql:
    """Parse `text` as `data_type`, returning null unless it is exactly one JSON value of that type.

    Spark's parsers stop after the first value and ignore trailing content, so the text is wrapped in an
    envelope object where the sentinel key must immediately follow the value.
    """
    envelope = (
        f"""concat('{{"members":{{"value":', {text}, ',"{_SENTINEL}":null}}}}')"""
    )
    parsed = f"from_json({envelope}, 'members map<string,{data_type}>, corrupt string', {_STRICT_OPTIONS})"
    is_single_value = f"parsed.corrupt IS NULL AND map_keys(parsed.members) = array('value', '{_SENTINEL}')"
    return let(
        "parsed", parsed, f"if({is_single_value}, map_values(parsed.members)[0], NULL)"
    )


def parses_exactly(text: Sql) -> Sql:
    """Check that all numbers parse without precision loss. Callers that parse twice can reuse this as `exact`."""
    return matches(text, _PARSES_EXACTLY)


def with_numbers_quoted(text: Sql, exact: Sql | None = None) -> Sql:
    """Quote each JSON number that the parser would round, preserving its original digits."""
    quoted = (
        f"""regexp_replace({text}, {text_literal(_UP_TO_INEXACT_NUMBER)}, '$1"$2"')"""
    )
    return f"if({exact or parses_exactly(text)}, {text}, {quoted})"


def with_numbers_marked(text: Sql, exact: Sql | None = None) -> Sql:
    """Rewrite JSON so that it parses losslessly and numbers remain distinguishable from strings.

    Numbers that fit no decimal type become marked strings. Strings starting with the marker are escaped by doubling it.
    """
    marker = text_literal(_NUMBER_MARKER)
    mark_if_needed = (
        f"""if(contains(number, 'e'), {marker} || 'n' || number || '"', number)"""
    )
    encoded_number = let("number", canonicalize_number("token"), mark_if_needed)
    encoded_token = f"""
        CASE WHEN {matches('token', rf'\A{_NUMBER}\z')} THEN {encoded_number}
             WHEN startswith(token, {marker}) THEN {marker} || substring(token, 2)
             ELSE token END"""
    marked_json = f"array_join(transform(regexp_extract_all({text}, {text_literal(_TOKENS)}, 0), token -> {encoded_token}), '')"
    return f"if({exact or parses_exactly(text)} AND NOT contains({text}, {marker}), {text}, {marked_json})"


def strip_number_markers(text: Sql) -> Sql:
    """Restore the numbers and strings encoded by `with_numbers_marked` in the output of `to_json`."""
    pattern = rf'(?<!\\)(?:{re.escape(_NUMBER_MARKER)}n([^"]*)"|("){re.escape(_NUMBER_MARKER[1:])})'
    return f"if(contains({text}, {text_literal(_NUMBER_MARKER)}), regexp_replace({text}, {text_literal(pattern)}, '$1$2'), {text})"


def canonical_json(text: Sql, exact: Sql | None = None) -> Sql:
    """Canonicalize JSON with sorted keys, no whitespace and normalized numbers. Invalid JSON becomes null."""
    return f"to_json({parse_json_strict(with_numbers_marked(text, exact), 'variant')})"


def fingerprint(text: Sql) -> Sql:
    """Return the SHA-256 digest of the canonical JSON, or null if `text` is not valid JSON."""
    return f"sha2({canonical_json(text)}, 256)"


def get_field_ignore_case(record: Sql, field_name: Sql) -> Sql:
    """Return the value of the first field whose lowercased name equals `field_name`. Names are not trimmed."""
    full_lookup = f"try_element_at({record}, get(filter(map_keys({record}), spelling -> lower(spelling) = {field_name}), 0))"
    # Fast path: most lookups are for the key, which comes first, so this avoids scanning hundreds of other fields.
    return f"if(lower(get(map_keys({record}), 0)) = {field_name}, map_values({record})[0], {full_lookup})"


def is_json_null(value: Sql) -> Sql:
    """Check whether the value is a JSON null or a missing field."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def string_value(value: Sql) -> Sql:
    """Return the text of a JSON string, or null for any other value."""
    return f"if(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


def scalar_text(value: Sql) -> Sql:
    """Return a JSON string or number as text, or null for nulls, booleans, arrays and objects."""
    return f"if(left(schema_of_variant({value}), 4) IN ('BOOL', 'ARRA', 'OBJE'), NULL, CAST({value} AS string))"
