"""Typed access to the fields of one JSON Lines record.

A feed line is accepted as a record only when its text, after removing surrounding white space, is
exactly one JSON object. A repeated key takes its last value and a bare ``NaN`` (or ``Infinity``)
is read as a number. The five text fields must hold JSON strings; the living area may be a JSON
number, a boolean (true is 1.0) or a string holding a decimal number.

Spark offers the pieces. ``from_json`` with ``variant`` fields keeps each field's JSON type and
reads non-numeric numbers, and with ``allowSingleQuotes`` off it refuses single-quoted text, but it
stops after the first value. ``json_array_length`` over ``[<text>]`` and ``[<text>,0]`` counts the
top-level values, which must be one and two; it does not accept ``NaN``, so the non-numeric number
words are replaced by a plain 0 in the copy it sees. ``from_json`` also reads ``INF``, which isn't
JSON. A variant can't hold an object that repeats a key: the field stays NULL and the text is marked
corrupt, so the counts decide whether such a text is JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from domus.functions.prices import WHITE_SPACE_CLASS
from domus.schema import RAW_FIELDS

_STRIP = rf"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$"
_NON_NUMERIC_NUMBERS = r"-?Infinity|NaN"
_DECIMAL_TEXT = rf"^[{WHITE_SPACE_CLASS}]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[{WHITE_SPACE_CLASS}]*$"

# Variant type names of JSON numbers.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

CORRUPT = "_corrupt"
RECORD_SCHEMA = ", ".join(f"{name} variant" for name in RAW_FIELDS) + f", {CORRUPT} string"
RECORD_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": CORRUPT,
}


def strip_white_space(text: Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(text, _STRIP, "")


def strip_record_text(line: Column) -> Column:
    """``strip_white_space`` for record lines; a line already framed by braces is returned as is.

    Almost every line starts with ``{`` and ends with ``}``, and the prefix and suffix tests are far
    cheaper than a Unicode regular expression over a long line.
    """
    return F.when(line.startswith("{") & line.endswith("}"), line).otherwise(strip_white_space(line))


def parse_record(stripped: Column) -> Column:
    """A struct of the six raw fields as variants, plus the corrupt-record marker."""
    return F.from_json(stripped, RECORD_SCHEMA, RECORD_OPTIONS)


def is_single_object(stripped: Column, record: Column) -> Column:
    """True when the stripped text is exactly one JSON object and it parsed cleanly.

    ``from_json`` read an object from the start of the text. When the text's only ``}`` is its last
    character, that object is the whole text, so the second tokenisation is needed only for text
    with an earlier ``}`` or with non-numeric number words (which ``json_array_length`` checks).
    """
    has_words = stripped.contains("NaN") | stripped.contains("Infinity") | stripped.contains("INF")
    neutral = F.when(has_words, F.regexp_replace(stripped, _NON_NUMERIC_NUMBERS, " 0 ")).otherwise(stripped)
    needs_count = has_words | (F.instr(stripped, "}") < F.length(stripped))
    # Any text after the first value starts with "]" (then the second count stops at one) or with
    # "," (then the first count goes past one), so requiring both counts admits exactly one value.
    alone = F.json_array_length(F.concat(F.lit("["), neutral, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), neutral, F.lit(",0]"))) == 2
    # Under ``when`` the counts are taken only where they are asked for. Operands of ``|`` and ``&`` that
    # occur twice would be computed for every line beforehand, as common subexpressions.
    one_value = F.when(needs_count, alone & followed).otherwise(True)
    # The counts also take single quotes and control characters in strings, which JSON does not.
    without_strings = F.regexp_replace(F.regexp_replace(stripped, r"\\.", ""), r'"[^"\x00-\x1F]*"', "")
    readable = F.when(record.getField(CORRUPT).isNull(), True).otherwise(alone & followed & ~without_strings.rlike("[\"']"))
    return F.coalesce(
        stripped.startswith("{")
        & stripped.endswith("}")
        & one_value
        & record.isNotNull()
        & readable,
        F.lit(False),
    )


def json_string(value: Column) -> Column:
    """The text of a JSON string value; NULL for any other JSON type, JSON null or a missing key."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def json_area(value: Column) -> Column:
    """The living area: a JSON number, a boolean or a decimal-number string; NULL otherwise."""
    kind = F.schema_of_variant(value)
    as_text = F.variant_get(value, "$", "string")
    return (
        F.when(kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL"), F.variant_get(value, "$", "double"))
        .when(kind == "BOOLEAN", F.when(F.variant_get(value, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(
            (kind == "STRING") & as_text.rlike(_DECIMAL_TEXT),
            strip_white_space(as_text).try_cast("double"),
        )
    )
