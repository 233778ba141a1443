"""Strict JSON parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.columns import as_column, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_NUMBER_OR_BOOLEAN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false"


def _is_single_json_value(text: Column) -> Column:
    """Check that the text, when wrapped in an array, is one value and does not close the array.

    The text's own hash is appended as a sentinel element, since no text can contain its own hash.
    """
    sentinel = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return ~text.contains("]") | (F.get_json_object(wrapped, "$[1]") == sentinel)


def parse_strict_json(text: Column | str, data_type: str) -> Column:
    """Parse the text as ``data_type``; return null unless it is exactly one matching JSON value.

    On its own, ``from_json`` ignores content after the first value and returns partial results for
    corrupt records. To detect both, the text is wrapped in an envelope whose structure stays intact
    only if the text is a single well-formed value.
    """

    def extract_content(parsed: Column) -> Column:
        is_valid = (
            parsed["closed"]
            & parsed["damage"].isNull()
            & (F.size(parsed["content"]) == 2)
        )
        return F.when(is_valid, F.get(parsed["content"], 0))

    def parse(document: Column) -> Column:
        envelope = F.from_json(
            F.concat(F.lit('{"content":['), document, F.lit(',null],"closed":true}')),
            f"content array<{data_type}>, closed boolean, damage string",
            _STRICT_JSON_OPTIONS,
        )
        return F.when(_is_single_json_value(document), let(envelope, extract_content))

    return let(as_column(text), parse)


def variant_string_value(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_scalar(text: Column | str, field: str) -> Column:
    """Extract a top-level scalar field as a string, keeping numbers and booleans as written.

    Return null if the JSON is malformed anywhere, or the field is missing, null, an object or an
    array.
    """
    if not re.fullmatch(r"[\w -]+", field) or max(field) > "\uffff":
        raise ValueError(f"unsupported JSON member name: {field!r}")
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in field)
    # Quote numbers to preserve their original formatting, which parsing would normalize.
    quoted = F.regexp_replace(
        text, rf'("{key_pattern}"\s*:\s*)({_NUMBER_OR_BOOLEAN})', '$1"$2"'
    )
    value = parse_strict_json(quoted, f"struct<`{field}`: variant>")[field]

    def extract_scalar(variant: Column) -> Column:
        is_container = F.substring_index(F.schema_of_variant(variant), "<", 1).isin(
            "OBJECT", "ARRAY"
        )
        return F.when(~is_container, variant.cast("string"))

    return let(value, extract_scalar)
