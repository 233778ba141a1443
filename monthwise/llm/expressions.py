"""Column expressions for words, lines and arrays, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.columns import as_column

WHITESPACE = " \t\n\x0b\x0c\r"

# In Java regex, this matches a run of any characters except the six in WHITESPACE.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenize text on ASCII whitespace. Null returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text returns a single empty line."""
    return F.split(null_to_empty(text), "\n")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    # Fast path: for pure ASCII text, lower() is equivalent and much faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the named fields."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a non-empty numeric array literal, sent to the JVM in one call regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
