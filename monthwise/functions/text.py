"""Cleaning, ASCII folding and keyword matching for free text."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce
from itertools import groupby
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.columns import as_column, let

# Unicode has no whitespace above the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# No character beyond Unicode's first two planes decomposes into ASCII.
_FOLDABLE_CODE_POINTS = range(0x80, 0x20000)


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_if_longer_than(text: Column | str, length: int) -> Column:
    """Return the stripped text if it has more than ``length`` code points, otherwise null."""
    stripped = strip_text(text)
    return F.when(F.length(stripped) > length, stripped)


def fold_batch(texts: pa.Array) -> pa.Array:
    """Apply the same folding as :func:`fold_text` to an Arrow array.

    Repeated values, such as multiple-choice answers, are folded only once.
    """
    distinct = pc.unique(texts)
    ascii_texts = pc.replace_substring_regex(
        pc.utf8_normalize(distinct, "NFKD"), r"[^\x00-\x7f]+", ""
    )
    return pc.utf8_trim(pc.ascii_lower(ascii_texts), WHITE_SPACE).take(
        pc.index_in(texts, distinct)
    )


@cache
def _build_ascii_mappings() -> tuple[dict[str, str], dict[str, str]]:
    """Build Unicode-to-ASCII maps for single-character and multi-character decompositions."""
    ascii_forms = {
        char: unicodedata.normalize("NFKD", char).encode("ascii", "ignore").decode()
        for char in filter(unicodedata.decomposition, map(chr, _FOLDABLE_CODE_POINTS))
    }
    single_char = {char: form for char, form in ascii_forms.items() if len(form) == 1}
    return single_char, {
        char: form for char, form in ascii_forms.items() if len(form) > 1
    }


def _char_class_pattern(characters: Iterable[str]) -> str:
    """Build a regex character class from sorted non-ASCII characters that fails fast on ASCII."""
    runs = groupby(enumerate(characters), lambda pair: ord(pair[1]) - pair[0])
    ranges = ([char for _, char in run] for _, run in runs)
    return r"[\P{ASCII}&&[" + "".join(f"{run[0]}-{run[-1]}" for run in ranges) + "]]"


def fold_text(text: Column | str) -> Column:
    """Fold text to stripped lowercase ASCII, removing accents and emoji and expanding ligatures.

    This keeps the ASCII characters of the text's NFKD form. Spark has no Unicode normalization, but
    each character's ASCII output is independent of its context, so a lookup table is equivalent.
    """
    text, (single_char, multi_char) = as_column(text), _build_ascii_mappings()
    entries = "\n".join(f"{char}\t{form}" for char, form in multi_char.items())
    expansions = F.str_to_map(F.lit(entries), F.lit("\n"), F.lit("\t"))
    matches = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_char_class_pattern(multi_char)), 0)
    )
    expanded = F.aggregate(
        matches, text, lambda acc, char: F.replace(acc, char, expansions[char])
    )
    translated = F.translate(
        expanded, "".join(single_char), "".join(single_char.values())
    )
    ascii_text = F.when(F.octet_length(text) == F.length(text), text).otherwise(
        F.regexp_replace(translated, r"\P{ASCII}+", "")
    )
    return strip_text(F.lower(ascii_text))


def first_folded_match(
    text: Column | str, keywords: Mapping[str, Sequence[str]]
) -> Column:
    """Apply :func:`first_match` to the folded text, folding it only once for all keywords."""
    return let(fold_text(text), lambda folded: first_match(folded, keywords))


def parse_single_digit(text: Column | str) -> Column:
    """Parse the stripped text as an integer if it is a single ASCII digit, else return null."""
    stripped = strip_text(text)
    return F.when(stripped.rlike(r"\A[0-9]\z"), stripped).cast("int")


def first_match(text: Column | str, keywords: Mapping[str, Sequence[str]]) -> Column:
    """Return the first label with a keyword that is a substring of the text, or null."""
    text = as_column(text)
    matches = [
        F.when(reduce(or_, map(text.contains, words)), label)
        for label, words in keywords.items()
        if words
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def translate_codes(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Look up a code's label by exact match; return null for unknown codes."""
    if not labels:
        return F.lit(None).cast("string")
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.try_element_at(label_map, as_column(code))


def distinct_words(folded_text: Column | str) -> Column:
    """Extract the distinct words of three or more letters from folded text."""
    return F.array_distinct(F.regexp_extract_all(folded_text, F.lit("[a-z]{3,}"), 0))
