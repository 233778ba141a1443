"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.columns import let
from monthwise.llm.chat_layouts import turn
from monthwise.llm.expressions import make_struct
from monthwise.llm.rows import with_fields

_ESCAPE = "\\"

# A fixed-width encoding allows slicing spans by byte offset without scanning the string.
_FIXED_WIDTH, _WIDTH = "UTF-32", 4


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums, doubling the summed window on each pass."""

    def scan_step(sums: Column, power: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            sums, lambda x, i: x + F.nvl(F.get(sums, i - offset), F.lit(0))
        )

    max_power = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), max_power), values, scan_step)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: ``start``, then ``before_role``, role, ``before_text``, text, ``end`` per turn.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each marker or ``reserved`` string. This prevents text from injecting a turn and makes
    rendering losslessly reversible.
    """

    start: str = "<s>"
    before_role: str = "<|role|>"
    before_text: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for i, control in enumerate(self.controls):
            others = self.controls[:i] + self.controls[i + 1 :]
            if len(control) < 2 or _ESCAPE in control:
                raise ValueError(
                    f"{control!r} needs two characters or more, and no backslash"
                )
            if first_chars & set(control[1:]) or control.startswith(others):
                raise ValueError(f"{control!r} can overlap another control string")

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.start,
            self.before_role,
            self.before_text,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        for string in (_ESCAPE, *self.controls):
            text = F.replace(
                text, F.lit(string), F.lit(string[0] + _ESCAPE + string[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Return the ``formatted`` text and ``loss_spans``, the offsets of trained roles' texts."""

        def to_segment(chat_turn: Column) -> Column:
            role = self.escape(chat_turn["role"])
            return make_struct(
                head=F.concat(F.lit(self.before_role), role, F.lit(self.before_text)),
                body=self.escape(chat_turn["text"]),
                trained=chat_turn["role"].isin(*self.trained_roles),
            )

        def segment_length(segment: Column) -> Column:
            return F.length(segment["head"]) + F.length(segment["body"]) + len(self.end)

        def loss_span(segment: Column, cumulative_length: Column) -> Column:
            end = cumulative_length + (len(self.start) - len(self.end))
            return F.when(
                segment["trained"],
                make_struct(start=end - F.length(segment["body"]), end=end),
            )

        def assemble(segments: Column) -> Column:
            texts = F.transform(
                segments, lambda s: F.concat(s["head"], s["body"], F.lit(self.end))
            )
            spans = F.zip_with(
                segments,
                let(F.transform(segments, segment_length), _prefix_sums),
                loss_span,
            )
            return make_struct(
                formatted=F.concat(F.lit(self.start), F.array_join(texts, "")),
                loss_spans=F.filter(spans, lambda span: span.isNotNull()),
            )

        return let(
            F.transform(turns, lambda t: to_segment(turn(t["role"], t["text"]))),
            assemble,
        )

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text back into its original turns."""

        def parse_turn(parts: Column) -> Column:
            return turn(self.unescape(parts[0]), self.unescape(parts[1]))

        segments = F.filter(
            F.split(formatted, re.escape(self.before_role)), lambda _, i: i > 0
        )
        marker_pattern = f"{re.escape(self.before_text)}|{re.escape(self.end)}"
        return F.transform(
            segments, lambda segment: let(F.split(segment, marker_pattern), parse_turn)
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the original texts covered by the loss mask, in order."""

        def extract_span(encoded: Column, span: Column) -> Column:
            # Include one marker character so a leading U+FEFF is not read as a byte order mark.
            offset = span["start"] - 1
            length = span["end"] - span["start"] + 1
            prefixed = F.decode(
                encoded.substr(_WIDTH * offset + 1, _WIDTH * length), _FIXED_WIDTH
            )
            return self.unescape(F.substr(prefixed, F.lit(2)))

        def extract_spans(encoded: Column) -> Column:
            return F.transform(loss_spans, lambda span: extract_span(encoded, span))

        return let(F.encode(formatted, _FIXED_WIDTH), extract_spans)


def format_chats(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row's ``turns`` and add the ``formatted`` and ``loss_spans`` columns.

    Each span has a ``start`` and an exclusive ``end`` as zero-based code point offsets, and covers
    one text of a trained role, excluding its markers. Empty text has an empty span. Text is never
    truncated. A null ``turns`` array yields nulls, and an empty one yields only the start marker.
    Null roles and texts become empty strings. The new columns overwrite existing columns with the
    same names. No shuffle is required.
    """
    return with_fields(conversations, template.render(F.col("turns")))
