"""Normalize chat data from multiple layouts into a canonical list of turns.

Each record's nested field paths are hashed into a fingerprint, which selects the layout
that specifies where to read its roles and texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from monthwise.functions.columns import let
from monthwise.llm.expressions import null_to_empty, make_struct
from monthwise.llm.rows import with_fields

# Spark's fast JSON parser fails on strings longer than 20 million UTF-16 code units.
_QUICKLY_PARSED_BYTES = 20_000_000
_JSON_PARSE_OPTIONS = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false"}

# Maximum size of a Spark variant value.
MAX_RECORD_BYTES = 128 << 20


def turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    return make_struct(role=null_to_empty(role), text=null_to_empty(text))


def _scalar_text(value: Column) -> Column:
    """Cast a variant to string. Objects and arrays yield null, as their JSON is not chat text."""
    is_container = F.substring_index(F.schema_of_variant(value), "<", 1).isin(
        "OBJECT", "ARRAY"
    )
    return F.when(~is_container, value.cast("string"))


def _string_at(value: Column, path: str) -> Column:
    return _scalar_text(F.try_variant_get(value, f"$.{path}", "variant"))


def _content_at(message: Column, path: str) -> Column:
    """Extract message text from a string, an object with ``text``, or an ordered list of these."""

    def extract_text(part: Column) -> Column:
        return F.coalesce(_scalar_text(part), _string_at(part, "text"))

    parts = F.transform(
        F.try_variant_get(message, f"$.{path}", "array<variant>"), extract_text
    )
    content = F.try_variant_get(message, f"$.{path}", "variant")
    return F.coalesce(extract_text(content), F.array_join(parts, ""))


def _lookup_name(names: Mapping[str, str], name: Column) -> Column:
    """Look up ``name`` in the mapping, returning null if it is missing."""
    entries = [F.lit(item) for entry in names.items() for item in entry]
    return F.try_element_at(F.create_map(*entries).cast("map<string,string>"), name)


@dataclass(frozen=True)
class TurnField:
    """A single turn with a fixed role, whose text is read from ``path``.

    An ``optional`` field produces no turn when it is missing or empty. Any text at the
    ``followed_by`` path is appended after a blank line.
    """

    role: str
    path: str
    optional: bool = False
    followed_by: str | None = None

    def paths(self) -> dict[str, bool]:
        """Map each path this source reads to whether it is required."""
        extra_paths = {self.followed_by: False} if self.followed_by else {}
        return {self.path: not self.optional} | extra_paths

    def turns(self, document: Column) -> Column:
        text = _string_at(document, self.path)
        if self.followed_by:
            extra_text = _string_at(document, self.followed_by)
            text = F.concat_ws("\n\n", text, F.when(extra_text != "", extra_text))
        turn_array = F.array(turn(F.lit(self.role), text))
        return (
            F.filter(turn_array, lambda t: t["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class MessageList:
    """A list of messages at ``path``. ``role`` and ``text`` are paths relative to each message."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Map each path this source reads to whether it is required."""
        return {f"{self.path}[].{subpath}": True for subpath in (self.role, self.text)}

    def turns(self, document: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _string_at(message, self.role)
            canonical_role = F.coalesce(_lookup_name(self.role_names, role), role)
            return turn(canonical_role, _content_at(message, self.text))

        return F.transform(
            F.try_variant_get(document, f"$.{self.path}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class ChatLayout:
    """A conversation format, defined by an ordered sequence of turn sources."""

    name: str
    sources: Sequence[TurnField | MessageList]

    def paths(self) -> dict[str, bool]:
        return {
            path: is_required
            for source in self.sources
            for path, is_required in source.paths().items()
        }

    def fingerprints(self) -> Iterator[str]:
        """Yield one fingerprint per combination of optional fields."""
        required = [path for path, is_required in self.paths().items() if is_required]
        optional = [
            path for path, is_required in self.paths().items() if not is_required
        ]
        for count in range(len(optional) + 1):
            for subset in combinations(optional, count):
                yield hashlib.sha256(
                    "\n".join(sorted([*required, *subset])).encode()
                ).hexdigest()


_SYSTEM_FIELD = TurnField("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS = (
    ChatLayout("messages", [_SYSTEM_FIELD, MessageList("messages", "role", "content")]),
    ChatLayout(
        "from_value",
        [_SYSTEM_FIELD, MessageList("conversations", "from", "value", _ROLE_ALIASES)],
    ),
    ChatLayout(
        "dialog",
        [
            _SYSTEM_FIELD,
            MessageList("dialog.turns", "speaker", "utterance.text", _ROLE_ALIASES),
        ],
    ),
    ChatLayout(
        "prompt",
        [
            _SYSTEM_FIELD,
            TurnField("user", "prompt"),
            TurnField("assistant", "completion"),
        ],
    ),
    ChatLayout(
        "question",
        [
            _SYSTEM_FIELD,
            TurnField("user", "question"),
            TurnField("assistant", "answer"),
        ],
    ),
    ChatLayout(
        "instruction",
        [
            _SYSTEM_FIELD,
            TurnField("user", "instruction", followed_by="input"),
            TurnField("assistant", "output"),
        ],
    ),
)


def _nested_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return a variant's distinct paths, up to ``depth`` levels. ``[]`` marks an array element."""

    def object_child(entry: Column) -> Column:
        return make_struct(
            path=F.concat_ws(".", prefix, entry["key"]), value=entry["value"]
        )

    def array_child(element: Column) -> Column:
        return make_struct(path=F.concat_ws("", prefix, F.lit("[]")), value=element)

    def visit(child: Column) -> Column:
        if depth == 1:
            return F.array(child["path"])
        return F.array_append(
            _nested_paths(child["value"], child["path"], depth - 1), child["path"]
        )

    children = F.coalesce(
        F.transform(
            F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
            object_child,
        ),
        F.transform(F.try_variant_get(value, "$", "array<variant>"), array_child),
        F.array(),
    )
    return F.array_distinct(F.flatten(F.transform(children, visit)))


def _layout_names(layouts: Sequence[ChatLayout]) -> dict[str, str]:
    names: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"layouts {names[fingerprint]} and {layout.name} look the same"
                )
    return names


def _parse_variant(records: DataFrame) -> tuple[Column, Column]:
    """Return ``record`` parsed as a variant, and the failure reason to report if it is null."""
    if not isinstance(records.schema["record"].dataType, StringType):
        return F.to_variant_object("record"), F.lit("not_json")
    size = F.octet_length("record")
    wrapped = F.concat(F.lit('{"it":'), "record", F.lit("}"))
    parsed = F.when(size <= _QUICKLY_PARSED_BYTES, F.try_parse_json("record")).when(
        size <= MAX_RECORD_BYTES,
        F.from_json(wrapped, "it variant", _JSON_PARSE_OPTIONS)["it"],
    )
    return parsed, F.when(size > MAX_RECORD_BYTES, "too_long").otherwise("not_json")


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each row's ``record`` into a ``turns`` array of role and text structs.

    The record is a JSON string or a nested column of structs, maps and arrays.
    ``field_paths`` lists the record's paths, up to the maximum depth of any layout. ``fingerprint``
    hashes only the paths that a layout reads, so it ignores ids, other metadata and field order.
    ``layout`` is the name of the matching layout. No shuffle is required.

    Records that cannot be converted are kept, with null turns and a ``problem`` code:

    - ``not_json``: the record is null, malformed, or has a duplicate key.
    - ``too_long``: the record exceeds ``MAX_RECORD_BYTES``. A nested record of that size raises an
      error. ``collect_turns`` has no such limit.
    - ``unknown_layout``: no layout matches, e.g. the message list is empty or fields from several
      layouts are mixed. Group these rows by ``field_paths`` to find the missing layouts.

    Null roles and texts become empty strings, non-text message parts are skipped, and text is never
    truncated. Duplicate rows are each converted, and empty input yields empty output. The new
    columns overwrite existing columns with the same names.
    """
    names = _layout_names(layouts)
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    parsed, failure_reason = _parse_variant(records)

    def convert(document: Column, paths: Column) -> Column:
        def apply_layout(fingerprint: Column) -> Column:
            name = _lookup_name(names, fingerprint)
            turns = F.lit(None)
            for layout in layouts:
                layout_turns = F.concat(
                    *[source.turns(document) for source in layout.sources]
                )
                turns = F.when(name == layout.name, layout_turns).otherwise(turns)
            problem = F.when(document.isNull(), failure_reason).when(
                name.isNull(), "unknown_layout"
            )
            metadata = {
                "field_paths": paths,
                "fingerprint": fingerprint,
                "layout": name,
            }
            return make_struct(**metadata, turns=turns, problem=problem)

        return let(
            F.sha2(
                F.array_join(F.array_intersect(paths, F.lit(known_paths)), "\n"), 256
            ),
            apply_layout,
        )

    def normalize(document: Column) -> Column:
        paths = F.sort_array(_nested_paths(document, F.lit(None).cast("string"), depth))
        return let(paths, lambda field_paths: convert(document, field_paths))

    return with_fields(records, let(parsed, normalize))


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into a ``turns`` array per ``conv_id``.

    Rows are ordered by turn, nulls last, with ties broken by role and text. Duplicate rows produce
    duplicate turns. Rows with a null id form a single conversation. As with documents, each
    conversation must fit in one row.
    """
    content = turn(F.col("role"), F.col("text")).alias("content")
    sortable = F.struct(F.col("turn").isNull(), "turn", content)
    return turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(sortable))["content"].alias("turns")
    )
