"""Detect credentials in text, including multi-part credentials.

Some strings are secrets in any context. Others, such as a username, a four-letter password or a
40-character alphanumeric string, are harmless alone. These weak candidates are reported only when
a complementary part appears in the same paragraph or section.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.columns import let
from monthwise.llm.expressions import null_to_empty, make_struct
from monthwise.llm.rows import select_row_attributes, row_key
from monthwise.runtime.folders import Workspace, materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPart:
    """Detection rule for one kind of credential part. Its matches are leftmost and non-overlapping.

    The pattern's first capture group is the value and must end the match. Matches whose value is
    shorter than ``min_chars`` are dropped. A match must not span a line break. Patterns that rely
    on surrounding context must set ``lead``, the number of matched characters before the value.
    """

    kind: str
    role: str
    pattern: str
    min_chars: int = 1
    weak: bool = False
    lead: int | None = None


_ASSIGNMENT = r"""["']? *[:=] *["']?"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAMES = (
    "user|user[ _]?(?:name|id)|uid|login|account|client_?id|app_?id|key_?id"
)
_HOST_NAMES = "host|hostname|server|data source|endpoint"
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_KEY_CHAR = "[A-Za-z0-9+/]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]{1,252}[A-Za-z0-9](?::[0-9]{1,5})?"
_NAME_START = "(?i)(?<![a-z])"

# User-chosen passwords may contain any character except the delimiters that end a config value.
_UNQUOTED_CHAR = r"""[^\s"';]"""
_URL_USER = r"[^\s:/@]{0,64}"
_URL_PASSWORD = r"[^\s/@]{1,256}"
_URL_LOGIN = f"{_URL_USER}:{_URL_PASSWORD}@"

CREDENTIAL_PARTS = (
    CredentialPart(
        "assign",
        SECRET,
        f"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT}({_VALUE_CHAR}+)",
        min_chars=8,
    ),
    CredentialPart("access", IDENTIFIER, "(AKIA[A-Z0-9]{12,})"),
    CredentialPart("hex", SECRET, "([0-9a-f]{32,})"),
    CredentialPart(
        "bare_key",
        SECRET,
        f"(?<!{_KEY_CHAR})(?![0-9a-f]{{40}})({_KEY_CHAR}{{40}})(?!{_KEY_CHAR})",
        weak=True,
    ),
    CredentialPart(
        "short_secret",
        SECRET,
        f"{_NAME_START}(?:{_SECRET_NAMES}){_ASSIGNMENT}(?!{_VALUE_CHAR}{{8}})({_UNQUOTED_CHAR}{{4,}})",
        weak=True,
    ),
    CredentialPart(
        "passcode",
        SECRET,
        f"{_NAME_START}(?:pwd|pass|pin){_ASSIGNMENT}({_UNQUOTED_CHAR}{{4,}})",
        weak=True,
    ),
    CredentialPart(
        "account",
        IDENTIFIER,
        f"{_NAME_START}(?:{_ACCOUNT_NAMES}){_ASSIGNMENT}([A-Za-z0-9_.@-]{{2,}})",
        weak=True,
    ),
    CredentialPart(
        "endpoint",
        ENDPOINT,
        f"{_NAME_START}(?:[a-z][a-z0-9+]{{1,15}}+://(?!{_URL_LOGIN})|(?:{_HOST_NAMES}){_ASSIGNMENT})"
        f"({_HOST})",
        weak=True,
    ),
    CredentialPart(
        "url_account",
        IDENTIFIER,
        f"://({_URL_USER})(?=:{_URL_PASSWORD}@)",
        weak=True,
        lead=3,
    ),
    CredentialPart(
        "url_secret",
        SECRET,
        f":(?<=://{_URL_USER}:)({_URL_PASSWORD})(?=@)",
        weak=True,
        lead=1,
    ),
    CredentialPart(
        "url_host", ENDPOINT, f"@(?<=://{_URL_LOGIN})({_HOST})", weak=True, lead=1
    ),
)

# A blank line or an INI-style section header starts a new scope.
SCOPE_BREAK = r"\n[ \t\r]*+(?=[\n\[])"


def _match_lengths(text: Column, part: CredentialPart, kind_index: int) -> Column:
    """Return each match's length, plus the length and scope break count of the preceding gap."""

    def value_length(match: Column) -> Column:
        if part.lead is None:
            return F.length(F.regexp_extract(match, part.pattern, 1))
        return F.length(match) - part.lead

    def measure_match(pair: Column, match_index: Column) -> Column:
        return make_struct(
            kind_no=F.lit(kind_index),
            match_no=match_index,
            gap_chars=F.length(pair["gap"]),
            breaks=F.regexp_count(pair["gap"], F.lit(SCOPE_BREAK)),
            chars=F.length(pair["match"]),
            value_chars=value_length(pair["match"]),
        )

    def measure_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, part.pattern), 1, F.size(matches))
        pairs = F.zip_with(
            gaps, matches, lambda gap, match: make_struct(gap=gap, match=match)
        )
        return F.when(F.size(matches) > 0, F.transform(pairs, measure_match)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(part.pattern), 0), measure_matches)


def _find_candidates(docs: DataFrame, parts: Sequence[CredentialPart]) -> DataFrame:
    """Return the offsets and scope of every candidate.

    Spark's regex matches have no offsets, so these are derived from a running sum of lengths.
    """

    def lookup_part_field(field: str) -> Column:
        return F.lit([getattr(part, field) for part in parts])[F.col("kind_no")].alias(
            field
        )

    text = null_to_empty("text")
    matches = F.concat(
        *[
            _match_lengths(text, part, kind_index)
            for kind_index, part in enumerate(parts)
        ]
    )
    running_window = Window.partitionBy("row_key", "kind_no").orderBy("match_no")
    end = F.sum(F.col("gap_chars") + F.col("chars")).over(running_window)
    return (
        docs.select(row_key().alias("row_key"), "text")
        .select("row_key", F.inline_outer(matches))
        .filter(F.col("kind_no").isNotNull())
        .distinct()
        .withColumns({"end": end, "scope": F.sum("breaks").over(running_window)})
        .filter(F.col("value_chars") >= lookup_part_field("min_chars"))
        .select(
            "row_key",
            "scope",
            (F.col("end") - F.col("chars")).alias("start"),
            "kind_no",
            *map(lookup_part_field, ("kind", "role", "weak")),
            (F.col("end") - F.col("value_chars")).alias("value_start"),
            "end",
        )
    )


def _filter_paired_in_scope(candidates: DataFrame) -> DataFrame:
    """Return the candidates that have a complementary part anywhere in their scope.

    A non-overlapping partner exists if and only if the earliest partner end precedes the candidate
    or the latest partner start follows it, so min/max aggregates avoid a pairwise join.
    """
    is_secret = F.col("role") == SECRET
    scope_keys = ["row_key", "scope"]
    partner_bounds = candidates.groupBy(*scope_keys, (~is_secret).alias("secret")).agg(
        F.min("end").alias("first_end"), F.max("start").alias("last_start")
    )
    return (
        candidates.withColumn("secret", is_secret)
        .join(partner_bounds, [*scope_keys, "secret"])
        .filter(
            (F.col("first_end") <= F.col("start"))
            | (F.col("last_start") >= F.col("end"))
        )
        .select(*candidates.columns)
    )


def _filter_paired_within_gap(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Return the candidates that have a complementary part in their scope, within ``max_gap``.

    This is a range join with bins of ``max_gap`` characters. Matches of one kind do not overlap,
    so the number of matches per bin is bounded regardless of text length or match density.
    """

    def explode_bins(margin: int) -> DataFrame:
        lower = F.col("start") - margin
        upper = F.col("end") + margin
        bins = F.sequence(
            *[F.floor(offset / max(max_gap, 1)) for offset in (lower, upper)]
        )
        return candidates.withColumn("cell", F.explode(bins))

    partners = explode_bins(max_gap).select(
        "row_key", "scope", "cell", F.struct("start", "end", "role").alias("partner")
    )
    gap = F.greatest(
        F.col("start") - F.col("partner.end"), F.col("partner.start") - F.col("end")
    )
    is_complementary = (F.col("role") == SECRET) != (F.col("partner.role") == SECRET)
    return (
        explode_bins(0)
        .join(partners, ["row_key", "scope", "cell"])
        .filter(is_complementary & gap.between(0, max_gap))
        .select(*candidates.columns)
    )


def scan_credentials(
    docs: DataFrame,
    parts: Sequence[CredentialPart] = CREDENTIAL_PARTS,
    max_gap: int | None = None,
) -> DataFrame:
    """Scan for credentials and return ``doc_id`` and ``findings`` for every input row.

    Each finding has a ``kind``, a ``role``, zero-based code point offsets ``start``,
    ``value_start`` and ``end`` (exclusive), and a ``linked`` flag. A secret and an identifier or
    endpoint are linked if they share a scope and do not overlap, at any distance. Set ``max_gap``
    to limit the number of characters between them. Weak candidates are reported only when linked.
    Findings are sorted by start offset, with ties broken by the order of ``parts``.

    Null or empty text has no findings. Rows with a duplicate or null id are scanned independently
    and in full. Other columns are ignored, and empty input returns an empty result. The text
    column is never shuffled.
    """
    fields = ("kind", "role", "start", "value_start", "end", "linked")
    sortable_finding = F.struct("start", "kind_no", F.struct(*fields).alias("finding"))
    with Workspace() as workspace:
        candidates = workspace.store(_find_candidates(docs, parts))
        is_unbounded = max_gap is None
        linked = (
            _filter_paired_in_scope(candidates)
            if is_unbounded
            else _filter_paired_within_gap(candidates, max_gap)
        )
        findings = materialize(
            candidates.filter(~F.col("weak"))
            .withColumn("linked", F.lit(False))
            .unionByName(linked.withColumn("linked", F.lit(True)))
            .groupBy(*candidates.columns)
            .agg(F.max("linked").alias("linked"))
            .groupBy("row_key")
            .agg(
                F.sort_array(F.collect_list(sortable_finding))["finding"].alias(
                    "findings"
                )
            )
        )
    return select_row_attributes(docs, findings).withColumn(
        "findings", F.coalesce("findings", F.array())
    )
