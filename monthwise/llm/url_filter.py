"""Apply URL allowlists and blocklists to a corpus without joining it to the lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.columns import let
from monthwise.llm.bloom_cascade import MAX_BITS, build_cascade
from monthwise.llm.expressions import (
    array_literal,
    lower_ascii,
    null_to_empty,
    make_struct,
)
from monthwise.llm.rows import with_fields

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def split_url(url: Column | str) -> Column:
    """Split a URL into ``host`` (ASCII-lowercased) and ``path``, both empty if it lacks ``://``."""
    host, path = (
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return make_struct(host=let(host, lower_ascii), path=path)


def _candidate_rule_keys(
    url_parts: Column, host_depths: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Return all rule keys that would match a URL, for these host label counts and path lengths."""
    host_suffixes = F.transform(
        array_literal(host_depths, "int"),
        lambda depth: F.call_function(
            "substring_index", url_parts["host"], F.lit("."), -depth
        ),
    )
    path_prefixes = F.transform(
        array_literal(path_lengths, "int"),
        lambda length: F.left(url_parts["path"], length),
    )

    def combine_with_hosts(prefixes: Column) -> Column:
        return F.transform(
            F.array_distinct(host_suffixes),
            lambda host: F.transform(prefixes, lambda prefix: F.concat(host, prefix)),
        )

    return F.flatten(let(F.array_distinct(path_prefixes), combine_with_hosts))


def _validate_rules(rules: DataFrame) -> DataFrame:
    host = lower_ascii(F.col("host"))
    path = null_to_empty("path")
    action = F.col("action")
    is_valid = action.isin(ALLOW, BLOCK) & ~host.contains("/") & path.rlike(r"^(/|\z)")
    error_message = F.concat_ws(" ", F.lit("not a URL rule:"), action, host, path)
    return rules.filter(F.col("host") != "").select(
        F.when(is_valid, F.concat(host, path))
        .otherwise(F.raise_error(error_message))
        .alias("key"),
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("length"),
        (action == BLOCK).alias("blocks"),
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bits: int = MAX_BITS
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns for each ``url`` in ``pages``.

    A rule has an ``action`` (allow or block), a ``host`` and a ``path``. It matches URLs on that
    host or its subdomains whose path starts with the rule's path. The longest matching rule
    applies, or ``default`` if none matches. Ties prefer block, then the later rule in code point
    order; a rule listed with both actions blocks.

    One Bloom filter cascade separates the listed rules from all other candidate keys for these
    URLs, and a second separates block rules from allow rules. Both are exact only for this input,
    so it must not change until the result is read. Each may use up to ``max_bits``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. The number
    of candidate keys is bounded regardless of URL length. A rule without a host is ignored, a null
    path is treated as empty, and any other malformed rule raises an error. Duplicate rows each get
    a verdict, and empty input gives empty output. The new columns replace existing ones with the
    same names; other columns pass through.
    """
    rules = _validate_rules(rules)
    # Safe to collect: even a large rule list has few distinct host depths and path lengths.
    distinct_sizes = rules.agg(F.collect_set("depth"), F.collect_set("length")).first()
    host_depths, path_lengths = (sorted(values) or [1] for values in distinct_sizes)

    def get_candidate_keys(url_parts: Column) -> Column:
        return _candidate_rule_keys(url_parts, host_depths, path_lengths)

    candidate_keys = pages.select(
        F.explode_outer(let(split_url("url"), get_candidate_keys)).alias("key")
    )
    rule_cascade = build_cascade(rules, candidate_keys, max_bits)
    block_cascade = build_cascade(rules.filter("blocks"), rules, max_bits)

    def build_precedence_key(rule: Column) -> Column:
        return make_struct(
            length=F.length(rule), blocks=block_cascade.contains(rule), rule=rule
        )

    def apply_rules(url_parts: Column) -> Column:
        def build_result(best_match: Column) -> Column:
            action = (
                F.when(best_match.isNull(), default)
                .when(best_match["blocks"], BLOCK)
                .otherwise(ALLOW)
            )
            return make_struct(
                host=url_parts["host"],
                path=url_parts["path"],
                rule=best_match["rule"],
                verdict=action,
            )

        matching_rules = F.filter(
            get_candidate_keys(url_parts), lambda rule: rule_cascade.contains(rule)
        )
        return let(
            F.array_max(F.transform(matching_rules, build_precedence_key)), build_result
        )

    return with_fields(pages, let(split_url("url"), apply_rules))
