"""Resolve "not modified" WARC revisit records to the content of their original responses.

When a server returns 304, a crawler stores only a revisit record. Its content is that of the latest
earlier full response for the URL, provided that the validators match. Validator comparison and
header updates follow RFC 9111, sections 4.3.4 and 3.2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.columns import let
from monthwise.llm.expressions import null_to_empty, make_struct
from monthwise.llm.warc import get_header_value
from monthwise.operators.joins import salted_join
from monthwise.runtime.folders import Workspace, materialize

RESOLVED = "resolved"

# A 304 must not update connection-specific headers or those that describe the stored payload.
_HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
_PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*+://)(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
_DEFAULT_PORT_PATTERN = r"^(http://.*):80$|^(https://.*):443$"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it lacks a scheme or host.

    Lowercases the scheme and host, removes the user info, default port and fragment, replaces an
    empty path with ``/``, and sorts the query parameters.
    """
    scheme, host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), _DEFAULT_PORT_PATTERN, "$1$2"
    )
    sorted_query = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    path_and_query = (
        F.regexp_replace(path, "^$", "/"),
        F.regexp_replace(sorted_query, "^(?=.)", "?"),
    )
    return F.when(url.rlike(_URL_PATTERN), F.concat(origin, *path_and_query))


def _header_name(line: Column) -> Column:
    return F.lower(F.trim(F.substring_index(line, ":", 1)))


def _header_lines(head: Column) -> Column:
    lines = F.split(null_to_empty(head), "\r?\n")
    return F.filter(lines, lambda line, index: (index > 0) & line.contains(":"))


def _exclude_headers(lines: Column, names: Column) -> Column:
    return let(
        names,
        lambda excluded: F.filter(
            lines, lambda line: ~F.array_contains(excluded, _header_name(line))
        ),
    )


def merge_http_headers(stored_head: Column, revisit_head: Column) -> Column:
    """Merge a 304 response's updatable headers into the stored status line and headers."""

    def filter_updatable(lines: Column) -> Column:
        connection = F.array_join(
            F.filter(lines, lambda line: _header_name(line) == "connection"), ","
        )
        connection_options = F.split(F.lower(connection), r"[\s,:]+")
        return _exclude_headers(
            lines,
            F.concat(
                F.lit([*_HOP_BY_HOP_HEADERS, *_PAYLOAD_HEADERS]), connection_options
            ),
        )

    def apply_updates(updates: Column) -> Column:
        unchanged = _exclude_headers(
            _header_lines(stored_head), F.transform(updates, _header_name)
        )
        return F.concat_ws(
            "\r\n", F.regexp_extract(stored_head, r"^[^\r\n]*", 0), unchanged, updates
        )

    return let(let(_header_lines(revisit_head), filter_updatable), apply_updates)


def _validation_status(stored_head: Column, revisit_head: Column) -> Column:
    """Return ``resolved`` if the 304's validators match the stored response, else the reason."""

    def strip_weak_prefix(etag: Column) -> Column:
        return F.regexp_replace(etag, "^W/", "")

    def extract_validators(head: Column) -> Column:
        return make_struct(
            tag=get_header_value(head, "ETag"),
            date=get_header_value(head, "Last-Modified"),
        )

    def compare_validators(validators: Column) -> Column:
        old, new = validators["old"], validators["new"]
        weak_etag_match = F.when(
            new["tag"].startswith("W/"),
            strip_weak_prefix(new["tag"]) == strip_weak_prefix(old["tag"]),
        )
        has_no_validators = F.coalesce(
            old["tag"], old["date"], new["tag"], new["date"]
        ).isNull()
        is_match = F.coalesce(
            weak_etag_match.otherwise(new["tag"] == old["tag"]),
            new["date"] == old["date"],
            F.when(has_no_validators, True),
        )
        return (
            F.when(is_match, RESOLVED)
            .when(~is_match, "validator_mismatch")
            .otherwise("no_validator")
        )

    return let(
        make_struct(
            old=extract_validators(stored_head), new=extract_validators(revisit_head)
        ),
        compare_validators,
    )


def _as_of_join(events: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each revisit's ``row_no`` and, as ``original``, that of its latest earlier response.

    Events are range-partitioned, so one URL's history may span many tasks. The last response of
    all preceding partitions is carried forward into each partition.
    """
    sort_columns = ["url", "captured_at", "is_response", "tie_break", "row_no"]
    # Range bounds are sampled. Materialize the rows so every reader and retry sees the same bounds.
    partitioned = events.repartitionByRange(*sort_columns).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = workspace.store(partitioned)
    # This global window is small: it has only one row per range partition.
    preceding_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_forward = (
        partitioned.groupBy("range")
        .agg(F.max(F.when(F.col("is_response"), F.struct(*sort_columns))).alias("last"))
        .select("range", F.max("last").over(preceding_partitions).alias("last"))
        .filter(F.col("last").isNotNull())
        .select("last.*", "range")
    )
    url_window = Window.partitionBy("range", "url").orderBy(*sort_columns[1:])
    latest_response = F.last(
        F.when(F.col("is_response"), F.col("row_no")), ignorenulls=True
    )
    return (
        partitioned.unionByName(carried_forward)
        .withColumn(
            "original",
            latest_response.over(url_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(~F.col("is_response") & F.col("original").isNotNull())
        .select("row_no", "original")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each server-not-modified revisit among the records of ``warc.parse_warc``.

    It has the revisit's ``record_id``, ``target_uri``, canonical ``url`` and ``captured_at``, the
    ``original_id`` and ``original_captured_at`` of the latest strictly earlier full response, and a
    ``status``. A full response has status 200 and is neither truncated nor damaged.

    - ``resolved``: ``http_head`` holds the merged headers, and ``payload`` the original's bytes.
    - ``validator_mismatch``: the entity tags differ or, where a tag is lacking, the modification
      dates do. The version that the server meant is not the latest in the archive.
    - ``no_validator``: one of the two has a validator, but they have none in common.
    - ``no_original``: there is no such response, or the revisit lacks a URL or date.

    Among responses of the same instant, a hash of the record decides. A repeated revisit gives a
    row each time. Other records and columns are ignored, and no records give no rows. Payloads,
    empty or long, are stored once and shuffled once; the search itself sorts only URLs and dates.
    The revisits of a much-revisited response are spread over tasks, and so are those without any.
    """
    warc_type = F.col("warc_type")
    is_intact = F.col("truncated").isNull() & F.col("problem").isNull()
    is_response = (warc_type == "response") & (F.col("http_status") == 200) & is_intact
    is_revisit = (warc_type == "revisit") & F.col("profile").rlike(
        "/server-not-modified>?$"
    )
    capture_columns = ("record_id", "target_uri", "captured_at", "http_head", "payload")
    fields = F.struct(
        *capture_columns,
        is_response.alias("is_response"),
        is_revisit.alias("is_revisit"),
    )
    captures = materialize(
        # The generator blocks predicate pushdown, which would parse each header a second time.
        records.select(F.inline(F.array(fields)))
        .filter(F.col("is_response") | F.col("is_revisit"))
        .withColumn("url", canonical_url(F.col("target_uri")))
        .withColumn("tie_break", F.xxhash64(*capture_columns))
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    events = captures.select(
        "url", "captured_at", "is_response", "tie_break", "row_no"
    ).dropna()
    with Workspace() as workspace:
        matches = materialize(_as_of_join(events, workspace))

    responses = captures.filter("is_response").select(
        F.col("row_no").alias("original"),
        F.struct("record_id", "captured_at", "http_head", "payload").alias("stored"),
    )
    stored_head = F.col("stored.http_head")
    revisit_head = F.col("http_head")
    status = F.when(F.col("stored").isNull(), "no_original").otherwise(
        _validation_status(stored_head, revisit_head)
    )
    is_resolved = F.col("status") == RESOLVED
    revisits = (
        captures.filter("is_revisit").drop("payload").join(matches, "row_no", "left")
    )
    return (
        salted_join(revisits, responses, ["original"], "left")
        .withColumn("status", status)
        .select(
            "record_id",
            "target_uri",
            "url",
            "captured_at",
            "status",
            F.col("stored.record_id").alias("original_id"),
            F.col("stored.captured_at").alias("original_captured_at"),
            F.when(is_resolved, merge_http_headers(stored_head, revisit_head)).alias(
                "http_head"
            ),
            F.when(is_resolved, F.col("stored.payload")).alias("payload"),
        )
    )
