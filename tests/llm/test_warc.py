"""Tests for WARC parsing and revisit resolution on synthetic crawls, some deliberately corrupt."""

import gzip
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from monthwise.llm import queries
from monthwise.llm.revisits import canonical_url, resolve_revisits
from monthwise.llm.warc import parse_warc, read_warc, split_records
from tests.llm.corpus import documents
from tests.support import evaluate_column_function, rows

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(record_id, record_type, url, offset_seconds, block, *fields):
    date = datetime(2026, 1, 1) + timedelta(seconds=offset_seconds or 0)
    header_lines = [
        "WARC/1.1",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: <{url}>",
        f"WARC-Date: {'soon' if offset_seconds is None else date.isoformat()}Z",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_response_record(
    record_id, url, offset_seconds, *headers, body=b"page", status=200, fields=()
):
    http_head = "\r\n".join([f"HTTP/1.1 {status} OK", *headers, "", ""]).encode()
    return make_warc_record(
        record_id, "response", url, offset_seconds, http_head + body, *fields
    )


def make_revisit_record(
    record_id, url, offset_seconds, *headers, profile="server-not-modified"
):
    http_head = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return make_warc_record(
        record_id,
        "revisit",
        url,
        offset_seconds,
        http_head,
        f"WARC-Profile: {REVISIT_PROFILE_PREFIX}{profile}",
    )


def parse_and_resolve_revisits(spark, *contents):
    files_df = documents(
        spark,
        [("a.warc", content) for content in contents],
        "path string, content binary",
    )
    return resolve_revisits(parse_warc(files_df).withColumn("status", F.lit("clash")))


def test_payloads_round_trip_through_plain_and_gzip_files(spark, tmp_path):
    bodies = [
        b"",
        b"\xff\x00\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        b"long" * 1_500_000,
    ]
    records = [
        make_response_record(n, "http://a.test/", n, body=body)
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    actual = rows(
        read_warc(spark, str(tmp_path)),
        "record_no",
        "http_status",
        "payload",
        "problem",
    )
    assert actual == [
        (n, 200, body, None) for n, body in enumerate(bodies) for _ in range(2)
    ]


def test_reports_corrupt_records_and_continues_parsing():
    valid_record = make_response_record("r", "http://a.test/", 0)

    def get_problems(content):
        return [record[-1] for record in split_records(content)]

    assert get_problems(b"junk\nmore\n" + valid_record + valid_record[:-6]) == [
        "stray_bytes",
        None,
        "cut_short",
    ]
    assert get_problems(
        valid_record.replace(b"Content-Length", b"Size") + valid_record
    ) == ["no_length", None]
    assert get_problems(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    ) == [None, "bad_compression"]
    compressed = gzip.compress(valid_record)
    for original in (valid_record, compressed):
        for offset in range(len(original)):
            assert get_problems(original[:offset] + b"\xfe" + original[offset + 1 :])


def test_canonical_url_normalizes_equivalent_urls(spark):
    cases = {
        "HTTP://User@A.Test:80?b=2&a=1#top": "http://a.test/?a=1&b=2",
        "https://a.test:443/Path?": "https://a.test/Path",
        "https://a.test:80/x@y": "https://a.test:80/x@y",
    } | dict.fromkeys(["dns:a.test", "", None])
    assert evaluate_column_function(
        spark, lambda url: canonical_url(F.col(url)), cases
    ) == list(cases.values())


def test_cache_validators_determine_revisit_status(spark):
    strong_etag = 'ETag: "1"'
    weak_etag = 'etag: W/"1"'
    last_modified = "Last-Modified: Monday"
    cases = [
        ([strong_etag], [strong_etag], "resolved"),
        ([strong_etag], [weak_etag], "resolved"),
        ([weak_etag], [strong_etag], "validator_mismatch"),
        (
            [strong_etag, last_modified],
            ['ETag: "2"', last_modified],
            "validator_mismatch",
        ),
        ([last_modified], [strong_etag, last_modified], "resolved"),
        ([last_modified], ["Last-Modified: Friday"], "validator_mismatch"),
        ([strong_etag], [last_modified], "no_validator"),
        ([], [], "resolved"),
    ]
    files = [
        make_response_record("old", f"http://{n}.test", 1, *stored_headers)
        + make_revisit_record(n, f"HTTP://{n}.test/", 2, *revisit_headers)
        for n, (stored_headers, revisit_headers, _) in enumerate(cases)
    ]
    assert rows(
        parse_and_resolve_revisits(spark, *files), "record_id", "status", "payload"
    ) == [
        (str(n), status, b"page" if status == "resolved" else None)
        for n, (_, _, status) in enumerate(cases)
    ]


def test_merges_only_permitted_headers(spark):
    stored_headers = [
        "Content-Length: 4",
        "Vary: a",
        "vary: b",
        "X-Kept: one",
        "\ttwo",
        "X-Hop: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 5",
    ]
    crawl = make_response_record(
        "a", "http://a.test", 1, *stored_headers
    ) + make_revisit_record("b", "http://a.test", 2, *revisit_headers)
    merged_headers = [
        "Content-Length: 4",
        "X-Kept: one two",
        "X-Hop: old",
        "VARY: c",
        "Age: 5",
    ]
    assert parse_and_resolve_revisits(spark, crawl).first().http_head.split("\r\n") == [
        "HTTP/1.1 200 OK",
        *merged_headers,
    ]


def test_revisits_resolve_only_to_earlier_full_responses(spark):
    url = "http://a.test/"
    files = [
        make_response_record("full", url, 1)
        + make_revisit_record("same instant", url, 1)
        + make_response_record("later", url, 9),
        make_response_record("error", url, 2, status=404)
        + make_response_record("cut", url, 3)[:-6],
        make_response_record("truncated", url, 4, fields=["WARC-Truncated: length"]),
        make_revisit_record("other kind", url, 5, profile="identical-payload-digest"),
        make_revisit_record("twice", url, 5) * 2
        + make_revisit_record("undated", url, None)
        + make_revisit_record("unnamed", "", 5),
        None,
        b"",
    ]
    assert rows(
        parse_and_resolve_revisits(spark, *files), "record_id", "original_id", "status"
    ) == [
        ("same instant", None, "no_original"),
        *[("twice", "full", "resolved")] * 2,
        ("undated", None, "no_original"),
        ("unnamed", None, "no_original"),
    ]


def test_hot_url_resolves_across_range_partitions_with_deterministic_tie_breaks(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(5)
    urls = [f"http://{rng.choice([0, 0, 0, n % 9])}.test/" for n in range(900)]
    events = [(url, rng.randrange(500), rng.random() < 0.01) for url in urls]
    files = [
        (
            make_response_record(f"{ts}:a", url, ts)
            + make_response_record(f"{ts}:b", url, ts)
            if is_full
            else make_revisit_record(n, url, ts)
        )
        for n, (url, ts, is_full) in enumerate(events)
    ]
    original_ids = dict(
        rows(parse_and_resolve_revisits(spark, *files), "record_id", "original_id")
    )
    for n, (url, ts, is_full) in enumerate(events):
        earlier_timestamps = [
            other_ts
            for other_url, other_ts, other_is_full in events
            if other_is_full and other_url == url and other_ts < ts
        ]
        if not is_full:
            assert (original_ids[str(n)] or "-1:").split(":")[0] == str(
                max(earlier_timestamps, default=-1)
            )
    assert (
        dict(
            rows(
                parse_and_resolve_revisits(spark, *reversed(files)),
                "record_id",
                "original_id",
            )
        )
        == original_ids
    )


def test_skewed_revisits_are_distributed_across_partitions(spark, as_if_large, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    revisits = [
        make_revisit_record(n, f"http://{n % 2}.test/", 2 + n) for n in range(400)
    ]
    result_df = parse_and_resolve_revisits(
        spark, make_response_record("hot", "http://0.test/", 1), b"".join(revisits)
    )
    result_rows = result_df.select(
        "status", "payload", F.spark_partition_id().alias("task")
    ).collect()
    for outcome in (("resolved", b"page"), ("no_original", None)):
        rows_per_partition = Counter(
            row.task for row in result_rows if row[:2] == outcome
        )
        assert (
            rows_per_partition.total() == 200 and max(rows_per_partition.values()) < 100
        )


def test_empty_input_returns_no_rows(spark):
    assert parse_and_resolve_revisits(spark).count() == 0


def test_query_resolves_revisits_across_source_files(spark, tmp_path):
    (tmp_path / "warc").mkdir()
    (tmp_path / "warc/first.warc").write_bytes(
        make_response_record("old", "http://a.test/", 1, 'ETag: "x"')
    )
    (tmp_path / "warc/later.warc").write_bytes(
        make_revisit_record("new", "http://A.test", 2, 'ETag: "x"')
    )
    result_df = queries.resolved_revisits(spark, str(tmp_path))
    assert rows(result_df, "record_id", "original_id", "payload") == [
        ("new", "old", b"page")
    ]
