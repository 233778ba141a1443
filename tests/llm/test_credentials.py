"""The secret scan against plain Python. Every credential here is made up for the tests."""

import hashlib
import math
import random
import re

import pytest
import regex

from monthwise.llm import queries
from monthwise.llm.credentials import CREDENTIAL_PARTS, scan_credentials
from tests.llm.corpus import (
    assert_no_python_udfs,
    connect_database,
    documents,
    edge_case_documents,
)
from tests.support import assert_same_rows, rows

ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "madeUp+Key" * 4
HEX = "0123abcd" * 4
URL_CREDENTIAL_TYPES = ["url_account", "url_secret", "url_host"]
SETTING_TYPES = ["endpoint", "account", "short_secret"]


def reference_credential_scan(text, max_gap):
    candidates = [
        (match.start(), kind_index, match.start(1), match.end(), part)
        for kind_index, part in enumerate(CREDENTIAL_PARTS)
        for match in regex.finditer(part.pattern, text or "", regex.ASCII)
        if len(match[1]) >= part.min_chars
    ]

    def are_linked(left, right):
        (*_, end, first), (start, *_, second) = sorted(
            [left, right], key=lambda span: span[:2]
        )
        in_scope = not re.search(r"\n[ \t\r]*[\n\[]", text[end:start])
        exactly_one_secret = (first.role == "secret") != (second.role == "secret")
        return exactly_one_secret and in_scope and 0 <= start - end <= max_gap

    for candidate in sorted(candidates):
        start, _, value_start, end, part = candidate
        linked = any(are_linked(candidate, other) for other in candidates)
        if linked or not part.weak:
            yield part.kind, part.role, start, value_start, end, linked


def test_weak_candidates_require_complementary_part_in_scope(spark):
    cases = {
        f"id {ACCESS} and {KEY}": ["access", "bare_key"],
        f"only {KEY}": [],
        "user=ana at https://db.example.test:5432": [],
        "host: db.example.test\nuser: ana\npwd: 1234": [
            "endpoint",
            "account",
            "passcode",
        ],
        "user=ana\n \npassword=1234": [],
        "[one]\nuser=ana\n[two]\npassword=1234": [],
        "user=ana" + " " * 200 + "password=1234": ["account", "short_secret"],
        "user=ana" + " " * 201 + "password=1234": ["account", "short_secret"],
        f'TOKEN = "{HEX}"': ["assign", "hex"],
        "token=secret: abcdefghij": [],
        "postgres://admin:hunter2pass@db.example.test:5432/app": URL_CREDENTIAL_TYPES,
        "redis://:s3cr3t@cache.example.test": URL_CREDENTIAL_TYPES[1:],
        "see https://example.test:8080/a, or mailto:ana@example.test": [],
        "Server=db.example.test;User Id=sa;Password=Ab1!x9zz;": SETTING_TYPES,
        "host=db.example.test user=ana password=p@ss!w0rd#1": SETTING_TYPES,
        f"{ACCESS[:15]} {HEX[:31]} toKen=abcdefgh".replace(
            "Ken", "\N{KELVIN SIGN}en"
        ): [],
    }
    result_df = scan_credentials(documents(spark, enumerate(cases)))
    assert rows(result_df, "doc_id", "findings.kind") == list(enumerate(cases.values()))
    assert_no_python_udfs(result_df)


def test_links_distant_parts_only_within_same_scope(spark):
    settings = "region = nowhere-1\n" * 500
    texts = [
        f"[profile]\nid = {ACCESS}\n{settings}{separator}aws_secret_access_key = {KEY}"
        for separator in ("", "[other]\n")
    ]
    result_df = scan_credentials(documents(spark, enumerate(texts)))
    assert rows(result_df, "doc_id", "findings.kind") == [
        (0, ["access", "bare_key"]),
        (1, ["access"]),
    ]


@pytest.mark.parametrize("max_gap", [30, None])
def test_edge_case_and_credential_dense_texts_match_reference(spark, max_gap):
    rng = random.Random(7)
    fragments = [
        ACCESS,
        KEY,
        HEX,
        "api_key:",
        "'",
        "user=bo",
        "pin=0000",
        "ftp://a.test",
        "😀é",
    ]
    fragments += [
        " ",
        " ",
        " " * 25,
        "\n",
        "\n\n",
        "\n[s]",
        "secret=abcd",
        "db://bo:p!n",
        "@a.test",
    ]
    data = edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(300)
    ]
    data += [
        (None, f"{HEX * 3000} user=bo"),
        (7, f"{'é' * 100_000} {ACCESS} {KEY}"),
    ] * 2
    actual = scan_credentials(documents(spark, data), max_gap=max_gap).collect()
    expected = [
        (doc_id, *reference_credential_scan(text, max_gap or math.inf))
        for doc_id, text in data
    ]
    assert_same_rows(
        [(doc_id, *map(tuple, findings)) for doc_id, findings in actual], expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_credentials(documents(spark, [])).count() == 0


def test_query_digests_high_confidence_findings(spark, sample):
    assignment_pattern = (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]

    def compute_digest(text):
        spans = sorted(
            (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
            for kind_index, (kind, pattern, group, min_chars) in enumerate(rules)
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_chars
        )
        counts = [
            sum(span[1] == kind_index for span in spans) for kind_index in range(3)
        ]
        serialized = ",".join(span[2] for span in spans)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    data = (
        connect_database(sample)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    assert rows(queries.credential_findings(spark, sample)) == [
        (n, *compute_digest(t)) for n, t in data
    ]
