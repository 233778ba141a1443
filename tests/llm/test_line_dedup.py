"""Test line deduplication against Python and SQL reference implementations."""

from collections import defaultdict

import pytest

from monthwise.llm import queries, queries_sql
from monthwise.llm import rows as row_joins
from monthwise.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    TextGenerator,
    assert_no_python_udfs,
    connect_database,
    documents,
    lower,
    edge_case_documents,
)
from tests.support import assert_matches_sql, assert_same_rows, rows


def reference_line_dedup(data, min_chars, min_documents):
    def normalize(line):
        return lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in data:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        first_id = min(ids, key=lambda other_id: (other_id is None, other_id))
        return (
            len(normalize(line)) < min_chars
            or len(ids) < min_documents
            or doc_id == first_id
        )

    for doc_id, text in data:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def test_keeps_duplicate_line_only_in_first_document(spark):
    data = [
        (
            2,
            "Accept cookies\nown line here\n\t ACCEPT COOKIES\r\nninechars\nÉcole normale",
        ),
        (1, "accept cookies\nninechars\naccept cookies\nécole normale\n😀😀😀😀😀"),
        (3, "Accept cookies"),
        (4, "😀😀😀😀😀\n"),
    ]
    deduped_df = dedup_lines(documents(spark, data))
    assert rows(deduped_df, "doc_id", "text", "dropped_lines", "`a.b`") == [
        (1, data[1][1], [], "extra"),
        (2, "own line here\nninechars\nÉcole normale", [0, 2], "extra"),
        (3, "", [0], "extra"),
        (4, data[3][1], [], "extra"),
    ]
    assert_no_python_udfs(deduped_df)


@pytest.mark.parametrize(("min_chars", "min_documents"), [(10, 2), (3, 4)])
def test_matches_python_reference_with_edge_cases_and_hot_keys(
    spark, monkeypatch, min_chars, min_documents
):
    monkeypatch.setattr(row_joins, "HOT_KEYS", 3)
    generator = TextGenerator()
    data = edge_case_documents() + [
        (n, "\n".join(generator.words(9))) for n in range(300)
    ]
    deduped_df = dedup_lines(documents(spark, data), min_chars, min_documents)
    expected = reference_line_dedup(data, min_chars, min_documents)
    assert_same_rows(
        rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.line_dedup(spark, sample),
        queries_sql.LINE_DEDUP,
        connect_database(sample),
    )
