"""Tests for ingesting survey service documents and for the side outputs that the jobs write.

The documents are synthetic, and some are deliberately malformed.
"""

import json

from monthwise.functions.scores import DIFFICULT, EASY, NEUTRAL
from monthwise.plans import service
from monthwise.plans.responses import store_rejected_responses
from monthwise.queries.exports import ces_trend_from_codes
from monthwise.sources.stored import StoredTable
from monthwise.sources.tables import read_tables
from tests.support import rows, table

# Prematurely closes the JSON envelope that documents are wrapped in for parsing.
SPOOFED_JSON_SUFFIX = ',null],"closed":true} junk'


def make_page_json(*elements):
    return '{"result": {"elements": [' + ", ".join(elements) + "]}}"


def test_catalog_ignores_extra_fields_and_records_unreadable_pages(spark, tmp_path):
    tagged = '{"id": "a", "tag": 1, "tag": 2, "name": "A"}'
    plain = '{"id": "b", "name": "B"}'
    invalid_elements = [
        "7",
        "null",
        json.dumps(plain),
        f"[{plain}]",
        '{"id": 5, "name": "number"}',
    ]
    bodies = [
        make_page_json(tagged, plain),
        make_page_json(*invalid_elements, tagged),
        make_page_json(plain) + SPOOFED_JSON_SUFFIX,
        None,
        "{}",
    ]
    records = [{"page_offset": n, "body": body} for n, body in enumerate(bodies)]
    catalog = service.ingest_catalog(
        table(spark, "survey_catalog_pages", records), str(tmp_path)
    )
    assert rows(catalog) == [(1, 0, "a", "A"), (2, 0, "b", "B"), (3, 1, "a", "A")]
    assert (
        rows(StoredTable(spark, f"{tmp_path}/unreadable").read())
        == [*enumerate(bodies)][2:]
    )


def test_unreadable_definitions_are_recorded(spark, tmp_path):
    valid_body = '{"result": {"questions": {"QID1": {}}}}'
    bodies = {
        "cut": valid_body[:-1],
        "forged": valid_body + SPOOFED_JSON_SUFFIX,
        "good": valid_body,
    }
    records = [{"survey_id": name, "body": body} for name, body in bodies.items()]
    questions = service.ingest_questions(
        table(spark, "survey_definitions", records), str(tmp_path)
    )
    assert rows(questions, "survey_id", "question_id") == [("good", "QID1")]
    assert (
        rows(StoredTable(spark, f"{tmp_path}/unreadable").read())
        == [*bodies.items()][:2]
    )


def test_stored_effort_scale_round_trips_and_can_be_applied(spark, sample, tmp_path):
    table_names = ("survey_specs", "survey_catalog_pages", "survey_definitions")
    tables = read_tables(spark, sample, *table_names)
    reversed_scale = {EASY: [1, 2], NEUTRAL: [3], DIFFICULT: [4, 5]}
    service.configure_surveys(*tables, "plan_offers", str(tmp_path), reversed_scale)
    scale = service.read_effort_scale(spark, str(tmp_path))
    assert scale == reversed_scale
    default_pct_easy = rows(ces_trend_from_codes(spark, sample), "pct_easy")
    assert (
        rows(ces_trend_from_codes(spark, sample, scale=scale), "pct_difficult")
        == default_pct_easy
        != []
    )


def test_rejected_responses_are_stored_unchanged_with_their_outcome(spark, tmp_path):
    valid_response = {
        "survey": "s",
        "finished": "True",
        "start_date": "2026-03-02 10:00:00",
        "q3": " é ",
    }
    overrides_by_outcome = {
        "not_configured": {"survey": "other"},
        "unfinished": {"finished": ""},
        "preview": {"status": "Survey Preview"},
        "bad_start_date": {"start_date": "soon"},
        "valid": {},
    }
    records = [
        overrides | {"row_seq": n}
        for n, overrides in enumerate(overrides_by_outcome.values())
    ]
    responses = table(spark, "survey_responses", records, **valid_response)
    specs = table(spark, "survey_specs", [{"survey": "s", "sheet_tab": "tab"}])
    store_rejected_responses(responses, specs, str(tmp_path))
    expected = [
        (*row, outcome) for row, outcome in zip(rows(responses), overrides_by_outcome)
    ]
    assert rows(StoredTable(spark, f"{tmp_path}/rejected").read()) == expected[:-1]
