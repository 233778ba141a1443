"""Parse the survey service's stored JSON documents: listing pages and survey definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.columns import evaluate_once
from monthwise.functions.documents import parse_strict_json, variant_string_value
from monthwise.functions.text import strip_text
from monthwise.operators.ordering import with_row_numbers
from monthwise.runtime.sizing import repartition_for_parsing

LISTING_ORDER = ("page_offset", "place")

_ELEMENT_SCHEMA = "struct<id: variant, name: variant>"
_QUESTION_SCHEMA = (
    "struct<questionText: string, questionType: struct<type: string, selector: string>>"
)


def _page_elements(element_type: str = "string") -> Column:
    """Parse the page's elements. Null if the page is unreadable or any element has another type."""
    page_schema = f"struct<result: struct<elements: array<{element_type}>>>"
    return parse_strict_json("body", page_schema)["result"]["elements"]


def _listed_surveys() -> Column:
    """Extract each element's id and name, ignoring all other fields regardless of their content."""

    def parse_element(element_json: Column, index: Column) -> Column:
        # Once read as a string, an object is indistinguishable from a string containing JSON.
        is_object = F.call_function(
            "get_json_object",
            F.col("body"),
            F.format_string("$.result.elements[%d].id", index),
        ).isNotNull()
        return F.when(is_object, F.from_json(element_json, _ELEMENT_SCHEMA))

    return F.coalesce(
        _page_elements(_ELEMENT_SCHEMA), F.transform(_page_elements(), parse_element)
    )


def _parse_definition(questions_type: str = "string") -> Column:
    """Parse the definition's result. Null if it is unreadable or its questions have another type."""
    return parse_strict_json(
        "body", f"struct<result: struct<questions: {questions_type}>>"
    )["result"]


def _question_entries() -> Column:
    """Return the definition's questions in document order, or null if it is unreadable."""
    typed_questions = _parse_definition(f"map<string, {_QUESTION_SCHEMA}>")["questions"]
    # If any question does not match the schema, parse each separately to preserve the valid ones.
    raw_questions = _parse_definition("map<string, string>")["questions"]
    fallback_questions = F.transform_values(
        raw_questions, lambda _, text: F.from_json(text, _QUESTION_SCHEMA)
    )
    empty_if_readable = F.when(_parse_definition().isNotNull(), F.array())
    return F.coalesce(
        F.map_entries(F.coalesce(typed_questions, fallback_questions)),
        empty_if_readable,
    )


def listing_entries(pages: DataFrame) -> DataFrame:
    """Return each element that has a ``survey_id`` and ``name``, with its page and position."""

    def extract_field(field_name: str) -> Column:
        return evaluate_once(variant_string_value(F.col("element")[field_name]))

    return (
        repartition_for_parsing(pages, "page_offset")
        .select(
            "page_offset", F.posexplode(_listed_surveys()).alias("place", "element")
        )
        .select(
            *LISTING_ORDER,
            extract_field("id").alias("survey_id"),
            extract_field("name").alias("name"),
        )
        .dropna(subset=["survey_id", "name"])
    )


def survey_catalog(pages: DataFrame) -> DataFrame:
    """Return all listed surveys, numbered consecutively in the order the service returned them."""
    return with_row_numbers(listing_entries(pages), [], *LISTING_ORDER).select(
        F.col("row_no").alias("list_no"), "page_offset", "survey_id", "name"
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return pages whose body is null, malformed or has no ``elements`` array."""
    return pages.filter(_page_elements().isNull())


def definition_questions(definitions: DataFrame) -> DataFrame:
    """Return one row per readable definition, with its ``questions`` array in document order."""

    def normalize_question(entry: Column) -> Column:
        fields, empty_string = entry["value"], F.lit("")
        text = strip_text(F.replace(fields["questionText"], F.lit("<br>"), F.lit(" ")))
        return F.struct(
            entry["key"].alias("question_id"),
            F.coalesce(text, empty_string).alias("question_text"),
            F.coalesce(fields["questionType"]["type"], empty_string).alias(
                "question_type"
            ),
            F.coalesce(fields["questionType"]["selector"], empty_string).alias(
                "selector"
            ),
        )

    return (
        repartition_for_parsing(definitions, "survey_id")
        .select("survey_id", evaluate_once(_question_entries()).alias("entries"))
        .filter(F.col("entries").isNotNull())
        .select(
            "survey_id", F.transform("entries", normalize_question).alias("questions")
        )
    )


def survey_questions(definitions: DataFrame) -> DataFrame:
    """Return one row per question, numbered from 1 in document order within each definition."""
    return (
        definition_questions(definitions)
        .select("survey_id", F.posexplode_outer("questions").alias("place", "question"))
        .filter(F.col("place").isNotNull())
        .select("survey_id", (F.col("place") + 1).alias("question_no"), "question.*")
    )


def unreadable_definitions(definitions: DataFrame) -> DataFrame:
    """Return definitions whose body is null, malformed or has no ``result``."""
    return definitions.filter(_parse_definition().isNull())
