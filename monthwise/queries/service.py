"""Queries on the survey service's catalog and survey definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.metrics import discovery
from monthwise.period import Period
from monthwise.plans import service as jobs
from monthwise.plans.publishing import Reports
from monthwise.plans.service_report import report_from_service
from monthwise.queries.settings import (
    AWARENESS_SURVEY,
    REPORT_MONTH,
    SURVEY_NAME_KEYWORDS,
    resolve_output_folder,
)
from monthwise.sources.tables import read_table, read_tables

SPECS = "survey_specs"
PAGES = "survey_catalog_pages"
DEFINITIONS = "survey_definitions"


def survey_catalog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten the stored catalog pages into one numbered list of surveys."""
    output_path = resolve_output_folder(spark, output, "survey-catalog")
    return jobs.ingest_catalog(read_table(spark, source, PAGES), output_path)


def survey_questions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten the stored definitions into one row per question."""
    output_path = resolve_output_folder(spark, output, "survey-questions")
    return jobs.ingest_questions(read_table(spark, source, DEFINITIONS), output_path)


def infer_question_roles(spark: SparkSession, source: str) -> DataFrame:
    """Infer the effort, doubts and awareness questions from each survey's definition."""
    return discovery.infer_question_roles(read_table(spark, source, DEFINITIONS))


def suggest_surveys(spark: SparkSession, source: str) -> DataFrame:
    """Suggest up to five candidate names for each configured survey missing from the catalog."""
    specs_df, pages_df = read_tables(spark, source, SPECS, PAGES)
    return discovery.suggest_surveys(specs_df, pages_df, SURVEY_NAME_KEYWORDS)


def survey_discovery(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Look up each configured survey in the catalog and store its question-to-role mapping."""
    tables = read_tables(spark, source, SPECS, PAGES, DEFINITIONS)
    output_path = resolve_output_folder(spark, output, "survey-configuration")
    return jobs.configure_surveys(*tables, AWARENESS_SURVEY, output_path).drop(
        "effort_scale"
    )


def survey_report_from_service(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_MONTH,
    output: str | None = None,
    configuration: DataFrame | None = None,
) -> DataFrame:
    """Publish survey cards from the zipped exports, looking up answers by discovered question ID.

    Pass a manually corrected ``configuration`` to override the discovered one.
    """
    report_store = Reports(
        spark, resolve_output_folder(spark, output, "service-report")
    )
    if configuration is None:
        tables = read_tables(spark, source, SPECS, PAGES, DEFINITIONS)
        config_path = (report_store.root / "configuration").path
        configuration = jobs.configure_surveys(*tables, AWARENESS_SURVEY, config_path)
    exports_df = read_table(spark, source, "survey_export_files")
    return report_from_service(
        exports_df, configuration, AWARENESS_SURVEY, period, report_store
    )
