"""Jobs that ingest survey export files, skipping and recording unreadable ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.columns import verbatim
from monthwise.functions.dates import parse_timestamp
from monthwise.functions.text import translate_codes
from monthwise.metrics.answers import build_codebook, unpivot_answers
from monthwise.metrics.responses import (
    FINISHED_FLAGS,
    started_within,
    cast_response_types,
)
from monthwise.metrics.surveys import survey_figures
from monthwise.operators.ordering import get_latest_rows
from monthwise.period import DateRange, Period
from monthwise.plans.publishing import Reports
from monthwise.runtime.concurrency import run_concurrently
from monthwise.runtime.folders import Workspace, materialize
from monthwise.sources.exports import (
    ARCHIVE,
    HEADERS,
    SHEET,
    column_of,
    get_response_columns,
    export_file_summaries,
    export_records,
    export_responses,
    find_unreadable,
    parse_exports,
    unreadable_exports,
)
from monthwise.sources.stored import StoredTable, store_all

RESPONSE_KEY = ("survey", "response_id")

# Sort order for deduplication: a response's current version is its last row in the latest export.
RESPONSE_PRECEDENCE = ("exported_at", "file_id", "row_no")


def ingest_sheets(
    files: DataFrame, output_path: str, questions: Sequence[str] = ()
) -> DataFrame:
    """Store the CSV sheets' ``responses`` as one untyped table, and list the ``unreadable`` files.

    Here and in the jobs below, ``questions`` names headers to read in addition to the standard ones.
    """
    columns = get_response_columns(questions)
    responses = export_responses(parse_exports(files, SHEET, columns))
    return store_all(
        output_path,
        responses=responses.select(
            "file_id", "row_no", "survey", *map(verbatim, columns)
        ),
        unreadable=find_unreadable(files, SHEET),
    )["responses"]


def ingest_archives(
    files: DataFrame, output_path: str, questions: Sequence[str] = ()
) -> DataFrame:
    """Store the archives' ``responses`` as one typed table, and list the ``unreadable`` files."""
    with Workspace() as workspace:
        parsed_df = workspace.store(
            parse_exports(files, ARCHIVE, get_response_columns(questions))
        )
        typed_df = cast_response_types(export_responses(parsed_df))
        unreadable_df = unreadable_exports(parsed_df)
        return store_all(output_path, responses=typed_df, unreadable=unreadable_df)[
            "responses"
        ]


def ingest_answers(files: DataFrame, specs: DataFrame, output_path: str) -> DataFrame:
    """Store the ``answers`` to every question of every export, and list the ``unreadable`` files.

    Use ``metrics.answers.build_card_inputs`` to build survey cards from the stored table.
    """
    with Workspace() as workspace:
        records_df = workspace.store(export_records(files))
        answers_df = unpivot_answers(records_df, specs)
        unreadable_df = unreadable_exports(records_df)
        return store_all(output_path, answers=answers_df, unreadable=unreadable_df)[
            "answers"
        ]


def store_codebook(files: DataFrame, output_path: str) -> DataFrame:
    """Store the ``codebook`` of all exported questions, and list the ``unreadable`` files."""
    with Workspace() as workspace:
        records_df = workspace.store(export_records(files))
        codebook_df = build_codebook(records_df)
        unreadable_df = unreadable_exports(records_df)
        return store_all(output_path, codebook=codebook_df, unreadable=unreadable_df)[
            "codebook"
        ]


def export_slice(
    files: DataFrame,
    survey: str,
    date_range: DateRange,
    questions: Sequence[str],
    labels: Mapping[str, Mapping[str, str]],
    output_path: str,
) -> DataFrame:
    """Write one survey's archived answers to the given questions as gzipped CSV in a new directory.

    The output has one row per response and question, with the answer code and its label from
    ``labels``.
    """
    column_by_question = {question: column_of(question) for question in questions}
    if not column_by_question:
        raise ValueError("questions must name at least one of the export headers")
    selected_columns = list(
        dict.fromkeys(["response_id", "start_date", *column_by_question.values()])
    )
    parsed_df = parse_exports(
        files.filter(F.col("survey") == survey), ARCHIVE, selected_columns
    )
    answer_structs = [
        F.struct(
            F.lit(question).alias("question"),
            F.nullif(verbatim(column), F.lit("")).alias("code"),
            translate_codes(verbatim(column), labels.get(question, {})).alias("label"),
        )
        for question, column in column_by_question.items()
    ]
    answers_df = materialize(
        export_responses(parsed_df)
        .replace("", None, "response_id")
        .withColumn("started_at", parse_timestamp("start_date"))
        .filter(started_within(date_range))
        .select(
            "file_id",
            "row_no",
            "response_id",
            "started_at",
            F.inline(F.array(*answer_structs)),
        )
    )
    answers_df.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        output_path,
        header=True,
        escape='"',
        compression="gzip",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return answers_df


def _latest_responses(rows: DataFrame) -> DataFrame:
    return get_latest_rows(rows, RESPONSE_KEY, RESPONSE_PRECEDENCE)


class ResponseStore:
    """The latest version of every response, upserted from overlapping exports."""

    def __init__(
        self, spark: SparkSession, path: str, questions: Sequence[str] = ()
    ) -> None:
        self.responses = StoredTable(spark, f"{path}/responses", _latest_responses)
        self.without_id = StoredTable(
            spark, f"{path}/without_id", lambda rows: rows.distinct()
        )
        self._columns = get_response_columns(questions)

    def merge(self, files: DataFrame) -> None:
        """Upsert a batch of CSV sheets. Batches may arrive out of order or more than once."""
        value_columns = [
            verbatim(name) for name in self._columns if name not in RESPONSE_KEY
        ]
        parsed_df = export_responses(parse_exports(files, SHEET, self._columns))
        has_id = F.coalesce(F.col("response_id") != "", F.lit(False))
        with Workspace() as workspace:
            batch_df = workspace.store(
                parsed_df.select(*RESPONSE_KEY, *RESPONSE_PRECEDENCE, *value_columns)
            )
            run_concurrently(
                files.sparkSession,
                lambda: self.responses.merge(batch_df.filter(has_id)),
                lambda: self.without_id.merge(batch_df.filter(~has_id)),
            )


def report_from_files(
    files: DataFrame,
    specs: DataFrame,
    period: Period,
    reports: Reports,
    questions: Sequence[str] = (),
) -> DataFrame:
    """Publish each survey's monthly figures directly from CSV sheets, and list the skipped files."""
    missing_date_reason = F.when(
        ~F.array_contains("headers", HEADERS["start_date"]), "no_start_date"
    )
    with Workspace() as workspace:
        parsed_df = workspace.store(
            parse_exports(files, SHEET, get_response_columns(questions))
        )
        # The flag is null only in files without a Finished column, which skip the completion check.
        responses = export_responses(parsed_df).fillna(FINISHED_FLAGS[0], "finished")
        skipped_df = (
            export_file_summaries(parsed_df)
            .select(
                "file_id",
                "survey",
                F.coalesce("problem", missing_date_reason).alias("problem"),
            )
            .filter(F.col("problem").isNotNull())
        )
        figures_df = survey_figures(responses, specs, period)
        reports.publish(
            period, {"survey_figures": figures_df, "skipped_files": skipped_df}
        )
    return reports.read(period, "survey_figures")
