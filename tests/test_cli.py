import shutil

import pytest

from monthwise import Period
from monthwise.cli import main
from monthwise.plans.exports import ResponseStore
from monthwise.plans.messages import CleanEventLog, RecipientStates
from monthwise.plans.publishing import Reports
from monthwise.queries import campaigns_sql, experience, exports, streams_sql
from monthwise.sources.stored import StoredTable
from monthwise.sources.tables import read_table
from tests.support import assert_matches_sql, rows


def run(command, **options):
    return main(
        [
            *command.split(),
            *[f"--{k.replace('_', '-')}={v}" for k, v in options.items()],
        ]
    )


def test_rejects_invalid_month_before_writing_output(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("report", source="nowhere", output=tmp_path, month="2026-13")
    assert "between 1 and 12" in capsys.readouterr().err and not list(
        tmp_path.iterdir()
    )


def test_report_backfill_and_index(spark, sample, tmp_path, capsys):
    options = {"source": sample, "output": tmp_path, "cards": "nps"}
    assert run("report", month="2026-02", **options) == 0
    assert (
        run("report", month="2026-03", **options | {"source": tmp_path / "nowhere"})
        == 1
    )
    assert run("backfill", first="2026-01", last="2026-03", **options) == 0
    assert run("index", output=tmp_path) == 0
    stdout = capsys.readouterr().out
    assert "published: 2026-01, 2026-03" in stdout and "Febrero 2026" in stdout
    assert Reports(spark, str(tmp_path)).history("nps").count() == 3


def test_query_runs_for_given_month(spark, sample, tmp_path):
    assert (
        run("query nps", source=sample, month="2025-12", save_to=tmp_path / "out") == 0
    )
    expected_df = experience.nps(spark, sample, Period(2025, 12))
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == rows(expected_df)
    with pytest.raises(SystemExit, match="takes no period"):
        run("query kpi_history", source=sample, month="2025-12")


def test_sql_runs_statement_from_file(spark, sample, tmp_path, capsys):
    script = tmp_path / "card.sql"
    script.write_text(
        "SELECT :prev_end_date, count(*) FROM IDENTIFIER(:namespace || '.campaigns')"
    )
    assert run(f"sql {script}", source=sample, month="2024-03", tables="campaigns") == 0
    assert "2024-02-29" in capsys.readouterr().out


def test_incremental_merges_match_full_load(spark, messy, tmp_path):
    for since, until in (("2026-03-02", "2026-12-31"), ("2025-01-01", "2026-03-01")):
        for name in ("events", "recipients", "responses"):
            options = {"source": messy, "since": since, "until": until}
            assert run(f"merge-{name}", output=tmp_path / name, **options) == 0
    recipients_df = RecipientStates(spark, f"{tmp_path}/recipients").table.read()
    assert_matches_sql(recipients_df, campaigns_sql.RECIPIENT_STATES, messy)
    full_event_log = CleanEventLog(spark, f"{tmp_path}/whole")
    full_event_log.replace(read_table(spark, messy, "message_events"))
    assert rows(CleanEventLog(spark, f"{tmp_path}/events").events.read()) == rows(
        full_event_log.events.read()
    )
    responses_df = ResponseStore(spark, f"{tmp_path}/responses").responses.read()
    assert rows(responses_df) == rows(exports.survey_export_upsert(spark, messy))


def test_stream_processes_landing_directory(spark, sample, tmp_path):
    (tmp_path / "nps_responses").mkdir()
    shutil.copy(f"{sample}/nps_responses.parquet", tmp_path / "nps_responses")
    assert run("stream nps", landing=tmp_path, output=tmp_path / "out") == 0
    result_df = StoredTable(spark, f"{tmp_path}/out/table").read()
    assert_matches_sql(result_df, streams_sql.MONTHLY_NPS, sample)


def test_list_prints_queries_with_descriptions(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["nps"].startswith("The month's Net Promoter Score")
