"""Tests for streaming jobs with late, duplicate and replayed input.

Unless a test keeps its job running, the job is restarted for each batch of input.
"""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from monthwise.queries import streams_sql
from monthwise.sources.exports import unreadable_exports
from monthwise.sources.stored import StoredTable
from monthwise.sources.tables import read_stream, read_table
from monthwise.streaming import jobs
from monthwise.streaming.replay import replay
from monthwise.streaming.sinks import Sink
from tests.support import assert_matches_sql, rows, table

DAY = date(2026, 3, 2)
BASE_TIME = datetime(2026, 3, 1)


class LandingFolder:
    """A landing folder for one table."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.name = name
        self.folder = folder / name
        self.folder.mkdir()

    def deliver(self, *records, **defaults):
        """Append the records to the folder and return a streaming DataFrame that reads it."""
        if records:
            batch_df = table(self.spark, self.name, records, **defaults)
            batch_df.write.mode("append").parquet(str(self.folder))
        return read_stream(self.spark, str(self.folder), self.name)


@pytest.fixture
def sink(tmp_path):
    return Sink(str(tmp_path / "sink"))


def at_minute(minute):
    return BASE_TIME + timedelta(minutes=minute)


def make_page_views(*minutes):
    return [
        {"track_id": n, "usr": {"user_id": "u"}, "tracked_at": at_minute(n)}
        for n in minutes
    ]


def test_late_page_views_merge_sessions_across_month_boundary(spark, tmp_path, sink):
    landing = LandingFolder(spark, tmp_path, "page_tracks")

    def ingest_and_get_sessions(*minutes):
        job = jobs.keep_visit_sessions(
            landing.deliver(*make_page_views(*minutes)), sink
        )
        return rows(job.result().drop("user_id"))

    assert len(ingest_and_get_sessions(-80, 10, 71)) == 3
    assert ingest_and_get_sessions(-20, 10)[1] == (at_minute(-20), at_minute(10), 2)
    assert ingest_and_get_sessions(-50, 40) == [
        (at_minute(-80), at_minute(40), 5),
        (at_minute(71), at_minute(71), 1),
    ]
    assert ingest_and_get_sessions(60) == [(at_minute(-80), at_minute(71), 7)]


def test_crash_after_merge_does_not_double_count(spark, tmp_path, sink, monkeypatch):
    landing = LandingFolder(spark, tmp_path, "page_tracks")
    original_merge = StoredTable.merge

    def merge_then_crash(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise ConnectionError("lost before the batch was recorded")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "merge", merge_then_crash)
        jobs.keep_visit_sessions(landing.deliver(*make_page_views(1, 2)), sink).wait()
    job = jobs.keep_visit_sessions(landing.deliver(*make_page_views(2, 3)), sink)
    assert rows(job.result()) == [("u", at_minute(1), at_minute(3), 3)]


def test_conversion_is_emitted_once_open_and_visit_both_arrive(spark, tmp_path, sink):
    events = LandingFolder(spark, tmp_path, "message_events")
    tracks = LandingFolder(spark, tmp_path, "page_tracks")
    dimensions = {"country": "XA", "channel": "MAIL", "flow": "f"}
    campaigns = table(spark, "campaigns", [{"campaign_id": 1}], **dimensions)

    def ingest_and_get_converted_users(openers, visitors):
        opens = [{"user_id": user} for user in openers]
        visits = [{"usr": {"user_id": user}} for user in visitors]
        job = jobs.keep_same_day_conversions(
            events.deliver(*opens, campaign_id=1, event_date=DAY, event_type="open"),
            tracks.deliver(*visits, ds=DAY, path="/costs"),
            campaigns,
            sink,
        )
        return "".join(user for (user,) in rows(job.result(), "user_id"))

    assert ingest_and_get_converted_users("aac", "b") == ""
    assert ingest_and_get_converted_users("b", "aa") == "ab"
    assert ingest_and_get_converted_users("ab", "abd") == "ab"


def test_stale_ticket_version_does_not_overwrite_latest(spark, tmp_path, sink):
    landing = LandingFolder(spark, tmp_path, "support_tickets")
    for version in (
        {"loaded_at": at_minute(60)},
        {"loaded_at": at_minute(0), "reason": "stale"},
    ):
        current_tickets = jobs.keep_current_tickets(
            landing.deliver(version, ticket_id=1), sink
        ).result()
    assert rows(current_tickets, "reason", "loaded_at") == [(None, at_minute(60))]


def test_running_job_ingests_files_as_they_arrive(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, "survey_export_files")
    sink = Sink(str(tmp_path / "sink"), every="100 milliseconds")
    job = jobs.keep_survey_files(landing.deliver(), sink)
    try:
        assert rows(job.read()) == []
        # All files are synthetic; the last one is deliberately invalid UTF-8.
        for file_id, body in enumerate(
            [b"ResponseId\n\n\na\nb\n", b"ResponseId\n\n\nb\n", b"\xff"]
        ):
            landing.deliver(
                {"file_id": file_id, "file_bytes": body}, survey="s", file_name="x.csv"
            )
            for query in job.queries:
                query.processAllAvailable()
    finally:
        job.stop()
    assert rows(job.read()) == [("s", 3, 1, 3, 2)]
    records = spark.read.parquet((sink / "records").table_path)
    assert rows(unreadable_exports(records), "file_id", "problem") == [
        (2, "invalid_utf8")
    ]


def test_multi_file_table_is_replayed_in_place(spark, messy, tmp_path):
    responses = read_table(spark, messy, "nps_responses")
    responses.repartition(2).write.partitionBy("score").parquet(
        f"{tmp_path}/nps_responses.parquet"
    )
    batches_by_run = []

    def run_job(stream, sink):
        job = jobs.keep_nps(stream, sink)
        job.wait()
        batches_by_run.append(
            [batch.sources[0] for batch in job.queries[0].recentProgress]
        )
        return job

    result = replay(spark, str(tmp_path), run_job, ["nps_responses"])
    assert_matches_sql(result, streams_sql.MONTHLY_NPS, messy)
    assert (
        len(batches_by_run) == 2
        and all(batches_by_run)
        and sum(map(len, batches_by_run)) >= 3
    )
    assert all(
        str(tmp_path) in batch.description for run in batches_by_run for batch in run
    )
    assert (
        sum(batch.numInputRows for run in batches_by_run for batch in run)
        == responses.count()
    )
