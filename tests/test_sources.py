"""Tests for reading input tables and storing results safely."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from monthwise import Period
from monthwise.metrics.audits import AUDITED_COLUMNS
from monthwise.metrics.users import user_activity, user_month_facts
from monthwise.plans.messages import CleanEventLog, RecipientStates, load_message_events
from monthwise.plans.users import UserFacts
from monthwise.queries import business, doubts, surveys
from monthwise.runtime import folders, sizing, tasks
from monthwise.runtime.folders import (
    CHECKPOINT_SETTING,
    Location,
    Workspace,
    scratch_folder,
)
from monthwise.sources.stored import StoredTable
from monthwise.sources.tables import (
    literal_table,
    read_table,
    read_tables,
    read_tables_by_name,
)
from tests.support import physical_plan, rows, table

PAYMENT = {
    "transaction_id": 1,
    "created_at": datetime(2026, 3, 2),
    "amount": Decimal(5),
}
RESPONSE = {
    "row_seq": 1,
    "survey": "s",
    "start_date": "2026-03-02 10:00:00",
    "q1": "Fácil",
}


def test_missing_required_column_raises(spark, tmp_path):
    payments = table(spark, "payment_transactions", [PAYMENT])
    payments.drop("amount").write.parquet(f"{tmp_path}/payment_transactions.parquet")
    responses = table(spark, "survey_responses", [RESPONSE])
    responses.drop("start_date").write.parquet(f"{tmp_path}/survey_responses.parquet")
    with pytest.raises(ValueError, match="payment_transactions lacks .* amount"):
        business.revenue_mom(spark, str(tmp_path))
    with pytest.raises(ValueError, match="survey_responses lacks .* start_date"):
        surveys.survey_clean_responses(spark, str(tmp_path))


def test_response_checks_are_skipped_for_missing_flag_columns(spark, tmp_path):
    responses = table(spark, "survey_responses", [RESPONSE]).select(*RESPONSE)
    responses.write.parquet(f"{tmp_path}/survey_responses.parquet")
    spec = {"survey": "s", "sheet_tab": "tab", "doubts_column": "q3"}
    table(spark, "survey_specs", [spec]).write.parquet(
        f"{tmp_path}/survey_specs.parquet"
    )
    assert rows(surveys.survey_clean_responses(spark, str(tmp_path))) == [
        (1, "s", None, datetime(2026, 3, 2, 10), None, "Fácil", None, None)
    ]
    assert rows(surveys.response_time(spark, str(tmp_path)), "status") == [
        ("no_duration_data",)
    ]


def test_catalog_table_is_cast_to_declared_schema(spark):
    expected_df = table(spark, "payment_transactions", [PAYMENT])
    spark.sql("CREATE DATABASE shop")
    drifted_df = expected_df.withColumns(
        {"amount": F.col("amount").cast("int"), "note": F.lit("extra")}
    )
    drifted_df.write.saveAsTable("shop.payment_transactions")
    actual_df = read_table(spark, "catalog:shop", "payment_transactions")
    assert (actual_df.dtypes, rows(actual_df)) == (
        expected_df.dtypes,
        rows(expected_df),
    )
    assert rows(business.period_sql(spark, "catalog:shop"), "revenue") == [(5,)]


def test_zoned_timestamps_are_read_in_utc_regardless_of_session_timezone(
    spark, tmp_path, setting
):
    timestamps = [(datetime(2026, month, 1, 1, tzinfo=UTC),) for month in (3, 4)]
    payment_df = table(spark, "payment_transactions", [PAYMENT]).drop("created_at")
    zoned_df = literal_table(spark, timestamps, "created_at timestamp").join(payment_df)
    zoned_df.write.parquet(f"{tmp_path}/payment_transactions.parquet")
    spark.sql("CREATE DATABASE zoned")
    zoned_df.write.saveAsTable("zoned.payment_transactions")
    for timezone in ("UTC", "America/Sao_Paulo"):
        setting("spark.sql.session.timeZone", timezone)
        setting("spark.sql.maxMetadataStringLength", "10000")
        for source in ("catalog:zoned", str(tmp_path)):
            daily_df = business.daily_transactions(spark, source)
            assert rows(daily_df, "day", "transactions") == [(date(2026, 3, 1), 1)]
        assert "GreaterThanOrEqual(created_at" in physical_plan(daily_df)


def test_survey_spec_can_reference_any_answer_column(spark, tmp_path):
    responses = table(
        spark, "survey_responses", [RESPONSE], finished="1", coded_theme="no answer"
    )
    responses = responses.withColumn("Q4.1", F.lit("Frete caro"))
    responses.write.parquet(f"{tmp_path}/survey_responses.parquet")
    for column, expected in (("Q4.1", [("Frete caro",)]), ("coded_theme", [])):
        spec = {"survey": "s", "sheet_tab": "tab", "doubts_column": column}
        specs = table(spark, "survey_specs", [spec])
        specs.write.mode("overwrite").parquet(f"{tmp_path}/survey_specs.parquet")
        assert (
            rows(doubts.collect_mentions(spark, str(tmp_path)), "mention") == expected
        )


def test_workspace_deletes_only_tables_it_created(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    with Workspace() as workspace:
        temp_file = Location(spark, workspace.store(input_df).inputFiles()[0])
        workspace.release(input_df)
        assert temp_file.exists()
    assert not temp_file.exists() and input_df.count() == 3


def test_scratch_folders_are_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "job")
    second = scratch_folder(spark, "job")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        first.path.startswith(checkpoint_dir)
        and first.path != second.path
        and not first.exists()
    )


def counts(spark, **amounts):
    return literal_table(spark, amounts.items(), "key string, amount bigint")


def add_up(frame):
    return frame.groupBy("key").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def stored(spark, tmp_path):
    sharded_table = StoredTable(
        spark, str(tmp_path), add_up, shard_by=F.substring("key", 1, 1)
    )
    sharded_table.merge(counts(spark, ant=1, bee=2), batch_id=0)
    return sharded_table


def test_small_load_is_appended_and_similar_sized_load_triggers_compaction(
    spark, stored, tmp_path
):
    original_files = stored.read().inputFiles()
    plain_reader = StoredTable(spark, str(tmp_path))
    stored.merge(counts(spark, ant=10, ape=3))
    assert rows(stored.read()) == [("ant", 11), ("ape", 3), ("bee", 2)]
    assert rows(stored.read(["b"])) == [("bee", 2)]
    assert (
        set(original_files) < set(stored.read().inputFiles())
        and stored.superseded() == []
    )
    with pytest.raises(ValueError, match="combine"):
        plain_reader.read()
    stored.merge(counts(spark, bee=1, cat=4))
    assert rows(plain_reader.read()) == [
        ("ant", 11),
        ("ape", 3),
        ("bee", 3),
        ("cat", 4),
    ]
    assert [Path(path).name[-1] for path in stored.superseded()] == ["1", "2", "3"]


def test_incremental_merge_writes_rows_proportional_to_load_size(
    spark, large_sample, tmp_path
):
    events, campaigns = read_tables(spark, large_sample, "message_events", "campaigns")
    states = RecipientStates(spark, str(tmp_path))
    is_late = F.hash("user_id") % 100 == 0

    def count_written_rows():
        return spark.read.parquet(f"{tmp_path}/v*").count()

    states.merge(events.filter(~is_late), campaigns)
    initial_count = count_written_rows()
    states.merge(events.filter(is_late), campaigns)
    assert 0.005 < count_written_rows() / initial_count - 1 < 0.02
    total_count = states.table.read().count()
    states.table.compact()
    assert (
        StoredTable(spark, str(tmp_path)).read().count() == total_count > initial_count
    )


def test_writer_skips_version_listing_and_bounds_run_count(
    spark, tmp_path, monkeypatch
):
    totals = StoredTable(spark, str(tmp_path), add_up)
    totals.merge(counts(spark, ant=1))
    monkeypatch.setattr(Location, "names_matching", None)
    monkeypatch.setattr(folders, "scratch_folder", None)
    for batch_id in range(10):
        totals.merge(counts(spark, ant=1), batch_id)
    assert rows(totals.read()) == [("ant", 11)]
    assert len({path.rpartition("/")[0] for path in totals.read().inputFiles()}) <= 4
    assert rows(totals.replace(counts(spark, bee=1))) == [("bee", 1)]


def test_writer_detects_commit_from_another_writer(spark, stored, tmp_path):
    StoredTable(spark, str(tmp_path), add_up).merge(counts(spark, ant=10))
    stored.merge(counts(spark, ant=100))
    assert rows(stored.read()) == [("ant", 111), ("bee", 2)]


def test_empty_merge_is_noop(spark, stored):
    stored.merge(counts(spark))
    assert rows(stored.read()) == [("ant", 1), ("bee", 2)]


def test_merge_is_idempotent_for_replayed_batch(spark, stored):
    for _ in range(2):
        stored.merge(counts(spark, ant=10, bee=0, cat=0), batch_id=1)
    assert rows(stored.read()) == [("ant", 11), ("bee", 2), ("cat", 0)]


def test_failed_merge_preserves_previous_version(spark, stored):
    failing_predicate = F.assert_true(F.col("amount") < 5, "disk full").isNull()
    failing_df = add_up(counts(spark, ant=10)).filter(failing_predicate)
    with pytest.raises(Exception, match="disk full"):
        stored.merge(failing_df, batch_id=1)
    assert rows(stored.read()) == [("ant", 1), ("bee", 2)]
    stored.merge(counts(spark, ant=10), batch_id=1)
    assert rows(stored.read()) == [("ant", 11), ("bee", 2)]


def test_merge_and_replace_store_same_rejected_rows(spark, tmp_path):
    events = table(
        spark, "message_events", [{"event_id": 1}] * 3, loaded_at=datetime(2026, 3, 3)
    )
    replaced_log = CleanEventLog(spark, f"{tmp_path}/whole")
    merged_log = CleanEventLog(spark, f"{tmp_path}/loads")
    replaced_log.replace(events)
    for _ in range(2):
        merged_log.merge(events)
    assert rows(merged_log.rejected.read()) == rows(replaced_log.rejected.read())
    assert merged_log.rejected.read().count() == 3


def test_load_message_events_is_idempotent(spark, tmp_path):
    event_date = date(2026, 3, 2)
    early_load = datetime(2026, 3, 3)
    late_load = datetime(2026, 4, 9)
    base_event = {
        "event_id": 1,
        "campaign_id": 7,
        "user_id": "u",
        "event_date": event_date,
        "event_type": "open",
    }
    overrides = [
        {"loaded_at": early_load},
        {},
        {"event_type": "OPEN"},
        {"user_id": None},
    ]
    events = table(
        spark, "message_events", overrides, **base_event, loaded_at=late_load
    )
    for _ in range(2):
        assert rows(load_message_events(events, str(tmp_path))) == [
            (event_date, 4, 1, 1, 2)
        ]
    clean_df = StoredTable(spark, f"{tmp_path}/events").read()
    assert rows(clean_df, "event_type", "loaded_at") == [
        ("OPEN", late_load),
        ("open", early_load),
    ]
    assert all("=2026-03-02/" in path for path in clean_df.inputFiles())
    assert rows(StoredTable(spark, f"{tmp_path}/rejected").read(), "reason") == [
        ("no_user_id",)
    ]


def test_user_facts_rebuild_by_month_and_reconcile_row_counts(spark, messy, tmp_path):
    tables = read_tables_by_name(spark, messy, *AUDITED_COLUMNS, "campaigns")
    user_facts = UserFacts(spark, str(tmp_path))
    march_filter = "month = '2026-03'"
    user_facts.build(tables)
    row_counts = (
        user_facts.accounts.read()
        .groupBy("source")
        .agg(F.expr("sum(used_rows + ignored_rows)"))
    )
    assert dict(rows(row_counts)) == {
        name: tables[name].count() for name in AUDITED_COLUMNS
    }

    other_month_files = {
        path for path in user_facts.facts.read().inputFiles() if "=2026-03" not in path
    }
    user_facts.build(
        tables | {"support_tickets": tables["support_tickets"].limit(0)},
        Period(2026, 3),
    )
    assert other_month_files < set(user_facts.facts.read().inputFiles())
    assert set(rows(user_facts.facts.read().filter(march_filter), "tickets")) == {(0,)}


def test_user_activity_is_not_aggregated_before_shuffle(spark, messy):
    tables = read_tables_by_name(spark, messy, *AUDITED_COLUMNS, "campaigns")
    facts = user_month_facts(folders.materialize(user_activity(tables)))
    after_shuffle, before_shuffle = physical_plan(facts).split("Exchange")
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle


def test_task_size_stays_bounded_as_user_count_grows(
    spark, tmp_path, monkeypatch, setting
):
    monkeypatch.setattr(sizing, "SMALL_BYTES", -1)
    monkeypatch.setattr(tasks, "_HELD_TASK_BYTES", 32 << 10)
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "2k")
    setting("spark.sql.shuffle.partitions", "2")
    tables = {name: table(spark, name, []) for name in (*AUDITED_COLUMNS, "campaigns")}
    payment = table(spark, "payment_transactions", [PAYMENT]).drop("user_id")
    for n_users in (4_000, 16_000):
        users = spark.range(n_users).select(
            F.md5(F.col("id").cast("string")).alias("user_id")
        )
        payments = folders.materialize(users.crossJoin(payment))
        user_facts = UserFacts(spark, f"{tmp_path}/{n_users}")
        user_facts.build(tables | {"payment_transactions": payments})
        grouped_by_file = (
            user_facts.facts.read()
            .withColumn("file", F.input_file_name())
            .groupBy("file")
        )
        rows_per_file = [count for _, count in rows(grouped_by_file.count())]
        assert sum(rows_per_file) == n_users and max(rows_per_file) <= 2_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_small_tasks_preserves_finer_partitioning_and_handles_unknown_input_size(
    spark, setting
):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    partitions_key = "spark.sql.shuffle.partitions"
    setting(max_bytes_key, "1m")
    setting(partitions_key, "50")
    with tasks.small_tasks(
        [spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")]
    ):
        assert (spark.conf.get(max_bytes_key), spark.conf.get(partitions_key)) == (
            str(1 << 20),
            "50",
        )
    with tasks.small_tasks([spark.range(1 << 30)]):
        assert spark.conf.get(partitions_key) == "512"
