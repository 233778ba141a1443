"""Handing mentions to a categorizer. The models and their replies are made up for the tests."""

import json
import re
import sys
from collections import Counter

from pyspark import TaskContext, cloudpickle

from monthwise.plans.responses import categorize_mentions, count_themes_by_model
from monthwise.queries import doubts
from monthwise.queries.settings import MODEL_SETTING
from monthwise.sources.stored import StoredTable
from monthwise.sources.tables import literal_table
from tests.support import rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MENTIONS_SCHEMA = (
    "survey string, row_seq bigint, place int, source string, mention string"
)


def test_calls_categorizer_once_per_survey_and_isolates_failures(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def categorize(survey, batch):
        with call_log_path.open("a") as log:
            log.write(f"{survey}\n")
        if survey == "down":
            raise TimeoutError("no answer")
        themes = [{"categoria": f"{batch[0]}..{batch[-1]}", "cantidad": len(batch)}]
        return {
            "chatty": "No puedo.",
            "wrong_type": themes,
        }.get(survey, f"Ok: {json.dumps(themes)}")

    data = [("big", n, 0, "choice", f"m{n}") for n in range(400, 0, -1)]
    data += [
        (survey, 0, 0, "other", "x")
        for survey in ("big", "chatty", "down", "wrong_type")
    ]
    themes_df = categorize_mentions(
        literal_table(spark, data, MENTIONS_SCHEMA), categorize, f"{tmp_path}/out"
    )
    for _ in range(2):
        assert rows(themes_df) == [
            ("big", 1, "m1..m300", 300, 0.0, "ok"),
            ("chatty", 0, None, None, None, "unreadable"),
            ("down", 0, None, None, None, "failed"),
            ("wrong_type", 0, None, None, None, "failed"),
        ]
    assert sorted(call_log_path.read_text().split()) == [
        "big",
        "chatty",
        "down",
        "wrong_type",
    ]
    errors = dict(
        rows(StoredTable(spark, f"{tmp_path}/out/problems").read(), "survey", "error")
    )
    assert (
        errors.keys() == {"chatty", "down", "wrong_type"}
        and "no answer" in errors["down"]
    )


def test_categorizer_calls_are_distributed_across_partitions(spark, tmp_path):
    def label_with_partition_id(survey, batch):
        return json.dumps([{"categoria": str(TaskContext.get().partitionId())}])

    mentions_df = literal_table(
        spark, [(f"s{n}", n, 0, "text", "x") for n in range(20)], MENTIONS_SCHEMA
    )
    assert (
        len(
            set(
                rows(
                    categorize_mentions(
                        mentions_df, label_with_partition_id, str(tmp_path)
                    ),
                    "theme",
                )
            )
        )
        > 3
    )


def sorting_model(prompt):
    """Categorize each comment by its first word, uppercased unless the prompt gives theme names."""
    comments = [line[2:] for line in prompt.splitlines() if line.startswith("- ")]
    assert len(comments) <= 300 and "crash" not in comments
    theme_counts = Counter(
        comment.split()[0] for comment in comments if comment != "forget"
    )
    convert_case = str.lower if "Use these names" in prompt else str.upper
    return json.dumps(
        [
            {"categoria": convert_case(name), "cantidad": n}
            for name, n in theme_counts.items()
        ]
    )


def test_model_categorizes_all_mentions_and_invalid_replies_are_flagged(
    spark, tmp_path
):
    texts = {
        "large": [f"t{n % 7} text" for n in range(1400)],
        "varied": [f"t{n % 12} text" for n in range(360)],
        "tiny": ["t1 text", "t2 text"],
        "uniform": ["t1 text"] * 10,
        "troubled": ["crash", "forget", *[f"t{n % 5} text" for n in range(2, 900)]],
    }
    data = [
        (survey, n, 0, "text", text)
        for survey in texts
        for n, text in enumerate(texts[survey])
    ]
    mentions_df = literal_table(spark, data, MENTIONS_SCHEMA)
    result_df = count_themes_by_model(mentions_df, sorting_model, str(tmp_path))
    assert rows(result_df) == [
        *[("large", n + 1, f"T{n}", 200, 14.3, "ok") for n in range(7)],
        ("tiny", 1, "T1", 1, 50.0, "ok"),
        ("tiny", 2, "T2", 1, 50.0, "ok"),
        ("troubled", 0, None, 300, 33.3, "count_mismatch"),
        ("troubled", 0, None, 300, 33.3, "failed"),
        *[("troubled", n + 1, f"T{n}", 60, 6.7, "ok") for n in range(5)],
        ("uniform", 0, None, 10, 100.0, "theme_count"),
        ("varied", 1, "other", 150, 41.7, "ok"),
        *[
            ("varied", n, name, 30, 8.3, "ok")
            for n, name in enumerate(
                ["T0", "T10", "T2", "T4", "t1", "t11", "t3"], start=2
            )
        ],
    ]


def test_model_can_be_set_in_session_config(spark, messy, setting):
    without_model_df = doubts.doubt_themes_by_model(spark, messy)
    setting(MODEL_SETTING, "string:capwords")
    with_model_df = doubts.doubt_themes_by_model(spark, messy)
    assert without_model_df.dtypes == with_model_df.dtypes
    assert set(rows(without_model_df, "status")) == {("no_model",)}
    assert set(rows(with_model_df, "status")) == {("unreadable",)}


def test_themes_without_model_do_not_broadcast_text_tokens(spark, messy, step_plans):
    assert set(rows(doubts.doubt_themes_by_model(spark, messy), "status")) == {
        ("no_model",)
    }
    # Skip the last step: it joins the final labels, which have their own size check.
    plan_lines = "\n".join(step_plans[:-1]).splitlines()
    text_id_joins = [
        line for line in plan_lines if "Join [" in line and "text_id" in line
    ]
    assert text_id_joins and all("SortMergeJoin" in line for line in text_id_joins)


def test_themes_without_model_broadcast_only_on_survey_or_theme_keys(
    spark, messy, step_plans
):
    doubts.doubt_themes_by_model(spark, messy)
    join_keys = re.findall(r"BroadcastHashJoin \[([^\]]*)\]", "\n".join(step_plans))
    assert set(re.findall(r"(\w+)#", " ".join(join_keys))) == {"survey", "theme"}
