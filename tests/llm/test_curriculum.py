"""Test source mixing against an iterative reference and training order against its schedules."""

from collections import Counter

import numpy as np
import pytest

from monthwise.llm import queries
from monthwise.llm.curriculum import (
    table_scheduler,
    build_mixed_corpus,
    plan_mix,
    training_order,
)
from monthwise.sources.tables import literal_table
from tests.llm.corpus import (
    TextGenerator,
    assert_no_python_udfs,
    documents,
    edge_case_documents,
    words,
)
from tests.support import assert_same_rows, rows

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def make_scheduler(spark, **schedules):
    return table_scheduler(
        literal_table(spark, schedules.items(), "source string, schedule array<int>")
    )


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in names if name not in capped)
        shares = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in names
            if name not in capped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_source_mix_meets_targets_on_edge_cases_regardless_of_partitioning(
    spark, tmp_path
):
    generator = TextGenerator()
    sources = ["hot"] * 9 + [None, None, "", "Z", "a", "é", "\uffff", "😀"]
    data = [
        (n, generator.text(n % 90), generator.draw.choice(sources)) for n in range(2000)
    ]
    data += [(*row, "odd") for row in edge_case_documents()] + [
        (1, None, "wordless"),
        data[5],
        data[5],
    ]
    results = []
    for num_partitions in (1, 5):
        df = documents(spark, data, SOURCE_DOCS_SCHEMA).repartition(num_partitions)
        df.write.parquet(f"{tmp_path}/{num_partitions}/documents.parquet")
        results.append(rows(queries.source_mix(spark, f"{tmp_path}/{num_partitions}")))
    assert results[0] == results[1]

    doc_sizes = [(doc_id, len(words(text)), source) for doc_id, text, source in data]
    assert_same_rows([(row[0], row[1], row[5]) for row in results[0]], doc_sizes)
    source_sizes = Counter()
    sampled_totals = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = reference_targets(source_sizes)
    for _, size, source_size, target, sampled_words, source, _ in results[0]:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert sampled_words in (0, size, 2 * size)
        sampled_totals[source] += sampled_words
    for source, target in targets.items():
        max_doc_size = max(
            size for _, size, doc_source in doc_sizes if doc_source == source
        )
        assert abs(sampled_totals[source] - target) <= max_doc_size / 2


def test_training_order_follows_schedules(spark):
    schedules = {"rising": [0, 4], "steady": [2], "dipping": [4, 0, 0, 8]}
    data = [
        (n, "one two three", name)
        for name in [*schedules, "unlisted"]
        for n in range(600)
    ]
    docs_df = documents(spark, data, SOURCE_DOCS_SCHEMA)
    plan = plan_mix(
        docs_df, make_scheduler(spark, **schedules), budget_share=1.2, max_epochs=3
    )
    mixed_df = build_mixed_corpus(docs_df, training_order(plan))
    mixed_pdf = mixed_df.select("source", "position", "time", "text").toPandas()
    assert mixed_pdf["position"].tolist() == list(range(0, 8640, 3))
    assert (
        set(mixed_pdf["text"]) == {"one two three"}
        and mixed_pdf["time"].is_monotonic_increasing
    )

    grid = (np.arange(30_000) + 0.5) / 30_000
    for name, schedule in schedules.items():
        weights = np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
        expected_counts = (
            np.interp(mixed_pdf["time"], grid, weights.cumsum())
            / len(grid)
            * len(mixed_pdf)
            / 6
        )
        assert (
            np.abs((mixed_pdf["source"] == name).cumsum() - expected_counts).max() < 1
        )
    assert_no_python_udfs(mixed_df)


def test_handles_empty_input_and_rejects_invalid_schedules(spark):
    assert (
        training_order(
            plan_mix(documents(spark, [], SOURCE_DOCS_SCHEMA), make_scheduler(spark))
        ).count()
        == 0
    )
    with pytest.raises(Exception, match="not negative"):
        plan_mix(
            documents(spark, [(1, "a", "s")], SOURCE_DOCS_SCHEMA),
            make_scheduler(spark, s=[1, -1]),
        )
