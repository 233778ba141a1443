"""Test the corpus pipeline on a synthetic corpus with a case for each stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from monthwise.runtime.folders import materialize
from monthwise.sources.tables import literal_table
from tests.llm.corpus import TextGenerator, documents, edge_case_documents
from tests.support import rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "All rights reserved by nobody at all"
JUNK = range(100, 120)
COPY = 200
NEAR_COPY = 201
LEAK = 202
TWICE = 203
ONE_LINE_EDITED, REMNANT = 204, 205


def write_source(spark, source_dir, data, items):
    records = [
        (n, text, None, f"s{(n or 0) % 3}", text and len(text) or 0) for n, text in data
    ]
    tables = {
        "documents": documents(spark, records, SCHEMA),
        "labels": literal_table(
            spark, [(n, 1) for n in range(40)], "doc_id long, quality int"
        ),
        "benchmark": literal_table(
            spark, enumerate(items), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{source_dir}/{name}.parquet")
    return str(source_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    generator = TextGenerator()
    item = generator.text(40)
    texts = [generator.text(size) for size in [20_000] + [200] * 59]
    lines = [generator.text(20) for _ in range(10)]
    texts[3] = "\n".join(lines)
    data = [(n, f"{text}\n{FOOTER}") for n, text in enumerate(texts)]
    data += [(n, " | ".join(generator.words(200))) for n in JUNK]
    data += [(COPY, texts[1]), (NEAR_COPY, generator.edited(texts[2], 2))]
    data += [
        (LEAK, f"{generator.text(90)} {item}"),
        *[(TWICE, generator.text(90))] * 2,
        *edge_case_documents(),
    ]
    data += [(ONE_LINE_EDITED, "\n".join([generator.edited(lines[0], 1), *lines[1:]]))]
    data += [(REMNANT, f"{lines[5]}\n{generator.text(9)}")]
    source_dir = write_source(spark, tmp_path_factory.mktemp("corpus"), data, [item])
    stage_dfs = [spark.read.parquet(f"{source_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], source_dir)))
    return stage_dfs


def test_each_stage_removes_its_target_cases_and_keeps_clean_documents(stages):
    ids = [
        [n for (n,) in rows(df.filter("doc_id BETWEEN 0 AND 999"), "doc_id")]
        for df in stages
    ]
    clean_ids = list(range(60))
    case_ids = [COPY, NEAR_COPY, LEAK, TWICE, TWICE, ONE_LINE_EDITED, REMNANT]
    assert ids[1] == ids[2] == [*clean_ids, *case_ids]
    assert ids[3] == [*clean_ids, LEAK, TWICE] and ids[4] == [*clean_ids, TWICE]
    assert rows(stages[2].filter(f"contains(text, '{FOOTER}')"), "doc_id") == [(0,)]
    assert rows(stages[2].filter(f"doc_id = {COPY}"), "text", "n_chars") == [("", 0)]
    assert rows(stages[4].filter("doc_id = 0")) == rows(stages[0].filter("doc_id = 0"))


def test_columns_pass_through_and_mix_positions_are_contiguous(stages):
    assert all(df.dtypes == stages[0].dtypes for df in stages[:-1])
    assert set(rows(stages[4], "kept", "dropped_lines", "row_key")) == {("extra",) * 3}
    mix = rows(stages[5], "position", "size", "doc_id", "text")
    assert [row[0] for row in mix[1:]] == [
        position + size for position, size, *_ in mix[:-1]
    ]
    assert {row[2:] for row in mix} < set(rows(stages[4], "doc_id", "text"))


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_source(spark, tmp_path, [], [])).count() == 0
    )


def test_cli_writes_files_in_training_order(spark, data_dir, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    corpus_pipeline.main([f"{data_dir}/sf0.001", f"{tmp_path}/mix"])
    files = sorted(tmp_path.glob("mix/part-*"))
    positions = [
        n for path in files for n in pq.read_table(path)["position"].to_pylist()
    ]
    assert len(files) > 1 and positions == sorted(set(positions))
