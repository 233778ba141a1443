"""End-to-end tests for the corpus CLI commands. All texts and chat turns are synthetic."""

import numpy as np
import pytest

from monthwise.llm.cli import main
from monthwise.llm.quality_ranker import Ranker, load_ranker, save_ranker
from monthwise.llm.text_features import N_FEATURES
from tests.llm.corpus import DOCUMENTS_SCHEMA, TextGenerator, documents
from tests.support import rows


@pytest.fixture
def written(spark, tmp_path):
    def write_parquet(name, data, schema=DOCUMENTS_SCHEMA):
        documents(spark, data, schema).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_parquet


def test_ranker_fitted_on_one_corpus_filters_another(spark, tmp_path, written):
    generator = TextGenerator()
    model_path = f"{tmp_path}/ranker.json"
    output_path = f"{tmp_path}/kept"
    texts = [(n, generator.text(40) + " $$$ ###" * 20 * (n % 2)) for n in range(40)]
    pairs_path = written(
        "pairs", [(n, n + 1) for n in range(0, 20, 2)], "winner bigint, loser bigint"
    )
    main(
        [
            "fit-ranker",
            written("judged", texts[:20]),
            model_path,
            f"--pairs={pairs_path}",
        ]
    )
    main(
        [
            "keep-strongest",
            written("others", texts[20:]),
            model_path,
            output_path,
            "--drop-share=0.5",
        ]
    )
    assert rows(spark.read.parquet(output_path), "doc_id", "text") == texts[20::2]


def test_saved_ranker_round_trips_and_is_never_overwritten(spark, tmp_path):
    ranker = Ranker(np.random.default_rng(3).standard_normal(N_FEATURES))
    path = f"{tmp_path}/a"
    save_ranker(spark, ranker, path)
    with pytest.raises(FileExistsError):
        save_ranker(spark, Ranker(np.zeros(N_FEATURES)), path)
    assert (load_ranker(spark, path).weights == ranker.weights).all()
    save_ranker(spark, Ranker(np.zeros(3)), f"{tmp_path}/b")
    with pytest.raises(ValueError, match="features"):
        load_ranker(spark, f"{tmp_path}/b")


def test_index_command_writes_searchable_index(spark, tmp_path, written):
    docs_path = written(
        "docs", [(1, "red fox"), (2, "red hen"), (3, None), (4, "blue fox fox")]
    )
    queries_path = written(
        "asked", [("a", "FOX"), ("b", "hen red")], "item_id string, text string"
    )
    main(["index", docs_path, f"{tmp_path}/index"])
    main(["search", f"{tmp_path}/index", queries_path, f"{tmp_path}/found", "--top=1"])
    result_df = spark.read.parquet(f"{tmp_path}/found")
    assert rows(result_df, "item_id", "doc_id") == [("a", 4), ("b", 2)]


def test_trie_command_deduplicates_shared_turns(spark, tmp_path, written):
    data = [
        (1, 0, "user", "hi"),
        (1, 1, "bot", "yes"),
        (2, 0, "user", "gone"),
        (2, 1, "bot", "no"),
    ]
    turns_path = written(
        "turns", data, "conv_id bigint, turn int, role string, text string"
    )
    branches_path = written(
        "forks", [(2, 1, 1)], "conv_id bigint, base_conv_id bigint, head_turns int"
    )
    main(["trie", turns_path, f"{tmp_path}/trie", f"--branches={branches_path}"])
    nodes_df, endings_df = (
        spark.read.parquet(f"{tmp_path}/trie/{name}") for name in ("nodes", "endings")
    )
    actual_nodes = rows(nodes_df, "depth", "text", "n_convs")
    assert actual_nodes == [(0, None, 2), (1, "hi", 2), (2, "no", 1), (2, "yes", 1)]
    assert rows(endings_df, "member", "conv_id", "depth") == [(1, 1, 2), (2, 2, 2)]
