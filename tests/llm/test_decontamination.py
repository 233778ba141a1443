"""Test decontamination against planted leaks, brute force and a dense SVD, using synthetic items."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from monthwise.llm import decontamination, latent_space, queries
from monthwise.llm.decontamination import (
    ItemMatcher,
    LeakThresholds,
    longest_common_subsequence,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    find_unsearchable_items,
)
from monthwise.sources.tables import literal_table
from tests.llm.corpus import (
    TextGenerator,
    connect_database,
    documents,
    edge_case_documents,
)
from tests.support import rows

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_weighted_lcs(item, weights, text):
    best = [0] * (len(text) + 1)
    for item_word, weight in zip(item, weights):
        previous = best[:]
        for i, text_word in enumerate(text):
            best[i + 1] = max(
                best[i],
                previous[i + 1],
                previous[i] + weight * (item_word == text_word),
            )
    return best[-1]


def test_lcs_matches_dynamic_programming_reference():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item, text = (rng.integers(6, size=rng.integers(12)) for _ in range(2))
        weights = rng.random(len(item))
        expected = [
            reference_weighted_lcs(item, w, text) for w in ([1] * len(item), weights)
        ]
        assert longest_common_subsequence(item, weights, text) == pytest.approx(
            expected
        )


def test_distributed_svd_matches_dense_svd(spark):
    generator = TextGenerator(vocabulary=150)
    texts = [generator.text(generator.draw.randrange(70)) for _ in range(200)]

    def to_passages(batch):
        return latent_space.to_padded_rows(
            *latent_space.hash_normalized_words(pa.array(batch)), 32
        )[0]

    corpus = to_passages(texts)
    item_passages = to_passages([generator.text(30) for _ in range(40)])
    text_df = documents(spark, enumerate(texts)).select("text")
    idf, n_passages = latent_space.compute_idf(text_df)
    term = corpus[0, 0]
    doc_freq = sum(term in passage for passage in corpus)
    assert idf[term] == pytest.approx(1 + np.log((1 + len(corpus)) / (1 + doc_freq)))

    def to_dense_tfidf(passages):
        terms = np.unique(np.vstack([corpus, item_passages]))
        matrix = (passages[:, :, None] == terms).sum(axis=1) * idf[terms]
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True) * np.sqrt(len(passages))
        return matrix[:, columns.of_term[terms] > 0]

    columns = latent_space.TermColumns.used_by(item_passages, idf)
    matrix = np.vstack([to_dense_tfidf(corpus), to_dense_tfidf(item_passages)])
    vectors = latent_space.singular_vectors(
        text_df, n_passages, item_passages, columns, 6, power_iterations=3
    )
    singular_values = np.linalg.norm(matrix @ vectors[1:], axis=0)
    assert singular_values == pytest.approx(np.linalg.svd(matrix)[1][:6], rel=0.01)


def test_flags_copies_and_paraphrases_but_not_clean_documents(spark):
    generator = TextGenerator(vocabulary=30_000)
    items = [generator.text(generator.draw.randrange(15, 60)) for _ in range(400)] + [
        generator.text(300)
    ]

    def replace_every_fifth_word(text):
        tokens = text.split()
        tokens[::5] = generator.words(len(tokens[::5]))
        return " ".join(tokens)

    def pad_with_random_text(text):
        prefix, suffix = (
            generator.text(generator.draw.randrange(90)) for _ in range(2)
        )
        return f"{prefix} {text} {suffix}"

    transforms = [
        str,
        lambda text: "“" + text.upper().replace(" ", ",\n") + "”",
        replace_every_fifth_word,
    ]
    data = [(n, generator.text(300)) for n in range(1000, 1400)] + edge_case_documents()
    for n, item in enumerate(items):
        data.append((n, pad_with_random_text(transforms[n % 3](item))))
    data += [
        (500, f"{generator.text(30_000)} {items[7]}"),
        (None, items[8]),
        (501, items[9]),
    ] * 2
    docs = documents(spark, data)
    item_rows = [
        *enumerate(items),
        (0, items[0]),
        (900, None),
        (901, "too short"),
        (None, ""),
    ]
    leaks = find_leaks(
        docs, literal_table(spark, item_rows, ITEMS_SCHEMA), block_chars=80_000
    )

    actual = rows(
        flag_contaminated(docs, leaks), "doc_id", "leaks.item_id", "contaminated"
    )
    assert len(actual) == len(data) and all(
        bool(ids) == flag for _, ids, flag in actual
    )
    detected = {doc_id: ids for doc_id, ids, flag in actual if flag}
    planted = {n: [n] for n in range(len(items))} | {500: [7], None: [8], 501: [9]}
    assert all(planted.get(doc_id) == ids for doc_id, ids in detected.items())
    missed = planted.keys() - detected.keys()
    assert all(n % 3 == 2 for n in missed) and len(missed) <= 0.03 * len(items) / 3

    clean_df = drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns and clean_df.count() == sum(
        not row[2] for row in actual
    )


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    question = [f"term{n}" for n in range(20)]
    paraphrase = " ".join(word if n % 2 else "other" for n, word in enumerate(question))
    data = [
        (1, f"{paraphrase} so it is forty two"),
        (2, f"{paraphrase} so it is unknown"),
    ]
    docs = documents(spark, [*data, *[(n, "other so it is") for n in range(3, 300)]])
    items = literal_table(
        spark, [(1, " ".join(question), "Forty-two")], f"{ITEMS_SCHEMA}, answer string"
    )
    contaminated_df = flag_contaminated(docs, find_leaks(docs, items)).filter(
        "contaminated"
    )
    assert rows(contaminated_df, "doc_id", "leaks.answered") == [(1, [True])]


def test_partial_quote_is_flagged_at_minimum_length(spark):
    item = [f"term{n}" for n in range(40)]
    data = [(length, " ".join(item[5 : 5 + length])) for length in (12, 13)]
    clean_rows = [(n, "words that are in no item") for n in range(100, 400)]
    docs = documents(spark, [*data, (99, " ".join(item[18:5:-1])), *clean_rows])
    leaks = find_leaks(docs, literal_table(spark, [(1, " ".join(item))], ITEMS_SCHEMA))
    assert rows(leaks, "row_key.doc_id") == [(13,)]


def test_search_matches_brute_force_passage_scan(spark):
    generator = TextGenerator()
    items = [generator.words(generator.draw.randrange(32, 90)) for _ in range(20)]
    texts, verbatim_pairs = [], set()
    for n, item in enumerate(items):
        paraphrase = [
            word if generator.draw.random() < 0.38 else "other" for word in item[:-5]
        ] + item[-5:]
        for planted in (item, item[9:22], paraphrase):
            for filler in (
                generator.words(70),
                [f"spam{len(texts)}"] * 70,
                item[:1] * 70,
            ):
                verbatim_pairs |= set() if planted is paraphrase else {(len(texts), n)}
                offset = generator.draw.randrange(71)
                texts.append(" ".join(filler[:offset] + planted + filler[offset:]))
    docs, items = documents(spark, enumerate(texts)), list(map(" ".join, items))
    idf, _ = latent_space.compute_idf(docs.select("text"))

    def hash_texts(batch):
        return [
            latent_space.hash_normalized_words(pa.array([text]))[0] for text in batch
        ]

    matchers = [
        ItemMatcher.of(item, item[-5:], idf, LeakThresholds())
        for item in hash_texts(items)
    ]
    expected = {}
    for doc_id, text in enumerate(hash_texts(texts)):
        for n, matcher in enumerate(matchers):
            matches = [
                matcher.around(text, start) for start in range(0, len(text) - 16, 16)
            ]
            if any(matches):
                expected[doc_id, n] = max(filter(None, matches))
    leaks = find_leaks(
        docs, literal_table(spark, enumerate(items), ITEMS_SCHEMA)
    ).collect()
    actual = {
        (key.doc_id, leak.item_id): leak[:2]
        for key, doc_leaks in leaks
        for leak in doc_leaks
    }
    assert len(actual) == len(expected)
    assert actual == expected and verbatim_pairs < actual.keys()


def test_cosine_only_search_has_high_recall_against_brute_force(spark, monkeypatch):
    generator = TextGenerator(vocabulary=30_000)
    items = [generator.words(generator.draw.randrange(20, 60)) for _ in range(200)]
    texts = [generator.words(60) for _ in range(300)]
    for item in items:
        paraphrase = [
            word if generator.draw.random() < 0.75 else generator.text(1)
            for word in item
        ]
        texts.append(
            generator.words(generator.draw.randrange(40))
            + paraphrase
            + generator.words(20)
        )
    passages = [
        set(text[start : start + 32])
        for text in texts
        for start in range(0, len(text), 32)
    ]
    doc_freqs = Counter(word for passage in passages for word in passage)

    def contains_item(text, item):
        if len(set(item) & set(text)) < 10:
            return False
        weights = [
            1 + math.log((1 + len(passages)) / (1 + doc_freqs[word])) for word in item
        ]
        return reference_weighted_lcs(item, weights, text) >= 0.6 * sum(weights)

    def find_leak_pairs():
        docs = documents(spark, enumerate(map(" ".join, texts)))
        items_df = literal_table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
        leaks = find_leaks(docs, items_df, LeakThresholds(exhaustive=False)).collect()
        return {
            (key.doc_id, leak.item_id) for key, doc_leaks in leaks for leak in doc_leaks
        }

    pairs = product(range(len(texts)), range(len(items)))
    expected = {
        (doc_id, n) for doc_id, n in pairs if contains_item(texts[doc_id], items[n])
    }
    assert len(expected) > 150 and len(find_leak_pairs() & expected) >= 0.95 * len(
        expected
    )
    original_svd = decontamination.singular_vectors
    monkeypatch.setattr(
        decontamination, "singular_vectors", lambda *args: 0 * original_svd(*args)
    )
    assert not find_leak_pairs()


def test_unsearchable_item_warns_and_flags_no_documents(spark):
    items = literal_table(spark, [(1, "A"), (2, "a long enough item")], ITEMS_SCHEMA)
    with pytest.warns(UserWarning, match="cannot be searched for: 1$"):
        leaks = find_leaks(
            documents(spark, [(1, "a text"), (2, "A long enough item.")]), items
        )
    assert rows(leaks, "row_key.doc_id", "leaks.item_id") == [(2, [2])]
    assert rows(find_unsearchable_items(items)) == [(1, "A")]


def test_short_and_unsegmented_items_match_verbatim(spark):
    clauses = "，".join(f"第{n}个问题" for n in "一二三四五六七八")
    items = ["Who wrote the Zorblat saga?", "世界上最高的山是哪一座", clauses, "?!"]
    data = [
        (0, f"{TextGenerator().text(40)} WHO wrote the\nzorblat saga"),
        (1, "请问世界上最高的山是哪一座呢？"),
        (2, f"请看{clauses}吧"),
        (3, "who wrote the zorblat sagas"),
        (4, "世界上最高的山是哪里 who wrote"),
        (5, "the zorblat saga"),
    ]
    docs = documents(spark, data).coalesce(1)
    with pytest.warns(UserWarning, match="cannot be searched for: 1$"):
        leaks = find_leaks(docs, literal_table(spark, enumerate(items), ITEMS_SCHEMA))
        actual = rows(
            leaks, "row_key.doc_id", "leaks.item_id", "leaks.overlap", "leaks.near_word"
        )
        assert actual == [
            (0, [0], [1.0], [16]),
            (1, [1], [1.0], [0]),
            (2, [2], [1.0], [0]),
        ]


def test_detects_answers_when_all_benchmark_items_are_short(spark):
    docs = documents(
        spark, [(1, "Zorblat's capital? Quux."), (2, "zorblat s capital"), (3, None)]
    )
    items = literal_table(
        spark, [(1, "Zorblat's capital", "quux")], f"{ITEMS_SCHEMA}, answer string"
    )
    actual = rows(find_leaks(docs, items), "row_key.doc_id", "leaks.answered")
    assert actual == [(1, [True]), (2, [False])]


def test_empty_tables(spark):
    single_row = [(1, TextGenerator().text(30))]
    for data, items in (([], single_row), (single_row, [])):
        docs = documents(spark, data)
        flagged_df = flag_contaminated(
            docs, find_leaks(docs, literal_table(spark, items, ITEMS_SCHEMA))
        )
        assert rows(flagged_df) == [(1, False, [])] * len(data)


def test_query_flags_exactly_the_documents_containing_an_item(spark, sample):
    expected = connect_database(sample).sql(
        """SELECT doc_id, count(item_id) > 0, count(item_id)
           FROM documents d LEFT JOIN benchmark b ON contains(d.text, b.text)
           GROUP BY doc_id ORDER BY doc_id"""
    )
    actual = rows(
        queries.benchmark_leaks(spark, sample), "doc_id", "contaminated", "n_items"
    )
    assert actual == expected.fetchall() and any(flag for _, flag, _ in actual)
