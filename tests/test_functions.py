import math
import random
import sys
import unicodedata
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from monthwise.functions.dates import month_label, month_name, parse_timestamp
from monthwise.functions.documents import json_scalar
from monthwise.functions.numbers import exact_quotient, parse_number, percent
from monthwise.functions.scores import effort_class, effort_class_of_code, nps_class
from monthwise.functions.text import fold_batch, fold_text, strip_if_longer_than
from monthwise.sources.tables import literal_table
from tests.support import evaluate_column_function


def assert_function_results(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


@pytest.mark.parametrize("half_even", [False, True])
def test_percent_matches_exact_fraction_arithmetic(spark, half_even):
    rng = random.Random(1)
    pairs = [
        (part, total)
        for total in (1, 3, 16, 80, 400, 2000, -16)
        for part in range(-50, 300)
    ]
    for _ in range(300):
        scale = rng.randrange(10**14, 10**15)
        pairs.append(
            (rng.randrange(1, 2000, 2) * scale + rng.choice([-1, 0, 1]), 2000 * scale)
        )

    def expected_percent(part, total):
        tenths = Fraction(1000 * part, total)
        half_up = math.floor(abs(tenths) + Fraction(1, 2)) * (-1 if tenths < 0 else 1)
        return (round(tenths) if half_even else half_up) / 10

    df = literal_table(spark, pairs, "part bigint, whole bigint")
    percent_df = df.select("*", percent("part", "whole", half_even=half_even))
    for part, total, actual in percent_df.collect():
        assert repr(actual) == repr(expected_percent(part, total)), (part, total)


def test_exact_quotient_handles_nulls_zero_divisor_and_large_values(spark):
    cases = [
        (Decimal(1), 0),
        (Decimal(1), None),
        (None, 2),
        (Decimal("99999999999999999999.97"), 2),
    ]
    df = literal_table(spark, cases, "amount decimal(38,2), count bigint")
    actual = df.select(exact_quotient("amount", "count", 2, half_even=True)).collect()
    assert [value for (value,) in actual] == [
        None,
        None,
        None,
        Decimal("49999999999999999999.98"),
    ]


def test_parse_number_accepts_only_decimal_literals(spark):
    valid_cases = {"75": 75, " 7.5 ": 7.5, "-4": -4, "+.5e1": 5, "6.": 6, "1E2": 100}
    invalid_inputs = [
        "45d",
        "45f",
        "1,5",
        "NaN",
        "Infinity",
        "0x10",
        "7\n",
        "\t7",
        "٧",
        "1e",
        ".",
        "",
        None,
    ]
    assert_function_results(
        spark, parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_timestamp_requires_valid_date_and_exact_format(spark):
    valid_cases = {
        "2026-03-31 23:59:59": datetime(2026, 3, 31, 23, 59, 59),
        "2026-03-31 23:59:59.5": datetime(2026, 3, 31, 23, 59, 59, 500_000),
        "29/02/2024 01:02:03": datetime(2024, 2, 29, 1, 2, 3),
    }
    invalid_inputs = [
        "29/02/2026 01:02:03",
        "03/31/2026 01:02:03",
        "01/03/2026 01:02:03.5",
        "2026-03-01 00:00:60",
        "2026-03-01 00:00:00.1234567",
        "2026-03-01 00:00:00.",
        "2026-03-01 00:00:00Z",
        " 2026-03-01 00:00:00",
        "0000-01-01 00:00:00",
        None,
    ]
    assert_function_results(
        spark, parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_month_names(spark):
    assert_function_results(
        spark,
        lambda key: month_name(key, short=True),
        {"2026-01": "ene", "2025-12": "dic"},
    )
    assert_function_results(
        spark,
        month_label,
        {"2026-09": "Septiembre 2026", "2026-13": "13 2026", "2026-00": "00 2026"},
    )


def test_length_check_counts_code_points_after_stripping(spark):
    cases = {
        "\u3000ótimo!\t\n": "ótimo!",
        "ótimo\u00a0": None,
        "😀" * 5: None,
        "a \n b!": "a \n b!",
    }
    assert_function_results(spark, lambda text: strip_if_longer_than(text, 5), cases)


def test_ascii_folding_matches_nfkd_for_all_assigned_characters(spark):
    assigned_chars = (
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Cs")
    )
    texts = [f"{char}A{char}" for char in assigned_chars]
    expected = [
        unicodedata.normalize("NFKD", text)
        .encode("ascii", "ignore")
        .decode()
        .lower()
        .strip()
        for text in texts
    ]
    assert fold_batch(pa.array(texts)).to_pylist() == expected
    df = spark.createDataFrame(
        pa.table({"text": texts, "plain": expected})
    ).repartition(8)
    assert df.agg(F.count_if(fold_text("text") == F.col("plain"))).first()[0] == len(
        texts
    )


def test_ascii_folding_handles_emoji_nulls_and_long_strings(spark):
    cases = {
        "😥 Muito DIFÍCIL…": "muito dificil...",
        "🙂": "",
        None: None,
        "é" * 50_000: "e" * 50_000,
    }
    assert_function_results(spark, fold_text, cases)


def test_effort_class_uses_first_matching_rule(spark):
    cases = {
        "😥 Muito difícil": "Dificil",
        "😐 Nem difícil nem fácil": "Neutro",
        "Ni fácil ni difícil": "Dificil",
        "Não foi fácil": "Facil",
        "Ｆáｃｉｌ": "Facil",
        "cinema": "Neutro",
        "4": "Sin clasificar",
        None: "Sin clasificar",
    }
    assert_function_results(spark, effort_class, cases)


def test_invalid_effort_codes_are_unclassified(spark):
    valid_cases = {"1": "Dificil", "3": "Neutro", " 5\t": "Facil"}
    assert_function_results(
        spark,
        effort_class_of_code,
        valid_cases | dict.fromkeys(["05", "4.0", "7", None], "Sin clasificar"),
    )


def test_nps_class_treats_null_score_as_detractor(spark):
    cases = {
        99: "promoter",
        9: "promoter",
        8: "passive",
        7: "passive",
        6: "detractor",
        None: "detractor",
    }
    assert_function_results(spark, nps_class, cases, "bigint")


def test_json_scalar_preserves_literals_and_rejects_malformed_json(spark):
    valid_cases = {
        '{"step": 101}': "101",
        '{"step":"1\\u00301"}': "101",
        '{"st\\u0065p": 101}': "101",
        '{"step": 101.0}': "101.0",
        '{"\\u0073te\\u0070": 101.0}': "101.0",
        '{"list": [[], "]"], "step": 101}': "101",
        '{"step": 1.50E+2}': "1.50E+2",
        '{"step": -0}': "-0",
        '\n{"step" :\tfalse} ': "false",
        '{"step": "{}"}': "{}",
        '{"note": "\\"step\\": 5", "a": 1, "a": 2, "step": 7}': "7",
    }
    # Synthetic payloads that are deliberately invalid.
    invalid_inputs = [
        '{"step": {}}',
        '{"step": 101,}',
        '{"step": 101, "x": NaN}',
        '{"step": 101, "x": "\t"}',
        '{"step": 101, "x": "cut',
        '{"step": 101},{"step": 101}',
        '{"step": 101}, "x": 1',
        '{"step": 101}], "x": [1',
        '{"step": 101}],"closed":true}',
        '{"step":101},null],"closed":true} junk',
        '{"step":101}],"content":[{"step":101}',
        '{"step": 101.}',
    ]
    assert_function_results(
        spark,
        lambda text: json_scalar(text, "step"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )
