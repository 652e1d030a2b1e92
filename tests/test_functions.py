"""Test the column expression helpers."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql.functions import struct

from forecourt.functions import dates, measures, spelling, text
from forecourt.session import create_local_dataframe, session_settings
from tests.building import AS_OF, at, day


def evaluate(spark, expression, values, data_type):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_lookback_clamps_to_end_of_shorter_month(spark):
    start_dates_df = spark.range(1).select(
        dates.lookback_start(AS_OF, days=300),
        dates.lookback_start(AS_OF, months=3),
        dates.lookback_start(day("2024-02-29"), years=5),
    )
    assert tuple(start_dates_df.first()) == (
        day("2024-08-04"),
        day("2025-02-28"),
        day("2019-02-28"),
    )


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    inputs = ["2025-01-02", "2025-01-02 03:04:05.5", "junk", "2025-02-30", "", None]
    parsed = evaluate(spark, dates.parse_timestamp("x"), inputs, "string")
    assert parsed == [
        at("2025-01-02"),
        at("2025-01-02 03:04:05.500"),
        None,
        None,
        None,
        None,
    ]


def test_timestamp_ntz_functions_ignore_session_time_zone(spark):
    # This time falls in New York's daylight saving time (DST) gap.
    dst_gap_ts = at("2025-03-09 02:30:00.000007")
    expression = struct(
        dates.hour_start("x"), dates.clock_micros("x"), dates.month_start("x")
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        (actual,) = evaluate(spark, expression, [dst_gap_ts], "timestamp_ntz")
    micros = (dst_gap_ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert tuple(actual) == (at("2025-03-09 02:00"), micros, day("2025-03-01"))


def test_price_per_litre_rounds_exact_ratio_half_away_from_zero(spark):
    rng = random.Random(1)
    cases = [
        ("201", "200"),
        ("-201", "200"),
        ("201", "-200"),
        ("201", "200.000000000001"),
    ]
    cases += [("0", "3"), ("99999999.99", "0.000000000001"), ("1", "0.006410256410")]
    cases += [
        (rng.randrange(-9999, 9999), rng.choice([8, 40, 200, 7.3])) for _ in range(500)
    ]
    pairs = [(Decimal(str(amount)), Decimal(str(litres))) for amount, litres in cases]

    def compute_expected_price(amount, litres):
        ratio = Fraction(amount) / Fraction(litres)
        return math.copysign(math.floor(abs(ratio) * 100 + Fraction(1, 2)) / 100, ratio)

    invalid_pairs = [(Decimal(5), Decimal(0)), (None, Decimal(1)), (Decimal(1), None)]
    df = create_local_dataframe(
        spark, pairs + invalid_pairs, "amount decimal(28,2), litres decimal(34,12)"
    )
    prices = [
        price for (price,) in df.select(measures.price_per_litre(*df.columns)).collect()
    ]
    assert prices == [compute_expected_price(*pair) for pair in pairs] + [None] * 3


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    assert (
        evaluate(spark, measures.finite("x"), values, "double")
        == [1.5, -1e308] + [None] * 4
    )


@pytest.mark.parametrize(
    ("style", "shown"),
    [
        ("whole", {1234567.8: "1,234,568", 2.5: "2", 3.5: "4", -0.3: "0", None: None}),
        ("dollars", {1234567.8: "$1,234,568", -1200.0: "$-1,200"}),
        ("percent_1", {0.984: "98.4%"}),
        ("percent_2", {0.016: "1.60%"}),
        ("score_2", {0.985: "0.98"}),
        ("score_4", {0.985: "0.9850"}),
    ],
)
def test_format_measure_styles(spark, style, shown):
    actual = evaluate(spark, measures.format_measure("x", style), shown, "double")
    assert actual == list(shown.values())


def test_word_start_requires_leading_word_boundary(spark):
    statuses = [
        "ACTIVE",
        " active",
        "RE-ACTIVE",
        "INACTIVE",
        "ÉACTIVE",
        "_ACTIVE",
        "2ACTIVE",
        None,
    ]
    matches = text.has_token("x", "Active", ignore_case=True, word_start=True)
    assert evaluate(spark, matches, statuses, "string") == [True] * 3 + [False] * 4 + [
        None
    ]


def test_classify_fuel_requires_exactly_one_fuel_match(spark):
    products = ["usd diesel", "Petrol Blend", "PETROL/DIESEL SLOPS", "OIL", None]
    fuels = evaluate(spark, text.classify_fuel("x"), products, "string")
    assert fuels == ["DIESEL", "PETROL", None, None, None]


def test_spelling_key_ignores_case_accents_and_punctuation(spark):
    names = [' Côte,  "d’Or" ', "COTE DOR", "côte-d'or"]
    assert set(evaluate(spark, spelling.spelling_key("x"), names, "string")) == {
        "COTE DOR"
    }


def test_keys_share_typo_pattern_iff_edit_distance_is_one(spark):
    keys = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ABC", repeat=length)
    ]
    pattern_lists = evaluate(spark, spelling.typo_patterns("x"), keys, "string")
    patterns = dict(zip(keys, map(set, pattern_lists)))

    def generate_single_edits(key):
        for i in range(len(key)):
            yield from (key[:i] + letter + key[i + 1 :] for letter in ("", *"ABC"))
            yield key[:i] + key[i : i + 2][::-1] + key[i + 2 :]

    for left, right in combinations(keys, 2):
        assert bool(patterns[left] & patterns[right]) == (
            left in generate_single_edits(right)
        ), (left, right)
