"""Test the SQL expression builders against hand-computed values."""

from datetime import date, datetime

import pytest

from stallwatch import functions as sql
from stallwatch.functions import literal
from tests.marketplaces import INVALID_TIMESTAMPS


@pytest.fixture
def evaluate(spark):
    return lambda expressions: list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(evaluate):
    values = ["it's", "back\\slash", "é😀", 0.1, -2.5e-300, float("inf"), -3, None]
    assert evaluate(map(literal, values)) == values


def test_number_array_preserves_precision(evaluate):
    doubles = [0.1 + 0.2, -1e-17]
    longs = [-(2**63), 2**63 - 1]
    arrays = [sql.number_array(doubles, "double"), sql.number_array(longs, "bigint")]
    assert evaluate(arrays) == [doubles, longs]


def test_clip_preserves_null(evaluate):
    clipped = [sql.clip(literal(value), -30, 60) for value in (-45, 0, 90, None)]
    assert evaluate(clipped) == [-30, 0, 60, None]


def test_non_finite_values_become_null(evaluate):
    values = [1.5, float("inf"), float("-inf"), float("nan"), None]
    assert evaluate(sql.finite_or_null(literal(v)) for v in values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_money_sum_is_exact_to_the_cent(spark):
    assert spark.range(1000).selectExpr(sql.money_sum("0.1D")).first()[0] == 100.0
    assert spark.range(0).selectExpr(sql.money_sum("id")).first()[0] == 0.0


def test_tie_key_ignores_floating_point_error(evaluate):
    values = (0.1 + 0.2, 0.3, 0.300000001)
    noisy, exact, distinct = evaluate(sql.tie_key(literal(value)) for value in values)
    assert noisy == exact < distinct


def test_label_expressions_return_first_match_or_default(evaluate):
    labels = [
        sql.label_of_least({"a": "2", "b": "1", "c": "1"}),
        sql.first_match({"unknown": "1 < NULL", "yes": "true", "too": "true"}),
        sql.first_match({"no": "false"}, "default"),
        sql.lookup("'k'", {"k": "found"}, "default"),
        sql.lookup("'x'", {"k": "found"}, "default"),
        sql.lookup("'x'", {}, "default"),
    ]
    assert evaluate(labels) == ["b", "yes", "default", "found", "default", "default"]


def test_invalid_timestamps_parse_to_null(evaluate):
    assert set(
        evaluate(sql.parse_timestamp(literal(text)) for text in INVALID_TIMESTAMPS)
    ) == {None}


def test_timestamps_are_unaffected_by_dst(evaluate):
    before_gap, in_gap = (
        sql.parse_timestamp(f"'2023-03-12 {time}'") for time in ("01:00:00", "02:30:00")
    )
    month = sql.month_start(in_gap)
    elapsed = sql.seconds_between(before_gap, in_gap)
    assert evaluate([in_gap, elapsed, month, sql.month_text(month)]) == [
        datetime(2023, 3, 12, 2, 30),
        5400,
        date(2023, 3, 1),
        "2023-03",
    ]
