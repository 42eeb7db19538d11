"""Unit tests for column expressions and run date logic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from ledgerloom import Settings
from ledgerloom.functions import amounts, codes, dates, parsing, predicates
from ledgerloom.periods import month_count
from ledgerloom.schemas import MONEY
from tests.support import configured, day


def text(value):
    return lit(value).cast("string")


def number(value):
    return lit(value).cast("decimal(18,6)")


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield lambda columns: list(spark.range(1).select(*columns).first())


def test_parse_date_accepts_only_valid_dates_in_supported_formats(evaluate):
    assert (
        evaluate(
            parsing.parse_date(text(value)) for value in ["2024-02-29", "20240229"]
        )
        == [day("2024-02-29")] * 2
    )
    invalid_values = [
        "2023-02-29",
        "0000-00-00",
        "00000000",
        "0000-01-01",
        "2024-2-9",
        "2024-0229",
        "2024",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29 10:00",
        "29.02.2024",
        "",
        None,
    ]
    assert set(
        evaluate(parsing.parse_date(text(value)) for value in invalid_values)
    ) == {None}


def test_parse_decimal_rounds_half_up_and_preserves_precision(evaluate):
    cases = {
        "-1250.5": "-1250.50",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "007": "7",
        "9" * 18 + ".994": "9" * 18 + ".99",
    }
    assert evaluate(
        parsing.parse_decimal(text(value), MONEY) for value in cases
    ) == list(map(Decimal, cases.values()))
    invalid_values = [
        "n/a",
        "1.250,00",
        "1,250",
        "1e3",
        " 1",
        "1\n",
        "NaN",
        "9" * 18 + ".995",
        "9" * 60,
        "",
        None,
    ]
    assert set(
        evaluate(parsing.parse_decimal(text(value), MONEY) for value in invalid_values)
    ) == {None}


def test_strip_leading_zeros_preserves_other_zeros_and_spaces(evaluate):
    values = ["00100", " 01", "000", "", None]
    assert evaluate(codes.strip_leading_zeros(text(value)) for value in values) == [
        "100",
        " 01",
        None,
        None,
        None,
    ]


def test_join_strings_propagates_nulls(evaluate):
    assert evaluate(
        codes.join_strings(";", text("a"), text(part)) for part in ["b", "", None]
    ) == ["a;b", "a;", None]


def test_sql_literal_round_trips_special_characters(evaluate):
    values = [
        "plain",
        "",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "façade",
        "two\nlines",
        "') OR ('",
        None,
    ]
    assert evaluate(expr(codes.sql_literal(value)) for value in values) == values


def test_date_spines_are_empty_for_reversed_bounds(evaluate):
    start, end = day("2023-12-30"), day("2024-01-02")
    spines = [dates.day_spine(start, end, 3), dates.month_spine(start, end)]
    spines += [dates.day_spine(end, start), dates.month_spine(end, start)]
    assert evaluate(spines) == [
        [start, end],
        [day("2023-12-01"), day("2024-01-01")],
        [],
        [],
    ]


def test_has_prefix_and_its_negation_are_null_for_null_input(evaluate):
    predicate = predicates.has_prefix(text(None), "ZRE", "ZKO")
    assert evaluate([predicate, ~predicate]) == [None, None]


def test_weight_replaces_metres_only_in_weight_based_division(evaluate):
    cases = [
        (7.5, "m", "02"),
        (None, "M", "02"),
        (7.5, "m", "01"),
        (7.5, "KG", "02"),
        (7.5, None, "02"),
    ]
    actual = evaluate(
        amounts.normalise_quantity(number(3), number(weight), text(uom), text(division))
        for weight, uom, division in cases
    )
    assert actual == [7.5, None, 3, 3, 3]


def test_convert_price_defaults_only_null_rate_to_one(evaluate):
    assert evaluate(
        amounts.convert_price(number(4), number(rate)) for rate in [None, 0, 2]
    ) == [4, 0, 8]


def test_only_listed_currencies_are_rescaled(evaluate):
    currencies = ["USD", "usd", "EUR", None]
    actual = evaluate(
        amounts.rescale_currency(number(5), text(currency), {"USD": 10})
        for currency in currencies
    )
    assert actual == [50, 5, 5, 5]


def test_cost_per_head_is_zero_without_headcount_or_cost(evaluate):
    cases = [(12, 4), (12, 0), (12, None), (None, 4)]
    assert evaluate(
        amounts.cost_per_head(number(cost), number(headcount))
        for cost, headcount in cases
    ) == [3, 0, 0, 0]


@pytest.mark.parametrize(
    "run_date, count", [("2023-10-31", 2), ("2023-11-01", 1), ("2023-12-15", 12)]
)
def test_coming_months_span_full_year_for_december_run(run_date, count):
    assert month_count(*Settings(day(run_date)).coming_months) == count


@pytest.mark.parametrize(
    "run_date, month", [("2024-01-20", "2023-12-01"), ("2024-01-21", "2024-01-01")]
)
def test_month_stays_open_through_20th_of_next_month(run_date, month):
    assert Settings(day(run_date)).open_month == day(month)


def test_settings_reject_mid_month_history_start():
    with pytest.raises(ValueError, match="history_start"):
        Settings(day("2024-02-10"), history_start=day("2022-01-15"))
