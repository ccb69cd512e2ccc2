"""Tests for column expression helpers."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.made_up import make_df
from tollhouse import functions as fn
from tollhouse.study import DateRange

at = datetime.fromisoformat


@pytest.fixture
def evaluate(spark):
    """Return a helper that maps each test case to a column function's result. All arguments share one data type."""

    def evaluate_cases(func, data_type, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        columns = [f"argument_{index}" for index in range(len(rows[0]))]
        input_df = make_df(
            spark, ", ".join(f"{column} {data_type}" for column in columns), rows
        )
        return dict(
            zip(
                cases,
                input_df.select(func(*columns)).toArrow()[0].to_pylist(),
                strict=True,
            )
        )

    return evaluate_cases


def test_elapsed_seconds_truncates_toward_zero_and_ignores_dst(evaluate):
    cases = {
        (at("2025-01-01 00:00:00.9"), at("2025-01-01 00:01:00.1")): 59,
        (at("2025-01-01 00:01:00.1"), at("2025-01-01 00:00:00.9")): -59,
        (at("2025-03-09 01:30"), at("2025-03-09 03:30")): 7200,
        (at("2024-11-03 00:30"), at("2024-11-03 02:30")): 7200,
        (None, at("2025-01-01")): None,
    }
    assert evaluate(fn.elapsed_seconds, "timestamp_ntz", cases) == cases


def test_month_of_formats_date_as_year_month(evaluate):
    cases = {date(2024, 12, 31): "2024-12", date(999, 1, 1): "0999-01", None: None}
    assert evaluate(fn.month_of, "date", cases) == cases


def test_year_windows_cover_range_without_gaps_or_overlaps(evaluate):
    (windows,) = evaluate(
        fn.year_windows, "date", [(date(2023, 12, 31), date(2025, 2, 28))]
    ).values()
    assert [
        (str(window["window_start"]), str(window["window_end"])) for window in windows
    ] == [
        ("2023-12-31", "2023-12-31"),
        ("2024-01-01", "2024-12-31"),
        ("2025-01-01", "2025-02-28"),
    ]


def test_strict_date_accepts_only_valid_iso_dates(evaluate):
    invalid_inputs = [
        "2025-02-29",
        "2025-1-5",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05T00:00",
        "2025",
        "",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)}
    assert evaluate(fn.strict_date, "string", cases) == cases


def test_strict_number_accepts_only_plain_decimals(evaluate):
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1e3",
        "1,5",
        ".5",
        "5.",
        "1d",
        "\t1",
        "1\n",
        "٣",
        "",
        None,
    ]
    cases = {"0": 0.0, " -1.50 ": -1.5, "+007": 7.0, **dict.fromkeys(invalid_inputs)}
    assert evaluate(fn.strict_number, "string", cases) == cases


def test_only_one_leading_prefix_is_removed(evaluate):
    cases = {
        "ID:a": "a",
        "ID:ID:a": "ID:a",
        "id:a": "id:a",
        "aID:": "aID:",
        "ID:": "",
        None: None,
    }
    assert (
        evaluate(lambda column: fn.without_prefix(column, "ID:"), "string", cases)
        == cases
    )


def test_share_rounds_half_up_to_five_decimal_places(evaluate):
    cases = {
        (179_999, 200_000): Decimal("0.90000"),
        (1, 3): Decimal("0.33333"),
        (5, 5): Decimal(1),
        (0, 0): None,
    }
    assert evaluate(fn.share, "bigint", cases) == cases


def test_change_in_mean_rounds_half_away_from_zero(evaluate):
    cases = {
        (6000, 3, 2001, 1): 0.1,
        (6000, 3, 1999, 1): -0.1,
        (0, 1, 5, 1): None,
        (5, 1, None, 0): None,
    }
    assert (
        evaluate(
            lambda *totals: F.round(fn.change_in_mean(*totals), 1), "bigint", cases
        )
        == cases
    )


def test_money_ratio_is_null_for_near_zero_denominator(evaluate):
    cases = {
        (3.0, -4.0): -0.75,
        (1.0, 0.0): None,
        (1.0, 0.1 + 0.2 - 0.3): None,
        (None, 1.0): None,
    }
    assert evaluate(fn.money_ratio, "double", cases) == cases


def test_date_range_bounds_are_inclusive():
    date_range = DateRange(date(2024, 12, 31), date(2025, 1, 1))
    assert (len(date_range.days()), date_range.months()) == (2, ["2024-12", "2025-01"])
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(date_range.last, date_range.first)
