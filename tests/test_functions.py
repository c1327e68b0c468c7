import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from marginlens.functions import dates, labels, numbers
from marginlens.operators.facts import flag_revenue_spikes
from marginlens.sources.tables import literal_table
from tests.helpers import select_sorted, collect_rows


def apply(spark, column_fn, values, data_type):
    df = literal_table(spark, [{"x": value} for value in values], f"x {data_type}")
    return [row["y"] for row in collect_rows(df.select(column_fn(col("x")).alias("y")))]


def test_normalize_label_lowercases_and_trims_unicode_whitespace(spark):
    padded = "\N{NO-BREAK SPACE}\tPaid Social\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\n"
    zero_width = "\N{ZERO WIDTH SPACE}a"
    normalized = apply(
        spark, labels.normalize_label, [padded, "TÉLÉ", " ", zero_width, None], "string"
    )
    assert normalized == ["paid social", "télé", "", zero_width, None]


def test_whitespace_matches_python_except_separator_control_chars():
    python_whitespace = {
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    }
    assert set(labels.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_significance_stars_require_p_value_strictly_below_threshold(spark):
    stars = apply(spark, labels.significance, [0.009, 0.01, 0.05, 0.1, None], "double")
    assert stars == ["***", "**", "*", "n.s.", "n.s."]


def test_round_half_even_rounds_ties_to_even(spark):
    assert apply(spark, numbers.round_half_even, [2.5, 3.5, -0.5], "double") == [
        2,
        4,
        0,
    ]
    assert apply(spark, lambda x: numbers.round_half_even(x, 2), [1.015], "double") == [
        1.01
    ]


def test_safe_divide_returns_null_for_zero_or_null_denominator(spark):
    ratios = apply(
        spark, lambda x: numbers.safe_divide(lit(6), x), [0, None, -3], "int"
    )
    assert ratios == [None, None, -2]


def test_clock_micros_ignores_daylight_saving(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime.max,
    ]
    expected = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert apply(spark, dates.clock_micros, timestamps, "timestamp_ntz") == expected


def test_revenue_spike_must_exceed_seven_day_rolling_threshold(spark):
    # Day 2 equals its threshold. A six- or eight-day window would flag the last day.
    revenues = [100, 150, 200, 100, 100, 100, 100, 100, 180]
    rows = [
        {"date": date(2026, 1, 1 + 2 * i), "x": Decimal(x)}
        for i, x in enumerate(revenues)
    ]
    flagged_df = flag_revenue_spikes(
        literal_table(spark, rows, "date date, x decimal(18,2)"), "x"
    )
    flags = [
        flag
        for _, flag in select_sorted(collect_rows(flagged_df), "date", "spike_flag")
    ]
    assert flags == [0, 0, 1, 0, 0, 0, 0, 0, 0]
