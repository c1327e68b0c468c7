"""Tests comparing the revenue forecast and threshold sensitivity with direct calculations."""

from itertools import pairwise

import numpy as np
import pytest
from marginlens.operators.budget import DEFAULT_PLAN
from tests.helpers import select_sorted

FORECAST_COLUMNS = ("current_revenue", "planned_revenue", "planned_low", "planned_high")


def test_selected_count_never_increases_with_threshold(result):
    sensitivity_rows = result("threshold_sensitivity", "messy")
    rows = select_sorted(sensitivity_rows, "setting", "setting_value", "selected_count")
    decreases = [
        (low[0], low[2] - high[2]) for low, high in pairwise(rows) if low[0] == high[0]
    ]
    assert all(decrease >= 0 for _, decrease in decreases)
    assert {setting for setting, decrease in decreases if decrease} >= {
        "promo_multiplier",
        "train_fraction",
    }
