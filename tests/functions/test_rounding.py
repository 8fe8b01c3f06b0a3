"""Tests for the three rounding modes, checked against Python, NumPy and exact arithmetic."""

from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hoopmill.functions import rounding
from hoopmill.sources import tables

FRACTIONS = [(n, d) for d in range(1, 241) for n in range(-d, d + 1)]
NUMERATORS, DENOMINATORS = zip(*FRACTIONS, strict=True)
QUOTIENTS = [n / d for n, d in FRACTIONS]


def test_rounding_modes_differ_at_and_near_ties(apply):
    numerators, denominators = [1, 1, 3], [16, 80, 80]
    half_away = partial(rounding.ratio_half_away, places=3)
    assert apply(half_away, numerators, denominators) == [0.063, 0.013, 0.038]
    assert apply(rounding.share, numerators, denominators) == [0.062, 0.013, 0.037]
    scaled = apply(
        lambda n, d: rounding.round_scaled(n / d, 3), numerators, denominators
    )
    assert scaled == [0.062, 0.012, 0.038]


@pytest.mark.parametrize("places", [1, 3])
def test_ratio_half_away_matches_decimal_half_up(apply, places):
    unit = Decimal(10) ** -places
    expected = [
        float((Decimal(n) / d).quantize(unit, ROUND_HALF_UP)) for n, d in FRACTIONS
    ]
    half_away = partial(rounding.ratio_half_away, places=places)
    assert apply(half_away, NUMERATORS, DENOMINATORS) == expected


@pytest.mark.parametrize("places", [1, 3])
def test_round_binary_matches_python_round(apply, places):
    near_ties = [(2 * step + 1) / (2 * 10**places) for step in range(-3000, 3000)]
    numbers = QUOTIENTS + near_ties
    rounded = apply(partial(rounding.round_binary, places=places), numbers)
    assert rounded == [round(number, places) for number in numbers]


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(st.lists(st.floats(-1e9, 1e9), min_size=50, max_size=100))
def test_round_binary_matches_python_round_on_arbitrary_doubles(apply, numbers):
    rounded = apply(partial(rounding.round_binary, places=3), numbers)
    assert rounded == [round(number, 3) for number in numbers]


def test_round_scaled_matches_numpy_round(apply):
    rounded = apply(partial(rounding.round_scaled, places=3), QUOTIENTS)
    assert rounded == np.round(QUOTIENTS, 3).tolist()


def test_ratio_is_null_for_zero_denominator_or_null_operand(apply):
    for ratio in (rounding.share, partial(rounding.ratio_half_away, places=1)):
        assert apply(ratio, [1, 1, None], [0, None, 2]) == [None, None, None]


def test_whole_percent_rounds_ties_to_even(apply):
    assert apply(rounding.whole_percent, [0.625, 0.375, 1.0, None]) == [
        62,
        38,
        100,
        None,
    ]


def test_scaling_is_not_clamped(apply):
    scores = apply(
        rounding.scale_to_range, [10.0, 20.0, 40.0, None], [15] * 4, [35] * 4
    )
    assert scores == [-25, 25, 125, None]


@pytest.mark.parametrize(
    ("points", "mean"),
    [
        ([10.1, 10.2], 10.2),
        ([10.2, 10.3], 10.2),
        ([0.1, None, 0.2, 0.4], 0.2),
        ([None], None),
    ],
)
def test_exact_mean_skips_nulls_and_rounds_ties_to_even(frame, points, mean):
    df = frame(
        tables.RAW_PLAYER_SEASONS, [{"points_per_game": value} for value in points]
    )
    assert df.agg(rounding.exact_mean("points_per_game", 1)).first()[0] == mean
