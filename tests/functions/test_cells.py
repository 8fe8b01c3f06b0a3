"""Tests for casting string cells to typed values."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import lit

from hoopmill.functions import cells

NON_NUMERIC_VALUES = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "-Infinity",
    "1,5",
    "0x1A",
    "1d",
    " 1",
    "1\n",
]

EXPECTED_BY_TYPE = {
    "int": {
        "110": 110,
        "110.0": 110,
        "110.9": 110,
        "-1.9": -1,
        "1e2": 100,
        "2147483648": None,
    },
    "bigint": {
        "7.000000001E9": 7_000_000_001,
        "9007199254740993": 2**53 + 1,
        "1e19": None,
    },
    "decimal(5,1)": {
        "1e0003": Decimal("1000.0"),
        "1E-999999999": Decimal("0.0"),
        "0e9999": Decimal("0.0"),
        "1e2147483647": None,
        "1e99999999999": None,
        "0.25": Decimal("0.3"),
        "-0.25": Decimal("-0.3"),
        "9999.94": Decimal("9999.9"),
        "9999.95": None,
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-29T19:30:00": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024": None,
        "02/09/2024": None,
    },
    "string": {"007": "007", " x ": " x "},
}


@pytest.mark.parametrize("data_type", EXPECTED_BY_TYPE)
def test_as_type_casts_strings(apply, data_type):
    expected = EXPECTED_BY_TYPE[data_type]
    assert apply(partial(cells.as_type, data_type=data_type), expected) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "read",
    [
        cells.as_whole,
        cells.as_double,
        partial(cells.as_decimal, data_type="decimal(5,3)"),
    ],
)
def test_non_numeric_values_cast_to_null(apply, read):
    assert set(apply(read, NON_NUMERIC_VALUES)) == {None}


def test_non_finite_doubles_become_null(apply):
    assert apply(cells.as_double, ["1e308", "1e999", "-.5"]) == [1e308, None, -0.5]
    assert apply(cells.finite, [1.0, float("nan"), float("-inf")]) == [1.0, None, None]


def test_scrub_nulls_only_exact_nan_and_infinity_literals(apply):
    rows = [
        ["NaN", "-Infinity", "nan", "Nan Ito"],
        [None, "Infinity"],
        [None, "1"],
        [],
        None,
    ]
    expected = [[None, None, "nan", "Nan Ito"], [None, None], [None, "1"], [], None]
    assert apply(cells.scrub, rows) == expected


@pytest.mark.usefixtures("spark")
def test_as_type_rejects_unsupported_type():
    with pytest.raises(ValueError, match="boolean"):
        cells.as_type(lit("1"), "boolean")
