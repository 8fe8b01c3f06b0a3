"""Tests that window operations give the same results with and without splitting skewed groups."""

import random
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, percent_rank

from hoopmill.operators import ordering, skew
from tests.builders import values

_random = random.Random(7)
GROUPS = {
    name: [_random.choice((None, None, 1, 1, 1, 2, 5)) for _ in range(size)]
    for name, size in {"hot": 300, "warm": 9, "small": 3, "single": 1}.items()
}
GROUPS["constant"] = [None] * 120


@pytest.fixture(params=["whole", "in_pieces"])
def rows(spark, request):
    if request.param == "in_pieces":
        request.getfixturevalue("tiny_groups")
    records = [
        {"name": name, "place": position, "value": value}
        for name, group in GROUPS.items()
        for position, value in enumerate(group)
    ]
    random.Random(8).shuffle(records)
    return spark.createDataFrame(pa.Table.from_pylist(records))


def collect_by_group(df, column):
    records = values(df, "name", "place", column)
    return {
        name: [row[2] for row in group]
        for name, group in groupby(records, lambda row: row[0])
    }


def test_with_row_number(rows):
    numbered = ordering.with_row_number(rows, ["name"], [desc("place")], "number")
    assert numbered.columns == [*rows.columns, "number"]
    expected = {name: list(range(len(group), 0, -1)) for name, group in GROUPS.items()}
    assert collect_by_group(numbered, "number") == expected


def test_with_lag(rows):
    lagged = ordering.with_lag(rows, ["name"], ["place"], "value", "previous")
    expected = {name: [None, *group[:-1]] for name, group in GROUPS.items()}
    assert collect_by_group(lagged, "previous") == expected


def test_with_run_number(rows):
    expected = {
        name: [number for number, (_, run) in enumerate(groupby(group), 1) for _ in run]
        for name, group in GROUPS.items()
    }
    runs = ordering.with_run_number(rows, ["name"], ["place"], "value", "run")
    assert collect_by_group(runs, "run") == expected


@pytest.mark.parametrize(("aggregate", "fold"), [(F.sum, sum), (F.min, min)])
def test_accumulate_skips_nulls(rows, aggregate, fold):
    def fold_non_null(*pair):
        non_null = [value for value in pair if value is not None]
        return fold(non_null) if non_null else None

    cumulative = ordering.accumulate(rows, ["name"], ["place"], {"value": aggregate})
    expected = {
        name: list(accumulate(group, fold_non_null)) for name, group in GROUPS.items()
    }
    assert collect_by_group(cumulative, "value") == expected


def test_percent_ranks_match_builtin_window_function(rows):
    rank = percent_rank().over(Window.partitionBy("name").orderBy("value"))
    expected = rows.dropna().select("name", "value", rank).distinct()
    assert values(ordering.compute_percent_ranks(rows, ["name"], "value")) == values(
        expected
    )


def test_splits_only_groups_above_row_limit(spark, configure):
    df = spark.range(7).selectExpr("id", "id < 4 AS crowded")
    configure({skew.MAX_GROUP_ROWS_KEY: "4"})
    assert skew.split_skewed_groups(df, ["crowded"]) == (df, None)
    configure({skew.MAX_GROUP_ROWS_KEY: "3"})
    non_skewed, skewed = skew.split_skewed_groups(df, ["crowded"])
    assert (values(non_skewed, "id"), values(skewed, "id")) == ([4, 5, 6], [0, 1, 2, 3])
