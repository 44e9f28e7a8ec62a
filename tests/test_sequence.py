"""Exact order statistics checked against sorting the distinct values in Python."""

import pytest

from brightlake.operators.sequence import value_at_position, values_at_positions


def test_positions_match_sorted_distinct_values(spark):
    raw = [None, 5, 5, -3, 10**4, 7, 7, 7, 0, None, 42, -3, 8, 10**4 - 1]
    df = spark.createDataFrame([(v,) for v in raw], "v bigint")
    distinct = sorted({v for v in raw if v is not None})
    n = len(distinct)
    everything = values_at_positions(df, "v", lambda k: list(range(1, k + 1)))
    assert everything == distinct
    # A tiny collect cap forces the histogram narrowing for every position.
    narrowed = values_at_positions(df, "v", lambda k: [1, (k + 1) // 2, k], max_collect=2, buckets=16)
    assert narrowed == [distinct[0], distinct[(n + 1) // 2 - 1], distinct[-1]]
    assert value_at_position(df, "v", 3, max_collect=1, buckets=16) == distinct[2]


def test_position_outside_range_fails(spark):
    df = spark.createDataFrame([(1,), (None,)], "v bigint")
    with pytest.raises(ValueError):
        values_at_positions(df, "v", lambda k: [k + 1])
    with pytest.raises(ValueError):
        value_at_position(df.where("v IS NULL"), "v", 1)
