"""Tests for medians and running totals that avoid sorting a whole group in a single task."""

import statistics
from decimal import Decimal
from itertools import accumulate

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from failwatch.operators.ordered import exact_median, with_running_totals
from tests.builders import make_df, values

UNITS = st.one_of(
    st.integers(-3, 3), st.integers(0, 400_000), st.integers(-(10**13), 10**13)
)


@given(st.lists(st.lists(UNITS, min_size=1, max_size=30), min_size=10))
@example([[5], [1, 2], [1, 1, 1, 900_000], [0, 10**12], [7] * 50, [-5, -1, 3, 4]])
def test_exact_median_matches_statistics_median(spark, groups):
    keys = [None, *range(1, len(groups))]
    df = make_df(
        spark,
        key=[key for key, group in zip(keys, groups) for _ in (*group, None)],
        rate=[
            None if units is None else units / 10**4
            for group in groups
            for units in (*group, None)
        ],
    )
    expected = {
        key: statistics.median(map(Decimal, group)) / 10**4
        for key, group in zip(keys, groups)
    }
    assert dict(exact_median(df, ["key"], "rate", 4).collect()) == expected


def test_running_totals_accumulate_across_partitions(spark, many_tasks):
    group_sizes = {"hot": 500, None: 40, "single": 1}
    keys = [key for key, size in group_sizes.items() for _ in range(size)]
    df = make_df(
        spark,
        key=keys,
        score=list(range(len(keys))),
        amount=[i % 7 for i in range(len(keys))],
    )
    totals = with_running_totals(df, ["key"], [F.desc("score")], ["amount"])
    for key in group_sizes:
        amounts = [i % 7 for i in reversed(range(len(keys))) if keys[i] == key]
        expected = [
            (position, running_total, sum(amounts))
            for position, running_total in enumerate(accumulate(amounts), 1)
        ]
        group_df = totals.filter(F.col("key").eqNullSafe(key))
        assert (
            values(group_df, "position", "running_amount", "total_amount") == expected
        )
