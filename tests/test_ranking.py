"""Tests comparing distributed rankings with Spark's built-in window functions over whole groups."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from failwatch.operators import ranking
from failwatch.queries.catalog import QUERIES
from failwatch.sources import scratch
from tests.builders import make_df
from tests.comparing import assert_same_rows, plan_of


@pytest.fixture
def written(monkeypatch):
    """Capture the input and materialized DataFrames of every `scratch.materialize` call."""
    calls, materialize = [], scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df: calls.append((df, materialize(df))) or calls[-1][1],
    )
    return calls


def pair_with_builtin_rankings(metric, group_columns):
    group_window = Window.partitionBy(*group_columns)
    value_window = group_window.orderBy(F.desc_nulls_last(metric))
    tiebreak_window = group_window.orderBy(
        F.desc_nulls_last(metric), F.asc_nulls_last("key")
    )
    cumulative_pct = F.try_divide(
        F.sum(metric).over(value_window) * 100.0, F.sum(metric).over(group_window)
    )
    return [
        (ranking.position(metric), F.row_number().over(tiebreak_window).cast("long")),
        (ranking.rank(metric), F.rank().over(value_window).cast("long")),
        (
            ranking.percent_rank(metric),
            F.percent_rank().over(group_window.orderBy(F.asc_nulls_last(metric))),
        ),
        (
            ranking.cumulative_percent(metric),
            F.when(F.isnotnull(metric), cumulative_pct),
        ),
        *(
            (
                ranking.ntile(metric, num_buckets),
                F.ntile(num_buckets).over(tiebreak_window).cast("long"),
            )
            for num_buckets in (4, 7)
        ),
    ]


@pytest.mark.parametrize(
    "figures, within", [(["tied"], []), (["tied", "varied", "constant"], ["group"])]
)
def test_ranks_match_builtins_when_ties_and_nulls_span_partitions(
    spark, configure, many_tasks, written, figures, within
):
    configure("spark.sql.shuffle.partitions", "24")
    rng, num_rows = random.Random(1), 600
    df = make_df(
        spark,
        key=[None, *range(1, num_rows)],
        group=[
            "alone",
            "few",
            "few",
            "few",
            *rng.choices(["large", "large", None], k=num_rows - 4),
        ],
        tied=[None, *rng.choices([None, -3, 0, 5, 5, 5, 8], k=num_rows - 1)],
        varied=rng.choices(range(300), k=num_rows),
        constant=[1] * num_rows,
    )
    pairs = [
        pair
        for metric in figures
        for pair in pair_with_builtin_rankings(metric, within)
    ]
    distributed_ranks, builtin_ranks = (
        {f"c{i}": column for i, column in enumerate(columns)} for columns in zip(*pairs)
    )
    assert_same_rows(
        ranking.with_ranks(df, distributed_ranks, figures, ["key"], within),
        df.withColumns(builtin_ranks),
    )

    partitioned = written[0][1].toArrow().to_pandas()
    assert partitioned.groupby("_slice").size().max() < len(partitioned) / 12
    assert (
        partitioned.groupby([*within, "_figure", "_value"])["_slice"].nunique().max()
        > 3
    )


@pytest.mark.parametrize(
    "name",
    ["counterparty_risk_matrix", "counterparty_efficiency", "fail_concentration"],
)
def test_ranking_avoids_single_partition_shuffle(spark, small_dir, written, name):
    result = QUERIES[name](spark, small_dir)
    plans = "".join(map(plan_of, [result, *(df for df, _ in written)]))
    assert "Window" in plans and "SinglePartition" not in plans
