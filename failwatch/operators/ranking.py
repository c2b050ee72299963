"""Distributed rank, percent rank, ntile and cumulative percent that avoid sorting a whole group in a single task.

``with_ranks`` ranks rows by one or more metrics, descending with nulls last. The other public functions build the
column expressions to pass to it.

Rows are range-partitioned into evenly sized slices by metric and then by key, so even a very large tie is spread across
tasks. Each slice is ranked locally. Only the first and last row of each slice are then compared across slices, which
gives the slice's row offset and the global bounds of the two ties that may cross its boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions import exact, measures, windows
from failwatch.functions.reshape import stack
from failwatch.operators.keyed import null_safe_join
from failwatch.sources import scratch


def with_ranks(
    rows: DataFrame,
    columns: Mapping[str, Column],
    metrics: Sequence[str],
    keys: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``columns`` built from this module's ranking expressions over ``metrics``, which must share a data type.

    Rows are ranked per ``within`` group, and ``keys`` must be unique within each group. Null is a valid group value.
    """
    group_keys = [*within, "_figure"]
    unpivoted_df = rows.select(
        "*", stack("_figure", {name: {"_value": F.col(name)} for name in metrics})
    )
    local_ranks_df = scratch.materialize(
        _rank_within_slices(unpivoted_df, group_keys, keys)
    )
    with_offsets_df = null_safe_join(
        local_ranks_df,
        scratch.materialize(_compute_slice_offsets(local_ranks_df, group_keys)),
        [*group_keys, "_slice"],
        "inner",
    )
    if len(metrics) == 1:
        ranked_df = with_offsets_df.withColumn(
            _rank_stats_name(metrics[0]), _global_rank_stats()
        )
    else:
        stats_per_metric = (
            F.max(F.when(F.col("_figure") == name, _global_rank_stats())).alias(
                _rank_stats_name(name)
            )
            for name in metrics
        )
        ranked_df = with_offsets_df.groupBy(*rows.columns).agg(*stats_per_metric)
    return ranked_df.select(
        *rows.columns, *(column.alias(name) for name, column in columns.items())
    )


def position(metric: str) -> Column:
    """Return the 1-based row number. Ties are broken by key, ascending with nulls last."""
    return _rank_stats_field(metric, "position")


def rank(metric: str) -> Column:
    """Return the rank, where 1 is the largest value. Ties share a rank and leave a gap."""
    return _rank_stats_field(metric, "first")


def ntile(metric: str, num_buckets: int) -> Column:
    """Return the row's 1-based bucket among ``num_buckets`` of near-equal size. Larger buckets come first."""
    row_index = position(metric) - 1
    row_count = _rank_stats_field(metric, "rows")
    base_size = F.call_function("div", row_count, F.lit(num_buckets))
    num_large_buckets = row_count % num_buckets
    large_bucket_index = F.when(
        row_index < num_large_buckets * (base_size + 1),
        F.call_function("div", row_index, base_size + 1),
    )
    return (
        large_bucket_index.otherwise(
            F.call_function("div", row_index - num_large_buckets, base_size)
        )
        + 1
    )


def percent_rank(metric: str) -> Column:
    """Return the fraction of other rows with a smaller value, or 0 for a single-row group. Null counts as largest here."""
    return _count_smaller(metric) / _percent_rank_denominator(metric)


def weighted_percent_rank(
    weights: Mapping[str, float], scale: int, base: float = 0
) -> Column:
    """Return ``base`` plus the weighted sum of several metrics' percent ranks, rounded exactly to ``scale`` decimals.

    The percent ranks share a denominator, so the weights are applied to integer counts and only one division is needed.
    """
    denominator = _percent_rank_denominator(next(iter(weights)))
    weighted_counts = (
        _count_smaller(metric) * exact.decimal_literal(weight)
        for metric, weight in weights.items()
    )
    return exact.round_ratio(
        sum(weighted_counts, denominator * exact.decimal_literal(base)),
        denominator,
        scale,
    )


def total(metric: str) -> Column:
    """Return the sum of the metric over the group."""
    return _rank_stats_field(metric, "total")


def cumulative_percent(metric: str) -> Column:
    """Return the percentage of the group total contributed by rows whose value is at least the current row's."""
    return measures.percent(_rank_stats_field(metric, "running"), total(metric))


def _rank_stats_name(metric: str) -> str:
    return f"_standing_{metric}"


def _rank_stats_field(metric: str, field_name: str) -> Column:
    return F.col(_rank_stats_name(metric))[field_name]


def _count_smaller(metric: str) -> Column:
    return _rank_stats_field(metric, "known") - F.when(F.isnull(metric), 0).otherwise(
        _rank_stats_field(metric, "last")
    )


def _percent_rank_denominator(metric: str) -> Column:
    return F.greatest(_rank_stats_field(metric, "rows") - 1, F.lit(1))


def _rank_within_slices(
    df: DataFrame, group_keys: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add each row's slice-local row number, the first and last position of its tie, and the running sum including ties."""
    sort_order = F.desc_nulls_last("_value"), *windows.asc_nulls_last(*keys)
    slice_window = Window.partitionBy(*group_keys, "_slice")
    value_window = slice_window.orderBy(sort_order[0])
    partitioned_df = df.repartitionByRange(*group_keys, *sort_order).withColumn(
        "_slice", F.spark_partition_id()
    )
    return partitioned_df.withColumn(
        "_position", F.row_number().over(slice_window.orderBy(*sort_order))
    ).withColumns(
        {
            "_first": F.rank().over(value_window),
            "_last": F.count("*").over(value_window),
            "_running": F.sum("_value").over(value_window),
            "_size": F.count("*").over(windows.unbounded_frame(value_window)),
        }
    )


def _compute_slice_offsets(
    local_ranks_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute each slice's row and sum offsets, the global bounds of its boundary ties, and its group's totals."""
    is_last = F.col("_position") == F.col("_size")
    slice_size, slice_sum = (
        F.when(is_last, F.col(name)) for name in ("_size", "_running")
    )
    non_null_count = F.when(
        is_last & F.isnull("_value"), F.col("_first") - 1
    ).otherwise(slice_size)
    group_window = Window.partitionBy(*group_keys).orderBy("_slice")
    tie_window = Window.partitionBy(*group_keys, "_value")
    preceding_frame = group_window.rangeBetween(Window.unboundedPreceding, -1)
    full_frame = windows.unbounded_frame(group_window)
    totals = {
        "_before": F.zeroifnull(F.sum(slice_size).over(preceding_frame)),
        "_amount_before": F.zeroifnull(F.sum(slice_sum).over(preceding_frame)),
        "_rows": F.sum(slice_size).over(full_frame),
        "_known": F.sum(non_null_count).over(full_frame),
        "_total": F.sum(slice_sum).over(full_frame),
    }
    tie_bounds = {
        "_opening": F.min(F.col("_before") + F.col("_first")).over(tie_window),
        "_closing": F.max(F.col("_before") + F.col("_last")).over(tie_window),
    }
    boundary_rows_df = (
        local_ranks_df.filter((F.col("_position") == 1) | is_last)
        .withColumns(totals)
        .withColumns(tie_bounds)
    )
    boundary_tie_bounds = F.min("_opening").alias("_opening"), F.max("_closing").alias(
        "_closing"
    )
    return boundary_rows_df.groupBy(*group_keys, "_slice").agg(
        *boundary_tie_bounds, *(F.max(name).alias(name) for name in totals)
    )


def _global_rank_stats() -> Column:
    offset = F.col("_before")
    tie_end_in_slice = F.col("_before") + F.col("_last")
    tie_end = F.when(F.col("_last") == F.col("_size"), F.col("_closing")).otherwise(
        tie_end_in_slice
    )
    return F.struct(
        (offset + F.col("_position")).alias("position"),
        F.when(F.col("_first") == 1, F.col("_opening"))
        .otherwise(offset + F.col("_first"))
        .alias("first"),
        tie_end.alias("last"),
        (
            F.col("_amount_before")
            + F.col("_running")
            + (tie_end - tie_end_in_slice) * F.col("_value")
        ).alias("running"),
        *(F.col(f"_{name}").alias(name) for name in ("rows", "known", "total")),
    )
