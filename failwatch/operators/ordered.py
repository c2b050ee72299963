"""Exact order statistics for groups of any size, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions import exact, windows
from failwatch.operators.keyed import null_safe_join
from failwatch.sources import scratch

_BANDS_PER_LOG_UNIT = 32


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, places: int
) -> DataFrame:
    """Compute the interpolated ``median`` of each group with non-null values, as an exact decimal.

    The input is scanned once to count the occurrences of each value per group. A histogram of these counts over
    logarithmic bands locates the one or two bands that contain the median, and only their values are sorted.
    """
    value = F.col(column)
    row_count = F.col("count")
    rows_before = F.col("before")
    band = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    value_counts = scratch.materialize(
        df.filter(value.isNotNull()).groupBy(*keys, value).count()
    ).withColumn("band", band)
    contains_median = (rows_before * 2 <= F.col("all")) & (
        (rows_before + row_count) * 2 >= F.col("all")
    )

    band_window = Window.partitionBy(*keys).orderBy("band")
    band_position_columns = {
        "before": F.sum(row_count).over(windows.cumulative_frame(band_window))
        - row_count,
        "all": F.sum(row_count).over(windows.unbounded_frame(band_window)),
    }
    histogram = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum(row_count).alias("count"))
        .withColumns(band_position_columns)
    )
    median_bands = scratch.materialize(
        histogram.filter(contains_median).drop(row_count)
    )

    value_window = windows.cumulative_frame(
        Window.partitionBy(*keys, "band").orderBy(value)
    )
    middle_values_sum = exact.to_minor_units(
        F.min(value), places
    ) + exact.to_minor_units(F.max(value), places)
    return (
        null_safe_join(value_counts, median_bands, [*keys, "band"], "inner")
        .withColumn(
            "before", rows_before + F.sum(row_count).over(value_window) - row_count
        )
        .filter(contains_median)
        .groupBy(*keys)
        .agg(
            (middle_values_sum * exact.decimal_literal(0.5 / 10**places)).alias(
                "median"
            )
        )
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``position`` in its group, and ``running_<amount>`` and ``total_<amount>`` for every amount.

    ``order`` must be unique within a group. The rows are range-partitioned into evenly sized slices and materialized
    so that retries see the same boundaries. Each slice computes its own cumulative sums, offset by the totals of the
    preceding slices.
    """
    partitioned = scratch.materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    increments = {
        "position": F.lit(1),
        **{f"running_{amount}": F.col(amount) for amount in amounts},
    }

    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_totals = partitioned.groupBy(*keys, "_slice").agg(
        *(F.sum(expr).alias(name) for name, expr in increments.items())
    )
    offsets = slice_totals.select(
        *keys,
        "_slice",
        *(
            (
                F.sum(name).over(windows.cumulative_frame(offset_window)) - F.col(name)
            ).alias(name)
            for name in increments
        ),
        *(
            F.sum(f"running_{amount}")
            .over(windows.unbounded_frame(offset_window))
            .alias(f"total_{amount}")
            for amount in amounts
        ),
    )

    slice_window = windows.cumulative_frame(
        Window.partitionBy(*keys, "_slice").orderBy(*order)
    )
    return (
        null_safe_join(
            partitioned, scratch.materialize(offsets), [*keys, "_slice"], "inner"
        )
        .repartitionById(len(partitioned.inputFiles()), "_slice")
        .withColumns(
            {
                name: F.col(name) + F.sum(expr).over(slice_window)
                for name, expr in increments.items()
            }
        )
        .drop("_slice")
    )
