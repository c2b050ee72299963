"""Window helpers for ordering, ranking and trends over small partitions of aggregated rows. Nulls always sort last.

Use ``operators.ranking`` to rank partitions that may be large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from failwatch.functions import measures

ANOMALY_ZSCORE_THRESHOLD = 2.0

_FLOAT_TOLERANCE = 1e-12


def asc_nulls_last(*col_names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in col_names]


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame from the first row of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_frame(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a frame of at most ``num_rows`` rows, ending at the current row."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over the entire partition. It shares a single sort with the other frames of ``window``."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def position(*order: Column, within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number within each partition."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("long")


def rank_descending(metric_col: str, within: Sequence[str] = ()) -> Column:
    """Rank rows by a metric, largest first. Ties share a rank and leave a gap."""
    return (
        F.rank()
        .over(Window.partitionBy(*within).orderBy(F.desc_nulls_last(metric_col)))
        .cast("long")
    )


def percent_of_total(metric_col: str, within: Sequence[str] = ()) -> Column:
    """Return a count or exact sum as a percentage of its partition total, to two decimals; null if the total is 0."""
    return measures.rounded_percent(
        F.col(metric_col), F.sum(metric_col).over(Window.partitionBy(*within))
    )


def zscore(metric: Column, window: WindowSpec) -> Column:
    """Return the z-score over the entire partition; null if the sample standard deviation is zero or undefined."""
    full_frame = unbounded_frame(window)
    return F.try_divide(
        metric - F.avg(metric).over(full_frame), F.stddev_samp(metric).over(full_frame)
    )


def is_anomaly(score: Column, threshold: float = ANOMALY_ZSCORE_THRESHOLD) -> Column:
    """Check whether a z-score is strictly above the threshold; false for a null score."""
    return F.coalesce(score > threshold + _FLOAT_TOLERANCE, F.lit(False))
