"""Fit one seasonal model per time series in parallel, and derive forecasts and accuracy reports.

Input rows contain the series keys, ``settlement_date`` and ``value``. Each series is collected into a single row, whose
size is bounded by the date range because a series has one point per date.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from failwatch.forecasting import sarima
from failwatch.functions import rules
from failwatch.functions.calendar import WEEKDAYS, TradingCalendar
from failwatch.schemas import DOUBLE, INT, TEXT, layout

HORIZON = 30
CONFIDENCE = 0.9
MIN_POINTS = 30
MAX_ITERATIONS = 200

_FIT_BATCH_SIZE = 256
_FIT_SCHEMA = layout(
    status=TEXT,
    **dict.fromkeys(sarima.COEFFICIENTS, DOUBLE),
    sse=DOUBLE,
    iterations=INT,
    **dict.fromkeys(("fitted", "forecasts", "standard_errors"), ArrayType(DOUBLE)),
)


def fit_models(
    series_df: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit each series and return one row with its ``dates``, ``values``, ``status``, coefficients and predictions.

    Constant or short series are marked ``skipped`` and non-finite fits ``failed``. Neither affects the other series.
    """
    return _fit_collected_series(
        _collect_series(series_df, keys), horizon, max_iterations
    )


def coefficients(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each model's coefficients and fit diagnostics."""
    return models_df.select(
        *keys,
        _point_count().alias("points"),
        "status",
        *sarima.COEFFICIENTS,
        "sse",
        "iterations",
    )


def get_forecasts(
    models_df: DataFrame,
    keys: Sequence[str],
    extra_cols: Sequence[str] = (),
    calendar: TradingCalendar = WEEKDAYS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return one row per model and forecast step, with ``extra_cols`` appended. Unfitted models have null forecasts.

    Forecast dates are the trading days after each series' last date. The default calendar includes every weekday.
    """
    origin = F.element_at("dates", -1).alias("origin")
    origins_df = models_df.select(
        *keys, *extra_cols, "status", origin, "forecasts", "standard_errors"
    )
    steps_df = _explode_arrays(
        origins_df, "step", forecast="forecasts", standard_error="standard_errors"
    )
    forecast_date = calendar.days_after(F.col("origin"), F.col("step")).alias(
        "forecast_date"
    )
    return steps_df.select(
        *keys,
        "step",
        forecast_date,
        "status",
        "forecast",
        *_prediction_interval(confidence),
        *extra_cols,
    )


def get_fitted_values(
    models_df: DataFrame, keys: Sequence[str], last_n: int | None = None
) -> DataFrame:
    """Return actual values and one-step-ahead predictions, optionally for only the ``last_n`` points of each series."""
    arrays_df = models_df.select(
        *keys, _point_count().alias("points"), "dates", "values", "fitted"
    )
    points_df = _explode_arrays(
        arrays_df, "position", point_date="dates", actual="values", fitted="fitted"
    )
    if last_n is not None:
        points_df = points_df.where(F.col("position") > F.col("points") - last_n)
    return points_df.select(*keys, "point_date", "actual", "fitted")


def with_accuracy(models_df: DataFrame) -> DataFrame:
    """Add the in-sample mean absolute percentage error (MAPE) of the model and of a naive previous-value baseline.

    The first point is excluded because it has no prediction, and zeros because their percentage error is undefined.
    """
    values = F.col("values")
    scored_indices = F.array_compact(
        F.transform(values, lambda actual, i: F.when((i > 0) & (actual != 0), i))
    )

    def compute_mape(predictions: Column, lag: int) -> Column:
        def add_error(acc: Column, i: Column) -> Column:
            return acc + F.abs((values[i] - predictions[i - lag]) / values[i]) * 100

        return F.try_divide(
            F.aggregate("scored", F.lit(0.0), add_error), F.size("scored")
        )

    metrics = {
        "points": _point_count(),
        "scored_points": F.size("scored").cast("long"),
        "mape": compute_mape(F.col("fitted"), 0),
        "naive_mape": compute_mape(values, 1),
    }
    return (
        models_df.withColumn("scored", scored_indices)
        .withColumns(metrics)
        .drop("scored")
    )


def with_recent_mean(models_df: DataFrame, last_n: int = 60) -> DataFrame:
    """Add the mean of the ``last_n`` points of each series as a baseline for its forecast."""
    recent_values = F.slice(F.reverse("values"), 1, last_n)
    total = F.aggregate(recent_values, F.lit(0.0), lambda acc, x: acc + x)
    return models_df.withColumn("recent_mean", total / F.size(recent_values))


def build_outlook(
    models_df: DataFrame, keys: Sequence[str], history_points: int = 90
) -> DataFrame:
    """Union each fitted series' recent actual and fitted values with its forecast. Scans ``models_df`` twice."""
    fitted_df = models_df.where(F.col("status") == "ok")
    history_df = get_fitted_values(fitted_df, keys, history_points).withColumn(
        "kind", F.lit("history")
    )
    forecast_df = get_forecasts(fitted_df, keys).withColumns(
        {"point_date": F.col("forecast_date"), "kind": F.lit("forecast")}
    )
    is_post_t1 = rules.is_post_t1(F.col("point_date")).alias("is_post_t1")
    return history_df.unionByName(forecast_df, allowMissingColumns=True).select(
        *keys,
        "point_date",
        "kind",
        is_post_t1,
        "actual",
        "fitted",
        "forecast",
        "lower",
        "upper",
    )


def backtest(
    series_df: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON,
    min_training_points: int = 60,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Hold out the last ``horizon`` points of each sufficiently long series and forecast them from the earlier points.

    Constant training data yields a constant forecast. A failed fit yields a null forecast, interval and ``covered``.
    """
    train_size = F.size("values") - horizon
    split_df = (
        _collect_series(series_df, keys)
        .where(train_size >= max(min_training_points, MIN_POINTS))
        .select(
            *keys,
            F.slice("values", 1, train_size).alias("values"),
            F.slice("dates", -horizon, horizon).alias("held_dates"),
            F.slice("values", -horizon, horizon).alias("held_values"),
            F.element_at("values", train_size).alias("naive"),
        )
    )
    steps_df = _explode_arrays(
        _fit_collected_series(split_df, horizon, MAX_ITERATIONS),
        "step",
        settlement_date="held_dates",
        actual="held_values",
        forecast="forecasts",
        standard_error="standard_errors",
    )
    for name, fallback in (("forecast", F.col("naive")), ("standard_error", 0.0)):
        steps_df = steps_df.withColumn(
            name, F.when(F.col("status") == "skipped", fallback).otherwise(F.col(name))
        )
    results_df = steps_df.select(
        *keys,
        "step",
        "settlement_date",
        "actual",
        "naive",
        "forecast",
        *_prediction_interval(confidence),
    )
    return results_df.withColumn(
        "covered", F.col("actual").between(F.col("lower"), F.col("upper"))
    )


def _point_count() -> Column:
    return F.size("values").cast("long")


def _prediction_interval(confidence: float) -> tuple[Column, Column]:
    margin = F.col("standard_error") * NormalDist().inv_cdf((1 + confidence) / 2)
    return (F.col("forecast") - margin).alias("lower"), (
        F.col("forecast") + margin
    ).alias("upper")


def _explode_arrays(df: DataFrame, index_col: str, **array_cols: str) -> DataFrame:
    """Explode parallel arrays into one row per element, with a 1-based index in ``index_col``."""
    zipped = F.arrays_zip(
        *(F.col(array_col).alias(name) for name, array_col in array_cols.items())
    )
    other_cols = [name for name in df.columns if name not in array_cols.values()]
    exploded_df = df.select(*other_cols, F.posexplode(zipped).alias("place", "element"))
    return exploded_df.select(
        *other_cols, (F.col("place") + 1).alias(index_col), "element.*"
    )


def _collect_series(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    points = F.sort_array(F.collect_list(F.struct("settlement_date", "value")))
    collected_df = (
        series_df.groupBy(*keys).agg(points.alias("points")).where(F.size("points") > 0)
    )
    return collected_df.select(
        *keys,
        F.col("points.settlement_date").alias("dates"),
        F.col("points.value").alias("values"),
    )


def _fit_collected_series(
    collected_df: DataFrame, horizon: int, max_iterations: int
) -> DataFrame:
    fit_fn = partial(
        _fit_batches,
        schema=to_arrow_schema(_FIT_SCHEMA),
        horizon=horizon,
        max_iterations=max_iterations,
    )
    return collected_df.mapInArrow(
        fit_fn, StructType([*collected_df.schema, *_FIT_SCHEMA])
    )


def _fit_batches(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    horizon: int,
    max_iterations: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        series = [
            values.values.to_numpy(zero_copy_only=False) for values in batch["values"]
        ]
        results = [_unfitted_result("skipped", values, horizon) for values in series]
        eligible_indices = [
            i
            for i, values in enumerate(series)
            if len(values) >= MIN_POINTS and np.ptp(values) != 0
        ]
        # Batch series of similar length together to minimize padding overhead.
        eligible_indices.sort(key=lambda i: len(series[i]))
        for start in range(0, len(eligible_indices), _FIT_BATCH_SIZE):
            batch_indices = eligible_indices[start : start + _FIT_BATCH_SIZE]
            with np.errstate(all="ignore"):
                fits = sarima.fit_batch(
                    [series[i] for i in batch_indices], horizon, max_iterations
                )
            for i, fit in zip(batch_indices, fits):
                results[i] = (
                    _fitted_result(fit)
                    if np.isfinite(fit.sse)
                    else _unfitted_result("failed", series[i], horizon)
                )
        result_batch = pa.RecordBatch.from_pylist(results, schema)
        yield pa.record_batch(
            batch.columns + result_batch.columns,
            names=batch.schema.names + schema.names,
        )


def _fitted_result(fit: sarima.FitResult) -> dict:
    return {
        "status": "ok",
        **dict(zip(sarima.COEFFICIENTS, fit.coefficients)),
        "sse": fit.sse,
        "iterations": fit.iterations,
        "fitted": [None, *fit.fitted.tolist()],
        "forecasts": fit.forecast.tolist(),
        "standard_errors": fit.standard_error.tolist(),
    }


def _unfitted_result(status: str, values: np.ndarray, horizon: int) -> dict:
    nulls = [None] * horizon
    return {
        "status": status,
        "fitted": [None] * len(values),
        "forecasts": nulls,
        "standard_errors": nulls,
    }
