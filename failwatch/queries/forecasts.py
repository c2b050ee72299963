"""Time series and forecasting queries for fail rates and volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failwatch.forecasting import models, series
from failwatch.forecasting.series import SERIES_KEY
from failwatch.functions import windows
from failwatch.plans import modelling
from failwatch.queries.inputs import read_clean
from failwatch.sources import scratch
from failwatch.sources.tables import read_calendar
from failwatch.sources.warehouse import Warehouse

_TICKER_KEY = ["ticker"]


def fail_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mean fail rate of the portfolio and of every ticker, sector and counterparty."""
    position = windows.position(F.asc("settlement_date"), within=SERIES_KEY).alias(
        "position"
    )
    rates = series.build_rate_series(read_clean(spark, data_dir))
    return rates.select(
        *SERIES_KEY,
        "settlement_date",
        position,
        "records",
        F.col("value").alias("avg_fail_rate_pct")
    )


def fail_rate_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each series' strongest level shift, and test whether its mean changed under T+1 settlement."""
    return series.detect_level_shifts(
        series.build_rate_series(read_clean(spark, data_dir))
    )


def forecast_portfolio_fail_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the portfolio fail rate forecast for the next 30 weekdays, with a 90% prediction interval."""
    return modelling.forecast_portfolio(
        Warehouse.temporary(spark), read_clean(spark, data_dir)
    )


def fit_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weekly seasonal model per ticker and write the coefficients."""
    fits = models.fit_models(_ticker_series(spark, data_dir), _TICKER_KEY)
    return Warehouse.temporary(spark).replace(
        "ticker_models", models.coefficients(fits, _TICKER_KEY)
    )


def forecast_fail_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fail rate of every ticker, sector and counterparty for the next 30 weekdays."""
    rates = series.build_rate_series(
        read_clean(spark, data_dir), ["ticker", "sector", "counterparty"]
    )
    return models.get_forecasts(models.fit_models(rates, SERIES_KEY), SERIES_KEY)


def forecast_fail_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast fail counts per counterparty type for the next 30 trading days, for staff planning."""
    calendar = read_calendar(spark, data_dir)
    keys = ["counterparty_type"]
    fits = models.fit_models(
        series.build_volume_series(read_clean(spark, data_dir), calendar, *keys), keys
    )
    forecasts = models.get_forecasts(
        models.with_recent_mean(fits), keys, ["recent_mean"], calendar
    )
    return forecasts.select(
        *keys,
        "step",
        "forecast_date",
        "status",
        "recent_mean",
        "forecast",
        "lower",
        "upper"
    )


def period_end_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the month-end and quarter-end increase in fails per counterparty type, for staff planning."""
    calendar = read_calendar(spark, data_dir)
    keys = ["counterparty_type"]
    volumes = series.build_volume_series(read_clean(spark, data_dir), calendar, *keys)
    return series.compute_period_end_effects(volumes, keys, calendar)


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker model's in-sample MAPE with a naive previous-value baseline."""
    fits = models.with_accuracy(
        models.fit_models(_ticker_series(spark, data_dir), _TICKER_KEY)
    )
    return fits.select(
        *_TICKER_KEY, "points", "status", "scored_points", "mape", "naive_mape"
    )


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent actual and fitted rates followed by the forecast, for the portfolio and each sector."""
    rates = series.build_rate_series(
        read_clean(spark, data_dir), ["portfolio", "sector"]
    )
    return models.build_outlook(
        scratch.materialize(models.fit_models(rates, SERIES_KEY)), SERIES_KEY
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each ticker's last 30 observations to measure out-of-sample error over the full forecast horizon."""
    return models.backtest(_ticker_series(spark, data_dir), _TICKER_KEY)


def _ticker_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.build_rate_series(
        read_clean(spark, data_dir), _TICKER_KEY
    ).withColumnRenamed("series_key", "ticker")
