"""Test SARIMA models against a reference recursion, simulated processes and holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from failwatch.forecasting import models, sarima, series
from failwatch.functions.calendar import TradingCalendar
from failwatch.queries import forecasts
from failwatch.queries.inputs import read_clean
from failwatch.sources.tables import read_calendar
from tests.builders import make_clean_fails, make_fail, make_df, values, weekday

KEYS = ["name"]
TRUE_COEFFICIENTS = (0.4, 0.6, -0.8, -0.2)


def predict_next_difference(differences, errors, coefficients):
    """Return the expected next difference, using the fully expanded SARIMA equation."""
    ar, seasonal_ar, ma, seasonal_ma = coefficients
    w = [0.0] * 6 + differences[-6:]
    e = [0.0] * 6 + errors[-6:]
    autoregressive = ar * w[-1] + seasonal_ar * w[-5] - ar * seasonal_ar * w[-6]
    return autoregressive + ma * e[-1] + seasonal_ma * e[-5] + ma * seasonal_ma * e[-6]


def simulate_series(num_points, seed):
    differences, errors = [], []
    for error in np.random.default_rng(seed).normal(size=num_points):
        differences.append(
            predict_next_difference(differences, errors, TRUE_COEFFICIENTS) + error
        )
        errors.append(error)
    return 50 + np.cumsum(differences)


def make_series_df(spark, **series_by_name):
    points = [
        (name, weekday(day), float(value))
        for name in series_by_name
        for day, value in enumerate(series_by_name[name])
    ]
    return make_df(
        spark, **dict(zip(("name", "settlement_date", "value"), zip(*reversed(points))))
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def is_plausible_forecast(history, forecast_pdf):
    half_width = (forecast_pdf.upper - forecast_pdf.forecast).to_numpy()
    np.testing.assert_allclose(forecast_pdf.forecast - forecast_pdf.lower, half_width)
    in_range = min(history[-60:]) <= forecast_pdf.forecast.mean() <= max(history[-60:])
    return (
        in_range
        and 0.5 <= half_width[0] / np.std(np.diff(history), ddof=1) <= 2
        and half_width[-1] >= half_width[0]
    )


def test_fit_and_forecast_match_model_equation():
    history = simulate_series(80, seed=1)
    [fit] = sarima.fit_batch([history], horizon=12, max_iterations=200)
    differences, errors = [], []
    for difference in np.diff(history):
        errors.append(
            difference - predict_next_difference(differences, errors, fit.coefficients)
        )
        differences.append(difference)
    assert fit.sse == pytest.approx(np.sum(np.square(errors)))
    np.testing.assert_allclose(fit.fitted, history[1:] - errors)
    for _ in range(12):
        differences.append(
            predict_next_difference(differences, errors, fit.coefficients)
        )
        errors.append(0.0)
    np.testing.assert_allclose(fit.forecast, history[-1] + np.cumsum(differences[-12:]))


def test_known_coefficients_are_recovered(spark):
    models_df = models.fit_models(
        make_series_df(spark, known=simulate_series(5000, seed=2)), KEYS
    )
    np.testing.assert_allclose(
        models_df.select(*sarima.COEFFICIENTS).first(), TRUE_COEFFICIENTS, atol=0.06
    )


def test_prediction_intervals_cover_90_percent_of_holdout(spark):
    series_df = make_series_df(
        spark, **{f"s{seed}": simulate_series(300, seed) for seed in range(150)}
    )
    assert 0.86 < np.mean(values(models.backtest(series_df, KEYS), "covered")) < 0.94


def test_single_and_batched_fits_are_identical():
    history = simulate_series(45, seed=3)
    [single_fit] = sarima.fit_batch([history], 30, 200)
    _, batched_fit, _ = sarima.fit_batch(
        [simulate_series(400, seed=4), history, simulate_series(31, seed=5) * 1e9],
        30,
        200,
    )
    assert all(
        np.array_equal(value, getattr(batched_fit, name))
        for name, value in vars(single_fit).items()
    )


def test_skipped_and_failed_fits_do_not_affect_other_series(spark):
    edge_cases = {
        "short": simulate_series(29, seed=6),
        "flat": [2.0] * 50,
        "overflowing": simulate_series(40, seed=7) * 1e300,
        "just long enough": simulate_series(30, seed=8),
        "last step only": [0.0] * 39 + [1.0],
        "straight line": range(40),
        "zigzag": [0.0, 1.0] * 20,
    }
    forecast_pdf = to_pandas(
        models.get_forecasts(
            models.fit_models(make_series_df(spark, **edge_cases), KEYS), KEYS
        )
    )
    unfitted_statuses = {"short": "skipped", "flat": "skipped", "overflowing": "failed"}
    assert (
        forecast_pdf.groupby("name").status.first().to_dict()
        == dict.fromkeys(edge_cases, "ok") | unfitted_statuses
    )
    assert (forecast_pdf.groupby("name").size() == 30).all()
    assert (
        np.isfinite(forecast_pdf[["forecast", "lower", "upper"]]).all(axis=1)
        == (forecast_pdf.status == "ok")
    ).all()


def test_forecast_dates_are_weekdays_unless_calendar_is_given(spark):
    models_df = models.fit_models(make_series_df(spark, a=[1, 2, 3]), KEYS, horizon=4)
    assert values(models.get_forecasts(models_df, KEYS), "forecast_date") == [
        weekday(day) for day in (3, 4, 5, 6)
    ]
    holiday_forecast_df = models.get_forecasts(
        models_df, KEYS, calendar=TradingCalendar([weekday(4)])
    )
    assert values(holiday_forecast_df, "forecast_date") == [
        weekday(day) for day in (3, 5, 6, 7)
    ]


def test_mape_excludes_first_point_and_zeros(spark):
    accuracy_df = models.with_accuracy(
        models.fit_models(make_series_df(spark, a=[1, 2, 0, -4], b=[5]), KEYS)
    )
    expected = [("a", 2, None, 75.0), ("b", 0, None, None)]
    assert (
        values(accuracy_df, "name", "scored_points", "mape", "naive_mape") == expected
    )


def test_holdout_does_not_leak_into_forecast(spark):
    train = list(simulate_series(60, seed=9))
    series_df = make_series_df(
        spark,
        a=train + [0] * 30,
        b=train + [99] * 30,
        flat=[3] * 89 + [4],
        short=train + [0] * 29,
    )
    backtests = dict(
        list(
            to_pandas(models.backtest(series_df, KEYS))
            .sort_values("step")
            .groupby("name")
        )
    )
    assert set(backtests) == {"a", "b", "flat"}
    assert list(backtests["a"].forecast) == list(backtests["b"].forecast)
    assert set(backtests["flat"].forecast) == {3} and list(
        backtests["flat"].covered
    ) == [True] * 29 + [False]


def test_failed_fit_returns_null_forecasts(spark):
    backtest_df = models.backtest(
        make_series_df(spark, overflowing=[1e300, -1e300] * 45), KEYS
    )
    assert (
        values(backtest_df, "forecast", "lower", "upper", "covered")
        == [(None,) * 4] * 30
    )


def test_volume_series_fills_missing_trading_days_with_zero(spark):
    events = [("A", 0), ("A", 0), ("A", 1), ("B", 3), (None, 9)]
    fails_df = make_clean_fails(
        spark,
        [
            make_fail(counterparty_type=counterparty_type, settlement_date=weekday(day))
            for counterparty_type, day in events
        ],
    )
    volumes_df = series.build_volume_series(fails_df, TradingCalendar([weekday(1)]))
    assert [row[2] for row in values(volumes_df, *volumes_df.columns)] == [
        2,
        0,
        0,
        0,
        0,
        1,
    ]


def test_period_end_effects_use_last_trading_days(spark):
    june_july_df = make_series_df(spark, a=[10] * 17 + [15] * 3 + [10] * 20 + [11] * 3)
    effects_df = series.compute_period_end_effects(
        june_july_df, KEYS, TradingCalendar()
    )
    expected = [("month end", 3, 10), ("ordinary", 37, 0), ("quarter end", 3, 50)]
    assert values(effects_df, "day_kind", "days", "uplift_pct") == expected


def test_level_shifts_detect_step_change_and_break_ties_by_earliest_date(spark):
    bump = [0.1] * 21 + [0.7] * 9 + [0.1] * 21
    series_df = make_series_df(
        spark, step=[1] * 27 + [3] * 23, flat=[0.1] * 45, bump=bump, few=range(39)
    )
    shifts_df = series.detect_level_shifts(series_df, KEYS)
    assert values(shifts_df, "name", "break_date") == [
        ("bump", weekday(21)),
        ("flat", weekday(20)),
        ("step", weekday(27)),
    ]
    assert set(values(shifts_df, "pre_t1_mean", "t1_welch_t")) == {(None, None)}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def histories(spark, data_dir):
    series_pdf = to_pandas(forecasts.fail_rate_series(spark, data_dir)).sort_values(
        "position"
    )
    return {
        key: group.avg_fail_rate_pct.to_numpy()
        for key, group in series_pdf.groupby(list(series.SERIES_KEY))
    }


def test_rate_forecasts_are_plausible(spark, data_dir, histories):
    portfolio_pdf = to_pandas(
        forecasts.forecast_portfolio_fail_rate(spark, data_dir)
    ).sort_values("step")
    assert (
        is_plausible_forecast(histories["portfolio", "ALL"], portfolio_pdf)
        and portfolio_pdf.mape.nunique() == 1
    )
    forecast_pdf = to_pandas(forecasts.forecast_fail_rate(spark, data_dir)).sort_values(
        "step"
    )
    assert len(forecast_pdf) == 30 * (len(histories) - 1)
    fitted_groups = forecast_pdf[forecast_pdf.status == "ok"].groupby(
        list(series.SERIES_KEY)
    )
    assert (
        np.mean(
            [
                is_plausible_forecast(histories[key], group)
                for key, group in fitted_groups
            ]
        )
        >= 0.9
    )


def test_outlook_appends_forecast_to_recent_history(spark, data_dir, histories):
    outlook_pdf = to_pandas(forecasts.forecast_outlook(spark, data_dir)).sort_values(
        "point_date"
    )
    for key, group in outlook_pdf.groupby(list(series.SERIES_KEY)):
        assert list(group.actual[:-30]) == list(histories[key][-90:])
        assert set(group.kind[-30:]) == {"forecast"} and is_plausible_forecast(
            histories[key], group[-30:]
        )


def test_volume_forecasts_are_plausible(spark, data_dir):
    volumes_df = series.build_volume_series(
        read_clean(spark, data_dir), read_calendar(spark, data_dir)
    )
    counts_by_type = (
        to_pandas(volumes_df)
        .sort_values("settlement_date")
        .groupby("counterparty_type")
        .value
    )
    forecast_pdf = to_pandas(
        forecasts.forecast_fail_volume(spark, data_dir)
    ).sort_values("step")
    for counterparty_type, group in forecast_pdf.groupby("counterparty_type"):
        history = counts_by_type.get_group(counterparty_type).to_numpy()
        assert is_plausible_forecast(history, group) and np.allclose(
            group.recent_mean, history[-60:].mean()
        )


def test_ticker_models_outperform_naive_baselines(spark, medium_dir):
    mape_pdf = to_pandas(forecasts.forecast_mape(spark, medium_dir))
    assert 0.6 < (mape_pdf.mape / mape_pdf.naive_mape).median() < 0.98
    backtest_pdf = to_pandas(forecasts.forecast_backtest(spark, medium_dir))
    mae = (
        backtest_pdf[["forecast", "naive"]]
        .sub(backtest_pdf.actual, axis=0)
        .abs()
        .mean()
    )
    assert (
        0.5 < mae.forecast / mae.naive < 0.98
        and 0.8 < backtest_pdf.covered.mean() < 0.98
    )


def test_stored_coefficients_fit_better_than_exponential_smoothing(
    spark, data_dir, histories
):
    for model in forecasts.fit_seasonal_model(spark, data_dir).collect():
        history = pd.Series(histories["ticker", model.ticker])
        assert model.points == len(history) and (model.status == "ok") == (
            len(history) >= 30
        )
        if model.status == "ok":
            smoothing_errors = (
                history - history.ewm(alpha=0.5, adjust=False).mean().shift()
            )
            assert model.sse <= (smoothing_errors**2).sum() and model.iterations <= 200
