"""Aggregate expressions over cleaned fail records, shared by several reports. All support map-side partial aggregation.

Functions with a ``resolve_total`` argument give the same result on the output of ``compute_subtotals`` as on the
fail records themselves; see ``source``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failwatch.functions import exact, rules

MILLION = 10**6
BILLION = 10**9

TotalResolver = Callable[[str], Column]

_DECIMAL_PLACES = {
    "value": exact.MONEY_PLACES,
    "breached_value": exact.MONEY_PLACES,
    "rates": exact.RATE_PLACES,
}


def of_fails(name: str) -> Column:
    """Return the named unrounded total over fail records. Report metrics are derived from these totals."""
    aggregations = {
        "records": records,
        "value": value_total,
        "breached_value": breached_value_total,
        "rates": rate_total,
        "rated": rate_count,
        "shares": lambda: F.sum("quantity_failed"),
        "lag_days": lambda: F.sum("settlement_lag_days"),
        "breaches": lambda: F.sum("slo_breach"),
        "labelled": lambda: F.count("slo_breach"),
        "critical": lambda: severity_count("Critical"),
        "longest_streak": lambda: F.max("days_failed_consecutive"),
    }
    return aggregations[name]()


def of_subtotals(name: str) -> Column:
    """Roll up the named total from ``compute_subtotals`` output, with the same value and type as ``of_fails``."""
    total = F.max(name) if name == "longest_streak" else F.sum(name)
    return (
        total.cast(f"decimal(26,{_DECIMAL_PLACES[name]})")
        if name in _DECIMAL_PLACES
        else total
    )


def compute_subtotals(
    clean_df: DataFrame, keys: Sequence[str], total_names: Sequence[str]
) -> DataFrame:
    """Pre-aggregate the named totals by ``keys``, so that reports can roll them up by any subset of the keys."""
    return clean_df.groupBy(*keys).agg(
        *(of_fails(name).alias(name) for name in total_names)
    )


def source(
    clean_df: DataFrame, subtotals_df: DataFrame | None
) -> tuple[DataFrame, TotalResolver]:
    """Return a report's input DataFrame and its total resolver, using ``subtotals_df`` if given, else ``clean_df``."""
    return (
        (clean_df, of_fails) if subtotals_df is None else (subtotals_df, of_subtotals)
    )


def records() -> Column:
    """Count the rows."""
    return F.count(F.lit(1))


def value_total() -> Column:
    """Return the exact total fail value in USD."""
    return exact.total(F.col("fail_value_usd"), exact.MONEY_PLACES)


def breached_value_total() -> Column:
    """Return the exact total USD value of rows flagged as SLO breaches."""
    return exact.total(
        F.when(F.col("slo_breach") == 1, F.col("fail_value_usd")).otherwise(0.0),
        exact.MONEY_PLACES,
    )


def market_value_total() -> Column:
    """Return the exact total USD value from quantity and price, for rows without a precomputed value."""
    return exact.total(rules.fail_value(), exact.MONEY_PLACES)


def scaled_value(unit: int, resolve_total: TotalResolver = of_fails) -> Column:
    """Return the total USD value in millions or billions, rounded to two decimals."""
    return exact.round_ratio(resolve_total("value"), unit, 2)


def rate_total() -> Column:
    """Return the exact sum of the non-null fail rates."""
    return exact.total(F.col("fail_rate_pct"), exact.RATE_PLACES)


def rate_count() -> Column:
    """Count the non-null fail rates."""
    return F.count("fail_rate_pct")


def mean_rate() -> Column:
    """Return the unweighted mean fail rate."""
    return exact.mean(rate_total(), rate_count(), exact.RATE_PLACES)


def rounded_mean_rate(resolve_total: TotalResolver = of_fails) -> Column:
    """Return the unweighted mean fail rate, rounded to four decimals."""
    return exact.round_ratio(
        resolve_total("rates"), resolve_total("rated"), exact.RATE_PLACES
    )


def mean_lag(places: int, resolve_total: TotalResolver = of_fails) -> Column:
    """Return the mean settlement lag, rounded to ``places`` decimals."""
    return exact.round_ratio(
        resolve_total("lag_days"), resolve_total("records"), places
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return an unrounded percentage, or null when the denominator is zero."""
    return F.try_divide(numerator * 100.0, denominator)


def rounded_percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return an exactly rounded percentage, or null when the denominator is zero."""
    return exact.round_ratio(
        numerator * exact.decimal_literal(100), denominator, places
    )


def breach_pct_of_all(resolve_total: TotalResolver = of_fails) -> Column:
    """Return breaches as a percentage of all rows, including those with a null breach flag."""
    return rounded_percent(resolve_total("breaches"), resolve_total("records"))


def breach_pct_of_labelled(resolve_total: TotalResolver = of_fails) -> Column:
    """Return breaches as a percentage of rows with a non-null breach flag."""
    return rounded_percent(resolve_total("breaches"), resolve_total("labelled"))


def compliant_count() -> Column:
    """Count the rows that settled before the breach lag, regardless of their breach flag."""
    return F.count_if(F.col("settlement_lag_days") < rules.BREACH_LAG)


def severity_count(severity: str) -> Column:
    """Count the rows in the given severity band."""
    return F.count_if(F.col("fail_severity") == severity)
