"""Business rules and thresholds for settlement fails."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from failwatch.functions import exact

# First day of T+1 settlement.
T1_START = date(2024, 5, 28)

# Settlement lags in trading days: the valid range, and the smallest lag that breaches the SLO.
MIN_LAG = 1
MAX_LAG = 10
BREACH_LAG = 4

# Severity bands, most severe first, and the minimum USD value of each.
SEVERITIES = ("Critical", "High", "Medium", "Low")
CRITICAL_VALUE = 10_000_000
HIGH_VALUE = 1_000_000
MEDIUM_VALUE = 100_000

# A threshold event is a large, persistent fail; it is escalated when it persists twice as long.
THRESHOLD_SHARES = 10_000
THRESHOLD_PCT_OF_OUTSTANDING = 0.5
THRESHOLD_DAYS = 5
ESCALATION_DAYS = 10

# Close-out deadline for a failed sale, in trading days after the trade.
CLOSEOUT_DAYS = {"short": 4, "long": 6}

# Published industry fail rates in percent, for centrally netted (CNS) trades and all other trades.
BENCHMARKS = {"CNS": 2.12, "non-CNS": 3.31}
BENCHMARK_PCT = BENCHMARKS["CNS"]

# Typical upper bounds on the daily fail rate of funds and other securities, in percent of traded volume.
USUAL_FUND_RATE_PCT = 6
USUAL_EQUITY_RATE_PCT = 2

# Target percentage of fails that settle before the breach lag, and the alert threshold.
COMPLIANCE_TARGET_PCT = 95
COMPLIANCE_ALERT_PCT = 90

# Sectors that are treated as their own asset class.
FUND_SECTORS = ("ETF", "Bond ETF")

# Share counts up to this size cannot overflow a long in the fail rate calculation.
_MAX_ORDINARY_SHARES = 10**12


def has_valid_amounts() -> Column:
    """Check that quantity and price are both positive."""
    return (F.col("quantity_failed") > 0) & (F.col("price_usd") > 0)


def has_valid_lag() -> Column:
    """Check that the settlement lag is within the valid range."""
    return F.col("settlement_lag_days").between(MIN_LAG, MAX_LAG)


def is_valid() -> Column:
    """Check that a row is valid for analysis. Missing inputs can yield null, which filters treat as false."""
    return has_valid_amounts() & has_valid_lag()


def slo_status(lag: Column) -> Column:
    """Return Green for next-day delivery, Yellow below the breach lag, and Red otherwise."""
    return (
        F.when(lag <= MIN_LAG, "Green")
        .when(lag < BREACH_LAG, "Yellow")
        .otherwise("Red")
    )


def slo_breach(lag: Column) -> Column:
    """Return 1 at or above the breach lag, and 0 below it."""
    return (lag >= BREACH_LAG).cast("int")


def fail_severity(value: Column) -> Column:
    """Map a USD value to its severity band. Null maps to Low."""
    return (
        F.when(value >= CRITICAL_VALUE, "Critical")
        .when(value >= HIGH_VALUE, "High")
        .when(value >= MEDIUM_VALUE, "Medium")
        .otherwise("Low")
    )


def is_post_t1(day: Column) -> Column:
    """Return 1 on or after the start of T+1 settlement, and 0 before it."""
    return (day >= F.lit(T1_START)).cast("int")


def fail_value() -> Column:
    """Return failed quantity times price, rounded to the cent."""
    return exact.market_value(F.col("quantity_failed"), F.col("price_usd"))


def traded_shares(volume: Column) -> Column:
    """Return the fail rate denominator: the volume clamped to at least one share, or null for a null volume."""
    return F.when(volume < 1, 1).otherwise(volume)


def fail_rate_pct(quantity: Column, volume: Column) -> Column:
    """Return failed shares as a percentage of daily volume, rounded to four decimals."""
    divisor = traded_shares(volume)
    fits_in_long = quantity.between(-_MAX_ORDINARY_SHARES, _MAX_ORDINARY_SHARES) & (
        volume <= _MAX_ORDINARY_SHARES
    )
    long_rate = exact.round_small_ratio(quantity * 100, divisor, exact.RATE_PLACES)
    decimal_rate = exact.round_ratio(
        quantity * exact.decimal_literal(100), divisor, exact.RATE_PLACES
    )
    return F.when(fits_in_long, long_rate).otherwise(decimal_rate)


def threshold_flag(
    streak: Column,
    quantity: Column,
    min_days: int = THRESHOLD_DAYS,
    min_shares: int = THRESHOLD_SHARES,
) -> Column:
    """Return 1 if a fail meets both the duration and size thresholds, otherwise 0, including for null inputs."""
    return F.when((streak >= min_days) & (quantity >= min_shares), 1).otherwise(0)


def asset_class(sector: Column) -> Column:
    """Map a sector to its asset class: fund sectors are unchanged, and all others get an Equity suffix."""
    return F.when(sector.isin(*FUND_SECTORS), sector).otherwise(
        F.concat(sector, F.lit(" Equity"))
    )


def closeout_days(side: Column) -> Column:
    """Return the trading days allowed to close out a sale, or null if its side is neither long nor short."""
    normalized_side = F.lower(F.trim(side))
    return F.coalesce(
        *(F.when(normalized_side == name, days) for name, days in CLOSEOUT_DAYS.items())
    )


def compliance_status(compliant_count: Column, record_count: Column) -> Column:
    """Classify the compliance rate against the target and alert thresholds, cross-multiplying to avoid division."""
    return (
        F.when(compliant_count * 100 >= record_count * COMPLIANCE_TARGET_PCT, "ok")
        .when(compliant_count * 100 < record_count * COMPLIANCE_ALERT_PCT, "alert")
        .otherwise("off_target")
    )
