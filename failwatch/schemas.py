"""Schemas of the input tables. All columns are nullable."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def layout(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Master file. Expected grain: one row per settlement date, ticker and counterparty.
MASTER = layout(
    settlement_date=DATE,
    ticker=TEXT,
    sector=TEXT,
    market_cap_tier=TEXT,
    asset_class=TEXT,
    counterparty_id=TEXT,
    counterparty_type=TEXT,
    counterparty_size=TEXT,
    quantity_failed=LONG,
    price_usd=DOUBLE,
    fail_value_usd=DOUBLE,
    daily_volume_shares=LONG,
    fail_rate_pct=DOUBLE,
    days_failed_consecutive=INT,
    settlement_lag_days=INT,
    slo_breach=INT,
    threshold_flag=INT,
    fail_reason=TEXT,
    regime_base_mult=DOUBLE,
    is_post_t1=INT,
)
MASTER_KEY = ("settlement_date", "ticker", "counterparty_id")

# Public, market-wide feed. Expected grain: one row per settlement date and security.
FEED = layout(
    settlement_date=DATE,
    cusip=TEXT,
    ticker=TEXT,
    quantity_failed=LONG,
    description=TEXT,
    price_usd=DOUBLE,
)
FEED_KEY = ("settlement_date", "cusip")

# Trade-level fail notices. A higher revision supersedes a lower one.
NOTICES = layout(
    notice_id=LONG,
    revision=INT,
    reported_at=TimestampType(),
    trade_date=DATE,
    side=TEXT,
    settlement_date=DATE,
    ticker=TEXT,
    counterparty_id=TEXT,
    quantity_failed=LONG,
    price_usd=DOUBLE,
    daily_volume_shares=LONG,
    settlement_lag_days=INT,
    fail_reason=TEXT,
    remark=TEXT,
)

INPUT_TABLES = {
    "fail_events": MASTER,
    "master_csv_lines": layout(file_name=TEXT, line_no=LONG, line=TEXT),
    "fail_notices": NOTICES,
    "feed_fails": FEED,
    "feed_archives": layout(archive_name=TEXT, content=BinaryType()),
    "daily_volumes": layout(ticker=TEXT, market_date=DATE, daily_volume_shares=LONG),
    "securities": layout(
        ticker=TEXT,
        cusip=TEXT,
        description=TEXT,
        sector=TEXT,
        market_cap_tier=TEXT,
        shares_outstanding=LONG,
    ),
    "counterparties": layout(
        counterparty_id=TEXT, counterparty_type=TEXT, counterparty_size=TEXT
    ),
    "market_regimes": layout(valid_from=DATE, valid_to=DATE, base_mult=DOUBLE),
    "market_holidays": layout(holiday_date=DATE),
}
