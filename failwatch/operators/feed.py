"""Analyses of the public, market-wide feed, which has no counterparty, settlement lag or fail reason columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions import exact, measures, rules, windows
from failwatch.functions.calendar import WEEKDAYS, TradingCalendar
from failwatch.operators.streaks import run_start_index
from failwatch.sources import scratch

TICKER_DAY_KEY = ["ticker", "settlement_date"]


def daily_report(feed: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate per date: record counts, value and severity of records with valid amounts, and any ``extra_aggs``."""
    is_valid = rules.has_valid_amounts()
    with_values = (
        feed.filter(F.col("settlement_date").isNotNull())
        .withColumn("fail_value_usd", F.when(is_valid, rules.fail_value()))
        .withColumn(
            "fail_severity",
            F.when(is_valid, rules.fail_severity(F.col("fail_value_usd"))),
        )
    )
    daily = with_values.groupBy("settlement_date").agg(
        measures.records().alias("records"),
        F.count_if(is_valid).alias("valid_records"),
        F.count_distinct(F.when(is_valid, F.col("ticker"))).alias("tickers_with_fails"),
        F.sum(F.when(is_valid, F.col("quantity_failed")).otherwise(0)).alias(
            "total_shares_failed"
        ),
        F.zeroifnull(measures.value_total()).alias("total_fail_value"),
        *(
            measures.severity_count(severity).alias(f"{severity.lower()}_fails")
            for severity in rules.SEVERITIES
        ),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    running_total = F.sum("total_fail_value").over(
        windows.cumulative_frame(Window.orderBy("settlement_date"))
    )
    daily = daily.withColumns(
        {
            "total_fail_value": F.col("total_fail_value").cast("double"),
            "is_post_t1": rules.is_post_t1(F.col("settlement_date")),
            "running_fail_value": running_total.cast("double"),
        }
    )
    return daily.select(*daily.drop(*extra_aggs).columns, *extra_aggs)


def daily_report_with_checks(records: DataFrame) -> DataFrame:
    """Build the daily report with load quality checks: overlapping archives, duplicates, price range and date gaps."""
    daily = daily_report(
        records,
        archives=F.count_distinct("archive_name"),
        repeated_records=F.count("cusip") - F.count_distinct("cusip"),
        min_price=F.min("price_usd"),
        max_price=F.max("price_usd"),
    )
    day = F.col("settlement_date")
    gap_days = WEEKDAYS.index_of(F.date_sub(day, 1)) - F.lag(
        WEEKDAYS.index_of(day)
    ).over(Window.orderBy(day))
    return daily.withColumn("skipped_weekdays", F.zeroifnull(gap_days))


def load_checks(daily: DataFrame) -> DataFrame:
    """Summarize the checks from ``daily_report_with_checks`` in a single row."""
    totals = (
        F.sum(name).alias(name)
        for name in ("records", "valid_records", "repeated_records", "skipped_weekdays")
    )
    return daily.agg(
        F.min("settlement_date").alias("first_date"),
        F.max("settlement_date").alias("last_date"),
        *totals,
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def fail_rates(feed: DataFrame, volumes: DataFrame, securities: DataFrame) -> DataFrame:
    """Return each security's daily fail value, severity, sector and fail rate relative to its traded volume."""
    daily_fails = (
        _filter_positive_quantity(feed)
        .filter(rules.has_valid_amounts())
        .groupBy(*TICKER_DAY_KEY)
        .agg(
            F.sum("quantity_failed").alias("shares_failed"),
            measures.market_value_total().alias("value"),
        )
    )
    daily_volumes = (
        volumes.withColumnRenamed("market_date", "settlement_date")
        .groupBy(*TICKER_DAY_KEY)
        .agg(F.max("daily_volume_shares").alias("daily_volume_shares"))
    )
    enriched = daily_fails.join(daily_volumes, TICKER_DAY_KEY, "left").join(
        securities.select("ticker", "sector"), "ticker", "left"
    )
    return enriched.select(
        *TICKER_DAY_KEY,
        "sector",
        "shares_failed",
        F.col("value").cast("double").alias("fail_value_usd"),
        rules.fail_severity(F.col("value")).alias("fail_severity"),
        "daily_volume_shares",
        rules.fail_rate_pct(F.col("shares_failed"), F.col("daily_volume_shares")).alias(
            "fail_rate_pct"
        ),
    )


def trading_day_shares(feed: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Compute ``shares_failed`` per security for each trading day with fails. Also supports streaming DataFrames."""
    on_trading_days = _filter_positive_quantity(feed).filter(
        calendar.is_open(F.col("settlement_date"))
    )
    return on_trading_days.groupBy(*TICKER_DAY_KEY).agg(
        F.sum("quantity_failed").alias("shares_failed")
    )


def ticker_streaks(feed: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find each security's runs of consecutive trading days with fails. Open runs reach the feed's last day."""
    day = F.col("settlement_date")
    shares = F.col("shares_failed")
    last_day = (
        _filter_positive_quantity(feed)
        .filter(calendar.is_open(day))
        .select(F.max(day))
        .scalar()
    )
    is_peak = shares == F.max(shares).over(Window.partitionBy("ticker", "start_index"))
    return (
        _with_run_start_index(trading_day_shares(feed, calendar), calendar)
        .withColumn("peak_date", F.when(is_peak, day))
        .groupBy("ticker", "start_index")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            measures.records().alias("days"),
            F.max(shares).alias("peak_shares"),
            F.min("peak_date").alias("peak_date"),
        )
        .drop("start_index")
        .withColumn("is_open", F.col("last_date") == last_day)
    )


def threshold_alerts(
    large_fails: DataFrame,
    calendar: TradingCalendar,
    previous_alerts: DataFrame | None = None,
    alert_days: int = rules.THRESHOLD_DAYS,
    escalation_days: int = rules.ESCALATION_DAYS,
) -> DataFrame:
    """Find runs of large fails that last at least ``alert_days``, with their alert and escalation dates.

    ``large_fails`` is the output of ``trading_day_shares``, filtered to large quantities. ``previous_alerts`` are
    treated as date intervals, so new days can extend or merge them without rereading the days they cover.
    """
    day = F.col("settlement_date")
    first_date = F.col("first_date")
    run_length = F.col("days")
    peak_shares = F.col("shares_failed").alias("peak_shares")
    intervals = large_fails.select(
        "ticker", day.alias("first_date"), day.alias("last_date"), peak_shares
    )
    if previous_alerts is not None:
        intervals = intervals.unionByName(previous_alerts.select(*intervals.columns))

    ticker_window = Window.partitionBy("ticker").orderBy(first_date)
    prev_end_index = F.max("last_index").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        intervals.withColumn("last_index", calendar.index_of(F.col("last_date")))
        .withColumn(
            "opens_run",
            prev_end_index.isNull()
            | (calendar.index_of(first_date) > prev_end_index + 1),
        )
        .withColumn(
            "first_date",
            F.max(F.when(F.col("opens_run"), first_date)).over(ticker_window),
        )
        .groupBy("ticker", first_date)
        .agg(
            F.max("last_date").alias("last_date"),
            (F.max("last_index") - calendar.index_of(first_date) + 1).alias("days"),
            F.max("peak_shares").alias("peak_shares"),
        )
    )
    escalation_date = F.when(
        run_length >= escalation_days,
        calendar.days_after(first_date, F.lit(escalation_days - 1)),
    )
    return runs.filter(run_length >= alert_days).select(
        "ticker",
        first_date,
        "last_date",
        run_length,
        calendar.days_after(first_date, F.lit(alert_days - 1)).alias("alert_date"),
        escalation_date.alias("escalation_date"),
        "peak_shares",
    )


def threshold_securities(
    feed: DataFrame,
    securities: DataFrame,
    calendar: TradingCalendar,
    days: int = rules.THRESHOLD_DAYS,
    shares: int = rules.THRESHOLD_SHARES,
    pct_of_outstanding: float = rules.THRESHOLD_PCT_OF_OUTSTANDING,
) -> DataFrame:
    """Build the daily threshold list using all criteria: failed shares, percent of outstanding and consecutive days."""
    qualifying = _qualifying_days(
        feed, securities, calendar, shares, pct_of_outstanding
    )
    return qualifying.filter(F.col("qualifying_days") >= days).select(
        *TICKER_DAY_KEY,
        "shares_failed",
        measures.percent(F.col("shares_failed"), F.col("shares_outstanding")).alias(
            "pct_of_outstanding"
        ),
        "qualifying_days",
        calendar.date_of(F.col("start_index") + (days - 1)).alias("listed_since"),
    )


def threshold_warnings(
    feed: DataFrame,
    securities: DataFrame,
    calendar: TradingCalendar,
    days: int = rules.THRESHOLD_DAYS,
    shares: int = rules.THRESHOLD_SHARES,
    pct_of_outstanding: float = rules.THRESHOLD_PCT_OF_OUTSTANDING,
) -> DataFrame:
    """Return the qualifying days before a security would enter ``threshold_securities``, with the projected date.

    ``was_listed`` is the run's outcome, and is null until the feed reaches the listing date. ``precedents`` counts the
    warnings with the same ``qualifying_days`` whose listing date is on or before the row's date, and
    ``listing_chance`` is the fraction of those that were listed, so it has no look-ahead bias.
    """
    day = F.col("settlement_date")
    streak = F.col("qualifying_days")
    listing_date = F.col("listing_date")
    last_day = feed.filter(calendar.is_open(day)).select(F.max(day)).scalar()
    warnings = scratch.materialize(
        _qualifying_days(feed, securities, calendar, shares, pct_of_outstanding)
        .withColumn(
            "run_days", F.max(streak).over(Window.partitionBy("ticker", "start_index"))
        )
        .filter(streak < days)
        .withColumn("listing_date", calendar.date_of(F.col("start_index") + (days - 1)))
        .withColumn(
            "was_listed", F.when(listing_date <= last_day, F.col("run_days") >= days)
        )
        .select(*TICKER_DAY_KEY, "shares_failed", streak, listing_date, "was_listed")
    )
    # Each warning adds a lookup row on its own date and an outcome row on its listing date.
    # Aggregating per date limits each window partition to one row per day.
    outcomes = warnings.select(
        streak, listing_date.alias("settlement_date"), "was_listed"
    )
    timeline = outcomes.unionByName(
        warnings.select(streak, day), allowMissingColumns=True
    ).groupBy(streak, day)
    cumulative_window = windows.cumulative_frame(
        Window.partitionBy(streak).orderBy(day)
    )
    precedents, listings = (
        F.sum(count_fn("was_listed")).over(cumulative_window)
        for count_fn in (F.count, F.count_if)
    )
    listing_stats = timeline.agg(
        precedents.alias("precedents"),
        F.try_divide(listings, precedents).alias("listing_chance"),
    )
    scored = warnings.join(
        scratch.materialize(listing_stats), ["qualifying_days", "settlement_date"]
    )
    return scored.select(*warnings.columns, "precedents", "listing_chance")


def threshold_exposure(clean: DataFrame, threshold_list: DataFrame) -> DataFrame:
    """Aggregate each counterparty's fails during each ``threshold_securities`` listing, and count unflagged records.

    Fails are pre-aggregated per day so that a hot ticker does not skew the join with the threshold list.
    """
    listing_key = ["ticker", "listed_since"]
    day = F.col("settlement_date")
    shares = F.col("book_shares")
    listing_window = Window.partitionBy(*listing_key)
    listing_aggs = F.max(day).over(listing_window).alias("listed_until"), F.sum(
        "shares_failed"
    ).over(listing_window).alias("market_shares")
    listed_days = scratch.materialize(
        threshold_list.select(*listing_key, day, *listing_aggs)
    )

    # Collect the date bounds as literals so the filter can be pushed down to the scan of the book.
    in_range = day.between(*listed_days.agg(F.min(day), F.max(day)).first())
    daily_book = (
        clean.filter(in_range)
        .groupBy(*TICKER_DAY_KEY, "counterparty_id")
        .agg(
            measures.records().alias("records"),
            F.sum("quantity_failed").alias("book_shares"),
            measures.value_total().alias("fail_value"),
            F.count_if(~F.col("threshold_flag").eqNullSafe(1)).alias(
                "unflagged_records"
            ),
        )
    )
    contributors = daily_book.join(listed_days, TICKER_DAY_KEY).groupBy(
        *listing_key, "counterparty_id", "listed_until"
    )
    return contributors.agg(
        F.sum("records").alias("records"),
        measures.records().alias("fail_days"),
        F.sum(shares).alias("book_shares"),
        F.sum("fail_value").cast("double").alias("fail_value"),
        F.sum("unflagged_records").alias("unflagged_records"),
        measures.percent(F.sum(shares), F.max("market_shares")).alias(
            "market_share_pct"
        ),
    ).withColumn(
        "contributor_rank", windows.rank_descending("book_shares", within=listing_key)
    )


def reconcile_book(clean: DataFrame, feed: DataFrame) -> DataFrame:
    """Reconcile the firm's failed shares with the market-wide total, per security and day in the feed's date range."""
    day = F.col("settlement_date")
    quantity = F.col("quantity_failed")
    feed_fails = _filter_positive_quantity(feed).select(
        *TICKER_DAY_KEY, quantity.alias("feed_shares")
    )
    # Collect the date bounds as literals so the filter can be pushed down to the scan of the book.
    in_range = day.between(*feed_fails.agg(F.min(day), F.max(day)).first())
    book_fails = (
        _filter_positive_quantity(clean)
        .filter(in_range)
        .select(*TICKER_DAY_KEY, quantity.alias("book_shares"))
    )

    book_total = F.zeroifnull(F.sum("book_shares"))
    feed_total = F.zeroifnull(F.sum("feed_shares"))
    status = (
        F.when(feed_total == 0, "book_only")
        .when(book_total == 0, "feed_only")
        .when(book_total > feed_total, "book_exceeds")
        .otherwise("covered")
    )
    combined = book_fails.unionByName(feed_fails, allowMissingColumns=True)
    return combined.groupBy(*TICKER_DAY_KEY).agg(
        book_total.alias("book_shares"),
        feed_total.alias("feed_shares"),
        status.alias("status"),
        measures.percent(book_total, feed_total).alias("book_share_pct"),
    )


def _qualifying_days(
    feed: DataFrame,
    securities: DataFrame,
    calendar: TradingCalendar,
    shares: int,
    pct_of_outstanding: float,
) -> DataFrame:
    """Return the days on which a security's fails meet both size thresholds, with a running consecutive-day count."""
    shares_failed = F.col("shares_failed")
    outstanding = F.col("shares_outstanding")
    is_material = shares_failed * exact.decimal_literal(
        100
    ) >= outstanding * exact.decimal_literal(pct_of_outstanding)
    qualifying = (
        trading_day_shares(feed, calendar)
        .filter(shares_failed >= shares)
        .join(
            securities.filter(outstanding > 0).select("ticker", outstanding), "ticker"
        )
        .filter(is_material)
    )
    return _with_run_start_index(qualifying, calendar).withColumn(
        "qualifying_days", F.col("day_index") - F.col("start_index") + 1
    )


def _filter_positive_quantity(fails: DataFrame) -> DataFrame:
    return fails.filter(F.col("quantity_failed") > 0).dropna(subset=TICKER_DAY_KEY)


def _with_run_start_index(daily: DataFrame, calendar: TradingCalendar) -> DataFrame:
    indexed = daily.withColumn("day_index", calendar.index_of(F.col("settlement_date")))
    return indexed.withColumn("start_index", run_start_index(["ticker"]))
