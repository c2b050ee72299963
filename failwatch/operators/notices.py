"""Trade-level fail notices: latest revisions, deadlines, backlog and enrichment to the master schema."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.functions import measures, rules
from failwatch.functions.calendar import TradingCalendar
from failwatch.operators.keyed import latest_per_key
from failwatch.operators.regimes import with_regime
from failwatch.operators.streaks import PAIR_DAY_KEY, fail_streaks
from failwatch.schemas import MASTER
from failwatch.sources import scratch

_SECONDS_PER_DAY = 86_400


def get_latest_revisions(notices: DataFrame) -> DataFrame:
    """Deduplicate notices, keeping the highest revision. The other operators in this module expect this as input."""
    return latest_per_key(notices, ["notice_id"], ["revision"])


def enrich_notices(
    notices: DataFrame,
    securities: DataFrame,
    counterparties: DataFrame,
    regimes: DataFrame,
    calendar: TradingCalendar,
    strict_streaks: bool = False,
) -> DataFrame:
    """Enrich notices to the 20-column master schema. Invalid notices and those missing reference data are kept.

    A streak continues while any counterparty fails the security. With ``strict_streaks``, it continues only while
    the notice's own counterparty does.
    """
    quantity = F.col("quantity_failed")
    streak = F.col("pair_streak" if strict_streaks else "ticker_reset_streak")
    source_columns = [name for name in notices.columns if name in MASTER.names]
    notices = scratch.materialize(notices.select("notice_id", *source_columns))
    streaks = fail_streaks(notices, calendar).select(*PAIR_DAY_KEY, streak)
    enriched = (
        notices.join(streaks, list(PAIR_DAY_KEY), "left")
        .join(
            securities.select("ticker", "sector", "market_cap_tier"), "ticker", "left"
        )
        .join(counterparties, "counterparty_id", "left")
    )
    derived_columns = {
        "asset_class": rules.asset_class(F.col("sector")),
        "fail_value_usd": rules.fail_value(),
        "fail_rate_pct": rules.fail_rate_pct(quantity, F.col("daily_volume_shares")),
        "days_failed_consecutive": streak,
        "slo_breach": rules.slo_breach(F.col("settlement_lag_days")),
        "threshold_flag": rules.threshold_flag(streak, quantity),
        "regime_base_mult": F.col("base_mult"),
        "is_post_t1": rules.is_post_t1(F.col("settlement_date")),
    }
    return (
        with_regime(enriched, regimes)
        .withColumns(derived_columns)
        .select("notice_id", *MASTER.names)
    )


def closeout_deadlines(notices: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Compute each trade's mandatory close-out date and whether it was met. Close-out is due at that day's open."""
    trade_date = F.col("trade_date")
    deadline = F.col("deadline_date")
    delivery = F.col("delivery_date")
    date_columns = {
        "deadline_date": calendar.days_after(trade_date, F.col("allowed_days")),
        "delivery_date": calendar.days_after(
            trade_date, F.when(rules.has_valid_lag(), F.col("settlement_lag_days"))
        ),
    }
    status = (
        F.when(delivery < deadline, "met")
        .when(delivery >= deadline, "missed")
        .otherwise("unknown")
    )
    return (
        notices.withColumn("allowed_days", rules.closeout_days(F.col("side")))
        .withColumns(date_columns)
        .select(
            "notice_id",
            trade_date,
            "allowed_days",
            deadline,
            delivery,
            status.alias("status"),
        )
    )


def open_notice_actions(
    notices: DataFrame, calendar: TradingCalendar, as_of: date | None = None
) -> DataFrame:
    """List each undelivered trade with its age, the trading days left until close-out, and the required action.

    Ages are computed at ``as_of``, which defaults to the latest settlement date. The default ignores notices that
    have invalid amounts or were reported before their own settlement date.
    """
    due_when_reported = (
        F.unix_date("settlement_date")
        <= F.unix_seconds("reported_at") / _SECONDS_PER_DAY
    )
    as_of = (
        as_of
        or notices.filter(rules.has_valid_amounts() & due_when_reported)
        .agg(F.max("settlement_date"))
        .first()[0]
    )
    as_of_date = F.lit(as_of).cast("date")
    trade_date = F.col("trade_date")
    age = F.col("age_days")
    days_left = F.col("days_left")
    action = (
        F.when(days_left <= 0, "close out")
        .when(days_left.isNull(), "complete the notice")
        .when(age >= rules.BREACH_LAG - 1, "escalate")
        .when(age > rules.MIN_LAG, "monitor")
        .otherwise("wait")
    )
    return (
        notices.filter(
            rules.has_valid_amounts() & F.col("settlement_lag_days").isNull()
        )
        .withColumn(
            "age_days", calendar.index_of(as_of_date) - calendar.index_of(trade_date)
        )
        .withColumn("days_left", rules.closeout_days(F.col("side")) - age)
        .withColumns(
            {
                "fail_value_usd": rules.fail_value(),
                "as_of": as_of_date,
                "action": action,
            }
        )
        .select(
            "notice_id",
            "ticker",
            "counterparty_id",
            "fail_value_usd",
            trade_date,
            "as_of",
            age,
            days_left,
            "action",
        )
    )


def open_backlog(notices: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Aggregate undelivered trades per counterparty and trading day, counting those that have aged into Red status.

    A notice is open from its settlement date until the day before delivery, so it explodes to at most nine rows.
    """
    age = F.col("age")
    open_days = (
        notices.filter(rules.is_valid() & (F.col("settlement_lag_days") > 1))
        .dropna(subset=["trade_date", "settlement_date", "counterparty_id"])
        .withColumn("traded", calendar.index_of(F.col("trade_date")))
        .withColumn(
            "age", F.explode(F.sequence(F.lit(1), F.col("settlement_lag_days") - 1))
        )
        .withColumn("open_date", calendar.date_of(F.col("traded") + age))
        .filter(F.col("open_date") >= F.col("settlement_date"))
    )
    return open_days.groupBy("open_date", "counterparty_id").agg(
        measures.records().alias("open_fails"),
        F.sum("quantity_failed").alias("open_shares"),
        measures.market_value_total().cast("double").alias("open_value"),
        F.count_if(age >= rules.BREACH_LAG).alias("aged_fails"),
        F.max(age).alias("max_age"),
    )
