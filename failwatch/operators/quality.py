"""Data quality checks for raw fails, clean fails and their source files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions import exact, measures, rules, windows
from failwatch.functions.calendar import WEEKDAYS, TradingCalendar, is_weekday
from failwatch.functions.reshape import stack
from failwatch.schemas import MASTER, MASTER_KEY
from failwatch.sources import master_files, scratch

SLO_STATUSES = ("Green", "Yellow", "Red")


def data_quality_audit(
    events_df: DataFrame, observed_df: DataFrame | None = None
) -> DataFrame:
    """Return a single-row profile of the raw fails. Use ``rejected_fails`` to account for every row dropped by cleaning.

    If ``observed_df`` supplies the already observed ``raw_metrics``, only the two ID columns are read.
    """
    id_counts = {
        "unique_tickers": F.count_distinct("ticker"),
        "unique_counterparties": F.count_distinct("counterparty_id"),
    }
    if observed_df is None:
        metrics_df = events_df.agg(*_alias_columns(raw_metrics() | id_counts))
    else:
        metrics_df = observed_df.withColumn(
            "ids", events_df.select(F.struct(*_alias_columns(id_counts))).scalar()
        ).select("*", "ids.*")
    error_columns = "null_quantity", "zero_or_neg_price", "invalid_lag"
    return metrics_df.select(
        "total_records",
        *id_counts,
        "unique_dates",
        *error_columns,
        "earliest_date",
        "latest_date",
    )


def raw_metrics() -> dict[str, Column]:
    """Return aggregate expressions that can be observed while writing the raw fails."""
    return coverage_metrics() | {
        "unique_dates": F.size(F.collect_set("settlement_date")).cast("long"),
        "null_quantity": F.count_if(F.col("quantity_failed").isNull()),
        "zero_or_neg_price": F.count_if(F.col("price_usd") <= 0),
        "invalid_lag": F.count_if(~rules.has_valid_lag()),
    }


def coverage_metrics() -> dict[str, Column]:
    """Return aggregate expressions for the row count, price range and date continuity of a load.

    ``skipped_weekdays`` counts the weekdays with no rows between the earliest and latest date. Collecting the distinct
    dates is safe because the calendar bounds their number.
    """
    settlement_date = F.col("settlement_date")
    weekdays_in_range = WEEKDAYS.index_of(F.max(settlement_date)) - WEEKDAYS.index_of(
        F.date_sub(F.min(settlement_date), 1)
    )
    return {
        "total_records": measures.records(),
        "min_price": F.min("price_usd"),
        "max_price": F.max("price_usd"),
        "earliest_date": F.min(settlement_date),
        "latest_date": F.max(settlement_date),
        "skipped_weekdays": F.coalesce(weekdays_in_range, F.lit(0))
        - F.size(F.collect_set(F.when(is_weekday(settlement_date), settlement_date))),
    }


def clean_metrics() -> dict[str, Column]:
    """Return aggregate expressions that can be observed while writing the clean fails."""
    metrics = {"clean_records": measures.records(), **_integrity_counts()}
    for status in SLO_STATUSES:
        has_status = F.col("slo_status") == status
        metrics[f"{status}_records"] = F.count_if(has_status)
        metrics[f"{status}_value"] = exact.total(
            F.when(has_status, F.col("fail_value_usd")), exact.MONEY_PLACES
        )
    return metrics


def load_control_totals(fails_df: DataFrame) -> DataFrame:
    """Compute control totals for reconciling a stored table with the master it was loaded from."""
    coverage = coverage_metrics()
    return fails_df.agg(
        measures.records().alias("row_count"),
        F.sum("quantity_failed").alias("total_shares_failed"),
        measures.value_total().cast("double").alias("total_fail_value"),
        *(
            coverage[name].alias(name)
            for name in ("min_price", "max_price", "earliest_date", "latest_date")
        ),
    )


def master_summary(master_df: DataFrame) -> DataFrame:
    """Compute control totals that the recipient of a master file can use to verify it. Invalid rows are included."""
    return master_df.agg(
        measures.records().alias("records"),
        F.min("settlement_date").alias("earliest_date"),
        F.max("settlement_date").alias("latest_date"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct("counterparty_id").alias("counterparties"),
        (measures.value_total().cast("double") / measures.BILLION).alias(
            "total_fail_value_b"
        ),
        F.count_if(F.col("threshold_flag") == 1).alias("threshold_flags"),
        F.count_if(F.col("slo_breach") == 1).alias("slo_breaches"),
        measures.percent(F.sum("slo_breach"), F.count("slo_breach")).alias(
            "slo_breach_pct"
        ),
        measures.mean_rate().alias("avg_fail_rate"),
    )


def integrity_checks(
    clean: DataFrame, observed_df: DataFrame | None = None
) -> DataFrame:
    """Count the clean fails with a null ticker, a null counterparty or a non-positive value.

    If ``observed_df`` supplies the already observed ``clean_metrics``, the fails are not scanned.
    """
    checks = _integrity_counts()
    counts_df = (
        clean.agg(*_alias_columns(checks)) if observed_df is None else observed_df
    )
    return counts_df.unpivot([], list(checks), "check_name", "failures")


def slo_summary(clean: DataFrame, observed_df: DataFrame | None = None) -> DataFrame:
    """Summarize record count and fail value by SLO status (Green, Yellow or Red).

    If ``observed_df`` supplies the already observed ``clean_metrics``, the fails are not scanned.
    """
    totals = {"records": measures.records(), "value": measures.value_total()}
    if observed_df is None:
        by_status_df = clean.groupBy("slo_status").agg(*_alias_columns(totals))
    else:
        columns_by_status = {
            status: {name: F.col(f"{status}_{name}") for name in totals}
            for status in SLO_STATUSES
        }
        by_status_df = observed_df.select(
            stack("slo_status", columns_by_status)
        ).filter(F.col("records") > 0)
    pct_of_total = windows.percent_of_total("records").alias("pct_of_total")
    value_billions = exact.round_ratio(F.col("value"), measures.BILLION, 2).alias(
        "fail_value_billions"
    )
    return by_status_df.select(
        "slo_status", "records", pct_of_total, value_billions
    ).orderBy("slo_status")


def _integrity_counts() -> dict[str, Column]:
    return {
        "Records with missing ticker": F.count_if(F.col("ticker").isNull()),
        "Records with missing counterparty": F.count_if(
            F.col("counterparty_id").isNull()
        ),
        "Records with zero fail value": F.count_if(F.col("fail_value_usd") <= 0),
    }


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def find_duplicate_keys(events_df: DataFrame) -> DataFrame:
    """Find the (date, ticker, counterparty) keys that occur more than once.

    A ``versions`` count of 1 indicates exact duplicates; a higher count indicates restatements. Duplicates are rare, so
    rows are prefiltered by key hash and only the candidates are compared in full.
    """
    hashed_df = events_df.dropna(subset=MASTER_KEY).withColumn(
        "key_hash", F.xxhash64(*MASTER_KEY)
    )
    duplicate_hashes_df = scratch.materialize(
        hashed_df.groupBy("key_hash")
        .count()
        .filter(F.col("count") > 1)
        .select("key_hash")
    )
    candidates_df = hashed_df.join(duplicate_hashes_df, "key_hash", "left_semi")
    versions_df = candidates_df.groupBy(*MASTER.names).agg(
        measures.records().alias("copies")
    )
    key_stats_df = versions_df.groupBy(*MASTER_KEY).agg(
        F.sum("copies").alias("records"),
        measures.records().alias("versions"),
        F.min("quantity_failed").alias("min_quantity"),
        F.max("quantity_failed").alias("max_quantity"),
    )
    return key_stats_df.filter(F.col("records") > 1)


def derived_field_audit(clean: DataFrame) -> DataFrame:
    """Validate the sender's derived columns, which the reports use as is, against the rules that define them.

    A row counts as unchecked for a column if that column or any input to its rule is null.
    """
    quantity = F.col("quantity_failed")
    streak = F.col("days_failed_consecutive")
    volume = rules.traded_shares(F.col("daily_volume_shares"))
    value_cents = exact.to_minor_units(F.col("fail_value_usd"), exact.MONEY_PLACES)
    price_cents = exact.to_minor_units(F.col("price_usd"), exact.MONEY_PLACES)
    rate_units = exact.to_minor_units(F.col("fail_rate_pct"), exact.RATE_PLACES)
    checks = {
        "fail_value_usd": _products_within_tolerance(
            (value_cents, F.lit(1)), (quantity, price_cents), quantity
        ),
        "fail_rate_pct": _products_within_tolerance(
            (rate_units, volume), (quantity, F.lit(100 * 10**exact.RATE_PLACES)), volume
        ),
        "slo_breach": F.col("slo_breach")
        == rules.slo_breach(F.col("settlement_lag_days")),
        "threshold_flag": F.when(
            streak.isNotNull(),
            F.col("threshold_flag") == rules.threshold_flag(streak, quantity),
        ),
        "is_post_t1": F.col("is_post_t1") == rules.is_post_t1(F.col("settlement_date")),
        "asset_class": F.col("asset_class") == rules.asset_class(F.col("sector")),
    }
    results_df = clean.select(*(check.alias(name) for name, check in checks.items()))
    counts_by_column = {
        name: {
            "checked": F.count(name),
            "mismatches": F.count_if(~F.col(name)),
            "unchecked": measures.records() - F.count(name),
        }
        for name in checks
    }
    return results_df.select(stack("column_name", counts_by_column))


def _products_within_tolerance(
    left: tuple[Column, Column], right: tuple[Column, Column], tolerance: Column
) -> Column:
    """Check whether two products of longs differ by at most ``tolerance``.

    Falls back to slower high-precision decimal arithmetic only on long overflow.
    """
    diff = F.try_subtract(F.try_multiply(*left), F.try_multiply(*right))
    decimal_diff = (
        left[0].cast("decimal(19,0)") * left[1]
        - right[0].cast("decimal(19,0)") * right[1]
    )
    return F.coalesce(
        diff.between(-tolerance, tolerance), F.abs(decimal_diff) <= tolerance
    )


def find_reference_mismatches(
    clean: DataFrame, securities: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Find IDs that are missing from the reference data or whose fails have attributes that conflict with it."""
    counterparty_attributes = ("counterparty_type", "counterparty_size")
    by_security_df = _find_dimension_mismatches(
        clean, securities, "security", "ticker", ("sector", "market_cap_tier")
    )
    by_counterparty_df = _find_dimension_mismatches(
        clean,
        counterparties,
        "counterparty",
        "counterparty_id",
        counterparty_attributes,
    )
    return by_security_df.unionByName(by_counterparty_df)


def _find_dimension_mismatches(
    clean: DataFrame,
    reference_df: DataFrame,
    dimension: str,
    key: str,
    attributes: tuple[str, ...],
) -> DataFrame:
    actual_df = (
        clean.filter(F.col(key).isNotNull())
        .groupBy(key, *attributes)
        .agg(
            measures.records().alias("records"),
            F.min("settlement_date").alias("first_date"),
            F.max("settlement_date").alias("last_date"),
        )
    )
    expected = F.col("expected")
    mismatch_type = F.when(expected.isNull(), "unknown").when(
        ~expected.eqNullSafe(F.struct(*attributes)), "differs"
    )
    return (
        actual_df.join(
            reference_df.select(key, F.struct(*attributes).alias("expected")),
            key,
            "left",
        )
        .withColumn("problem", mismatch_type)
        .filter(F.col("problem").isNotNull())
        .groupBy(
            F.lit(dimension).alias("dimension"),
            F.col(key).alias("reference_id"),
            "problem",
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def settlement_date_gaps(
    sources: Mapping[str, DataFrame], calendar: TradingCalendar
) -> DataFrame:
    """For each named source, find trading days that have no rows and non-trading days that have rows."""
    date_dfs = [
        df.select(F.lit(name).alias("source"), "settlement_date")
        for name, df in sources.items()
    ]
    seen_date = F.col("seen")
    settlement_date = F.col("settlement_date")
    daily_counts_df = (
        reduce(DataFrame.unionByName, date_dfs)
        .filter(settlement_date.isNotNull())
        .groupBy("source", settlement_date.alias("seen"))
        .agg(measures.records().alias("records"))
    )
    range_end = F.coalesce(
        F.date_sub(
            F.lead(seen_date).over(Window.partitionBy("source").orderBy(seen_date)), 1
        ),
        seen_date,
    )
    date_spine_df = daily_counts_df.withColumn("until", range_end).withColumn(
        "settlement_date", F.explode(F.sequence(seen_date, "until"))
    )
    problem = (
        F.when(
            settlement_date != seen_date,
            F.when(calendar.is_open(settlement_date), "missing"),
        )
        .when(~is_weekday(settlement_date), "weekend")
        .when(~calendar.is_open(settlement_date), "holiday")
    )
    record_count = F.when(settlement_date == seen_date, F.col("records")).otherwise(0)
    return date_spine_df.select(
        "source",
        settlement_date,
        problem.alias("problem"),
        record_count.alias("records"),
    ).dropna(subset="problem")


def master_file_audit(lines_df: DataFrame) -> DataFrame:
    """Count the malformed, invalid and clean data lines in each delivered master file."""
    is_well_formed = master_files.is_data_line() & F.col("fault").isNull()
    is_clean = is_well_formed & rules.is_valid()
    has_valid_header = F.bool_or(master_files.is_valid_header())
    data_line_count = F.count_if(master_files.is_data_line())
    parsed_count = F.when(has_valid_header, F.count_if(is_well_formed)).otherwise(0)
    clean_count = F.when(has_valid_header, F.count_if(is_clean)).otherwise(0)
    clean_date = F.when(is_clean, F.col("settlement_date"))
    return (
        master_files.parse_lines(lines_df)
        .groupBy("file_name")
        .agg(
            has_valid_header.alias("header_ok"),
            data_line_count.alias("data_lines"),
            (data_line_count - parsed_count).alias("malformed_lines"),
            (parsed_count - clean_count).alias("invalid_rows"),
            clean_count.alias("clean_rows"),
            F.when(has_valid_header, F.min(clean_date)).alias("earliest_date"),
            F.when(has_valid_header, F.max(clean_date)).alias("latest_date"),
        )
    )


def archive_audit(lines_df: DataFrame) -> DataFrame:
    """Report whether each feed archive is readable and whether its record count matches its trailers."""
    is_record = F.col("kind") == "record"
    record_date = F.when(is_record, F.col("settlement_date"))
    metrics = {
        "members": F.count_if(F.col("kind") == "header"),
        "records": F.count_if(is_record),
        "declared_records": F.try_sum("declared_records"),
        "dropped_lines": F.count_if(F.col("kind") == "dropped"),
        "count_matches": F.count_if(is_record) == F.try_sum("declared_records"),
        "first_date": F.min(record_date),
        "last_date": F.max(record_date),
    }
    is_readable = F.col("status") == "ok"
    return lines_df.groupBy("archive_name", "status").agg(
        *(F.when(is_readable, metric).alias(name) for name, metric in metrics.items())
    )
