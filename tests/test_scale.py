"""Tests for the physical plan properties that scalability depends on."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from failwatch.functions.calendar import WEEKDAYS
from failwatch.operators import counterparties, notices
from failwatch.operators.cleaning import clean_fails
from failwatch.operators.keyed import supersede
from failwatch.plans import loading
from failwatch.prediction import features
from failwatch.queries.catalog import QUERIES
from failwatch.schemas import MASTER
from failwatch.sources import scratch
from failwatch.sources.tables import read_table
from failwatch.sources.warehouse import Warehouse
from tests.builders import MONDAY, make_fail, notice
from tests.comparing import assert_same_rows, plan_of

NUM_ROWS = 60_000


def get_final_plan(df):
    df.toArrow()
    return plan_of(df).split("== Initial Plan ==")[0]


def max_shuffle_rows(df):
    """Execute the DataFrame and return the row count of its largest shuffle."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return max(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


def make_skewed_df(spark, template, column):
    """Replicate a row with sequential IDs; a third share a hot string key in `column` and the rest are unique."""
    constants = {
        name: F.lit(value) for name, value in template.items() if value is not None
    }
    key = F.when(F.col("id") % 3 == 0, "HOT").otherwise(F.col("id").cast("string"))
    return spark.range(NUM_ROWS, numPartitions=12).withColumns(
        constants | {column: key}
    )


def make_file_backed_fails(spark, days):
    """Materialize fails with unique tickers as two unsorted files, each covering all `days` settlement dates."""
    overrides = {
        "ticker": F.col("id"),
        "settlement_date": F.date_add(F.lit(MONDAY), (F.col("id") % days).cast("int")),
    }
    exprs = {name: F.lit(value) for name, value in make_fail().items()} | overrides
    columns = (
        exprs[field.name].cast(field.dataType).alias(field.name) for field in MASTER
    )
    return scratch.materialize(spark.range(NUM_ROWS, numPartitions=2).select(*columns))


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the plan of every DataFrame written during a test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(plan_of(df)) or get_writer(df)),
    )
    return plans


@pytest.fixture
def large_tables(configure):
    """Lower Spark's size thresholds so that small test tables are planned like large ones."""
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = plan_of(QUERIES["severity_trend"](spark, small_dir))
    assert (
        "GreaterThan(price_usd,0.0)" in plan
        and "LessThanOrEqual(settlement_lag_days,10)" in plan
    )
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1 and "ticker" not in plan
    )


@pytest.mark.parametrize("name", ["closeout_deadlines", "slo_breach_attribution"])
def test_window_group_limit_applies_before_shuffle(spark, small_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name, table, scans",
    [
        ("build_fail_master", "fail_notices", 1),
        ("daily_portfolio_health", "fail_events", 2),
        ("regime_comparison", "fail_events", 2),
    ],
)
def test_queries_avoid_redundant_fact_table_scans(
    spark, small_dir, configure, monkeypatch, name, table, scans
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(plan_of(df)) or get_writer(df)),
    )
    plans.append(plan_of(QUERIES[name](spark, small_dir)))
    assert "".join(plans).count(f"{table}.parquet") == scans


def test_enrichment_uses_skew_join_for_hot_ticker(spark, small_dir, large_tables):
    skewed_df = make_skewed_df(spark, notice(0), "ticker").withColumn(
        "notice_id", F.col("id")
    )
    reference_data = (
        read_table(spark, small_dir, name)
        for name in ("securities", "counterparties", "market_regimes")
    )
    enriched = notices.enrich_notices(
        scratch.materialize(skewed_df), *reference_data, WEEKDAYS
    )
    assert get_final_plan(enriched).count("SortMergeJoin(skew=true)") == 3


def test_merge_uses_skew_join_for_hot_key(spark, large_tables):
    target_df = scratch.materialize(
        make_skewed_df(spark, {}, "key").withColumn("line", F.lit(None).cast("long"))
    )
    updates_df = scratch.materialize(
        make_skewed_df(spark, {}, "key").withColumn("line", F.col("id"))
    )
    merged_df = supersede(target_df, updates_df, ["key"], ["line"])
    assert re.search(r"SortMergeJoin\(skew=true\).*LeftAnti", get_final_plan(merged_df))


def test_merge_avoids_shuffling_unmatched_rows(spark, large_tables):
    keys_df = spark.range(NUM_ROWS).select(
        F.nullif("id", F.lit(0)).alias("key"), F.lit("same").alias("book")
    )
    target_df = scratch.materialize(keys_df.withColumn("line", F.lit(None).cast("int")))
    updates_df = keys_df.filter("key is null or key < 100").withColumns(
        {"key": F.col("key").cast("int"), "line": F.lit(1)}
    )
    merged_df = supersede(
        target_df, scratch.materialize(updates_df), ["key", "book"], ["line"]
    )
    assert max_shuffle_rows(merged_df) < NUM_ROWS / 10
    assert tuple(merged_df.agg(F.count("*"), F.count("line")).first()) == (
        NUM_ROWS,
        100,
    )


def test_upsert_publishes_without_shuffle_when_staged_files_are_large_enough(
    spark, warehouse, written_plans
):
    df = spark.range(NUM_ROWS, numPartitions=1).withColumn("part", F.lit(1))
    warehouse.replace("items", df, ["part", "id"])
    warehouse.upsert("items", df.filter("id < 10"), ["part", "id"])
    assert (
        "Exchange" not in written_plans[-1]
        and warehouse.read("items").count() == NUM_ROWS
    )


def test_count_upsert_keys_avoids_shuffling_target_table(spark, large_tables):
    target_df = clean_fails(make_file_backed_fails(spark, days=20))
    restated_df = target_df.filter(F.length("ticker") == 1)
    updates_df = scratch.materialize(
        restated_df.union(restated_df.limit(3).withColumn("ticker", F.lit("NEW")))
    )
    counts = counterparties.count_upsert_keys(target_df, updates_df)
    assert max_shuffle_rows(counts) < NUM_ROWS / 10
    assert counts.select("new_keys", "replaced_keys").collect() == [(3, 10)]


def test_large_label_encoding_is_not_broadcast(spark, large_tables, monkeypatch):
    monkeypatch.setattr(features, "MAX_BROADCAST_BYTES", 10_000)
    fails = scratch.materialize(make_skewed_df(spark, make_fail(), "fail_reason"))
    encoded = features.with_features(
        fails, scratch.materialize(features.build_label_encoding(fails))
    )
    plan = get_final_plan(encoded)
    assert (
        plan.count("BroadcastHashJoin") == 3
        and plan.count("SortMergeJoin(skew=true)") == 1
    )
    assert (
        encoded.filter(F.col("fail_reason_enc") == NUM_ROWS * 2 // 3).count()
        == NUM_ROWS // 3
    )


@pytest.mark.parametrize(
    "load, days, is_shuffled",
    [
        (loading.load_records, 20, False),
        (loading.store_clean, 20, False),
        (loading.store_clean, 400, True),
    ],
)
def test_load_rebalances_only_to_avoid_small_files(
    spark, warehouse, written_plans, load, days, is_shuffled
):
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert load(warehouse, make_file_backed_fails(spark, days)).count() == NUM_ROWS
    assert any("REBALANCE" in plan for plan in written_plans) == is_shuffled
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size
    for path in Path(warehouse.describe(loading.CLEAN_TABLE).folder).rglob("*.parquet"):
        dates = pq.ParquetFile(path).read(["settlement_date"])[0].to_pylist()
        assert dates == sorted(dates)


@pytest.mark.parametrize(
    "partition_by, days, emptied, is_counted, is_shuffled",
    [
        ("month", 20, "ticker", False, False),
        ("month", 400, "ticker", False, True),
        ("month", 400, "settlement_date", False, False),
        ("month", 20, "price_usd", False, True),
        ("day", 20, "ticker", False, True),
        ("day", 4, "ticker", True, True),
    ],
)
def test_load_counts_rows_first_only_when_output_file_size_is_uncertain(
    spark,
    tmp_path,
    written_plans,
    monkeypatch,
    partition_by,
    days,
    emptied,
    is_counted,
    is_shuffled,
):
    raw_df = make_file_backed_fails(spark, days).withColumn(
        emptied, F.lit(None).cast(MASTER[emptied].dataType)
    )
    first_call_plans = []
    original_first = type(raw_df).first
    monkeypatch.setattr(
        type(raw_df),
        "first",
        lambda df: first_call_plans.append(plan_of(df)) or original_first(df),
    )
    warehouse = Warehouse(spark, str(tmp_path), partition_by=partition_by)
    clean_df = loading.load_records(warehouse, raw_df)
    assert any("FileScan" in plan for plan in first_call_plans) == is_counted
    assert any("REBALANCE" in plan for plan in written_plans) == is_shuffled
    assert (
        clean_df.count() == clean_fails(raw_df).count()
        and warehouse.read(loading.RAW_TABLE).dtypes == raw_df.dtypes
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, large_tables):
    warehouse.replace(
        "items",
        spark.range(NUM_ROWS, numPartitions=12).withColumn("part", F.lit(1)),
        ["part"],
    )
    assert (
        len(list(Path(warehouse.describe("items").folder, "part=1").glob("*.parquet")))
        > 3
    )


@pytest.mark.parametrize(
    "name", ["roc_curve", "fail_streaks", "stratified_split", "fail_concentration"]
)
def test_results_are_unchanged_after_executor_loss(spark, small_dir, many_tasks, name):
    result = QUERIES[name](spark, small_dir)
    expected = result.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(result, expected)
