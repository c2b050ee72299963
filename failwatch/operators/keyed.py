"""Null-safe joins, deduplication, upserts and filters on key columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.operators.sifting import bloom_split_by_keys


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal like ``groupBy`` does. Each key column appears once in the result."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have no null-safe key match in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order``.

    Spark applies the window group limit within each task before the shuffle, so hot keys do not cause skew.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def supersede(
    stored: DataFrame, delivered: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert ``delivered`` into ``stored``, replacing all rows of each delivered key with its latest version.

    Stored rows from previous deliveries (non-null ``order[0]``) are ranked with the incoming rows, so replaying an old
    file cannot overwrite newer data. Only stored rows that may match a delivered key are shuffled; the rest are
    kept unchanged.
    """
    delivered_keys = delivered.select(*keys).distinct()
    candidates, unchanged = bloom_split_by_keys(stored, delivered, keys)
    stored_versions = null_safe_join(
        candidates.filter(F.col(order[0]).isNotNull()),
        delivered_keys,
        keys,
        "left_semi",
    )
    latest = latest_per_key(stored_versions.unionByName(delivered), keys, order)
    return unchanged.unionByName(
        anti_join(candidates, delivered_keys, keys)
    ).unionByName(latest)


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches the distinct values of a date or partition column in ``df``."""
    values = [row[0] for row in df.select(column).distinct().collect()]
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.col(column).isNull() if None in values else in_values
