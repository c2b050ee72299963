"""Column-level profiling of stored tables, for analysts exploring unfamiliar data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from failwatch.functions import measures
from failwatch.functions.reshape import stack

_COUNTABLE_TYPES = (StringType, DateType, IntegralType, BooleanType)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, row count, null count, distinct count and numeric range of every column of every table.

    Empty tables are included. Distinct counts are exact and cover string, date, integral and boolean columns. Each
    table is scanned once, regardless of its column count, to compute the value counts that all statistics derive from.
    """
    cell_dfs, column_metadata = [], []
    for name, df in tables.items():
        cell_dfs.append(_unpivot_cells(df, first_place=len(column_metadata)))
        column_metadata.extend(_column_metadata(name, field) for field in df.schema)
    metadata_df = (
        cell_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(stack("place", dict(enumerate(column_metadata))))
    )
    return metadata_df.join(
        _aggregate_column_stats(reduce(DataFrame.union, cell_dfs)), "place", "left"
    ).select(
        "table_name",
        "column_name",
        "data_type",
        *(F.zeroifnull(name).alias(name) for name in ("row_count", "null_count")),
        F.when(F.col("is_countable"), F.zeroifnull("distinct_count")).alias(
            "distinct_count"
        ),
        *(
            F.when(F.col("is_numeric"), F.col(name)).alias(name)
            for name in ("min_number", "max_number")
        ),
    )


def _column_metadata(table_name: str, field: StructField) -> dict[str, Column]:
    return {
        "table_name": F.lit(table_name),
        "column_name": F.lit(field.name),
        "data_type": F.lit(field.dataType.simpleString()),
        "is_countable": F.lit(isinstance(field.dataType, _COUNTABLE_TYPES)),
        "is_numeric": F.lit(isinstance(field.dataType, NumericType)),
    }


def _aggregate_column_stats(cells_df: DataFrame) -> DataFrame:
    value_counts_df = cells_df.groupBy("place", "text", "code").agg(
        measures.records().alias("rows"),
        F.min("number").alias("least"),
        F.max("number").alias("most"),
    )
    is_null = F.isnull("text") & F.isnull("code")
    return value_counts_df.groupBy("place").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(is_null, F.col("rows"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min(F.coalesce("least", F.col("code").cast("double"))).alias("min_number"),
        F.max(F.coalesce("most", F.col("code").cast("double"))).alias("max_number"),
    )


def _unpivot_cells(df: DataFrame, first_place: int) -> DataFrame:
    """Unpivot to one row per cell, where ``place`` is the column's index across all profiled tables."""
    return df.select(
        stack(
            "place",
            {
                index: _encode_cell(field)
                for index, field in enumerate(df.schema, first_place)
            },
        )
    )


def _encode_cell(field: StructField) -> dict[str, Column]:
    """Encode a value as the grouping keys ``text`` and ``code``.

    Types without a distinct count share one code for all non-null values. If numeric, they keep the value in ``number``.
    """
    value = F.col(field.name)
    data_type = field.dataType
    text = code = number = F.lit(None)
    if isinstance(data_type, StringType):
        text = value
    elif isinstance(data_type, DateType):
        code = F.unix_date(value)
    elif isinstance(data_type, _COUNTABLE_TYPES):
        code = value
    else:
        code = F.when(value.isNotNull(), 0)
        if isinstance(data_type, NumericType):
            number = value
    return {
        "text": text.cast("string"),
        "code": code.cast("long"),
        "number": number.cast("double"),
    }
