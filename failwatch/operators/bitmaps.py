"""Exact distinct counts of several columns at once, using bitmaps over dictionary-encoded values.

For two distinct counts in one aggregation, Spark triples every row and shuffles each value of each group along with
buffers for all other aggregates. Here a value is one bit of a 64-bit *word*, and bits are combined map-side before the
shuffle. Each word of a group is a separate row, so even a heavily skewed group is spread across tasks. Bitmaps built
with the same dictionary can be stored, unioned and intersected later without the source rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from failwatch.functions.reshape import stack
from failwatch.operators.keyed import null_safe_join
from failwatch.sources import scratch

_BIT_INDEX_BITS = 6


def dictionary(
    rows: DataFrame, fields: Sequence[str], existing_codes: DataFrame | None = None
) -> DataFrame:
    """Assign a new ``code`` to each ``value`` of a string ``field`` that is not in ``existing_codes``.

    Dates and integers need no dictionary. Codes are consecutive within each partition, which keeps the bitmaps dense
    and avoids a global sort. They are materialized, so a retried task sees the same codes, and a join broadcasts them
    only if they are small.
    """
    string_fields = {
        name: {"value": F.col(name)}
        for name in fields
        if isinstance(rows.schema[name].dataType, StringType)
    }
    if not string_fields:
        return rows.sparkSession.createDataFrame(
            [], "field string, value string, code long"
        )
    values = rows.select(stack("field", string_fields)).dropna().distinct()
    next_code = 0
    if existing_codes is not None:
        values = values.join(existing_codes, ["field", "value"], "left_anti")
        next_code = existing_codes.agg(F.max("code") + 1).first()[0] or 0
    code = F.monotonically_increasing_id() + next_code
    return scratch.materialize(
        values.sortWithinPartitions("field", "value").withColumn("code", code)
    )


def build(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[str], codes: DataFrame
) -> DataFrame:
    """Build a bitmap per group and ``field``, with one row of ``bits`` per non-empty ``word``. Nulls are ignored.

    A string that is missing from the ``codes`` dictionary raises an error, since it would otherwise go uncounted.
    """
    encoded = rows.select(*dict.fromkeys([*keys, *fields]))
    for name in fields:
        encoded = _with_dictionary_code(encoded, name, codes)
    word_cols = (
        F.shiftright(f"_code_{name}", _BIT_INDEX_BITS).alias(f"_word_{name}")
        for name in fields
    )
    # Pre-aggregate all fields together to reduce the row count before unpivoting to one row per field.
    partials = encoded.groupBy(*keys, *word_cols).agg(
        *(F.bit_or(_bit_mask(name)).alias(f"_bits_{name}") for name in fields)
    )
    cols_by_field = {
        name: {"word": F.col(f"_word_{name}"), "bits": F.col(f"_bits_{name}")}
        for name in fields
    }
    return union_bitmaps(
        partials.select(*keys, stack("field", cols_by_field)).dropna(subset="word"),
        keys,
    )


def union_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the bitmaps that share the same ``keys``. The union is idempotent, so duplicates have no effect."""
    return bitmaps.groupBy(*keys, "field", "word").agg(F.bit_or("bits").alias("bits"))


def bitmap_cardinality(bits: Column) -> Column:
    """Return an aggregate expression that counts the set bits across the words of an already unioned bitmap."""
    return F.zeroifnull(F.sum(F.bit_count(bits)))


def distinct_counts(
    rows: DataFrame,
    keys: Sequence[str],
    fields_by_alias: Mapping[str, str],
    codes: DataFrame | None = None,
) -> DataFrame:
    """Count distinct values per group. ``fields_by_alias`` maps each output column to the column it counts.

    Groups with only nulls are omitted. ``codes`` must cover every string value; if it is not given, the rows are
    scanned once more to build a dictionary.
    """
    fields = list(dict.fromkeys(fields_by_alias.values()))
    codes = dictionary(rows, fields) if codes is None else codes
    counts = (
        bitmap_cardinality(F.when(F.col("field") == field, F.col("bits"))).alias(name)
        for name, field in fields_by_alias.items()
    )
    return build(rows, keys, fields, codes).groupBy(*keys).agg(*counts)


def with_distinct_counts(
    aggregated: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    fields_by_alias: Mapping[str, str],
    after: str,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Join the ``distinct_counts`` of ``rows`` into ``aggregated`` after column ``after``. Missing counts are 0."""
    insert_at = aggregated.columns.index(after) + 1
    counts = (F.zeroifnull(name).alias(name) for name in fields_by_alias)
    joined = null_safe_join(
        aggregated, distinct_counts(rows, keys, fields_by_alias, codes), keys
    )
    return joined.select(
        *aggregated.columns[:insert_at], *counts, *aggregated.columns[insert_at:]
    )


def _with_dictionary_code(rows: DataFrame, name: str, codes: DataFrame) -> DataFrame:
    data_type = rows.schema[name].dataType
    code_col = f"_code_{name}"
    if isinstance(data_type, DateType):
        return rows.withColumn(code_col, F.unix_date(name).cast("long"))
    if isinstance(data_type, IntegralType):
        return rows.withColumn(code_col, F.col(name).cast("long"))
    if not isinstance(data_type, StringType):
        raise TypeError(
            f"Only text, dates and whole numbers can be counted, and {name} is {data_type.simpleString()}."
        )
    field_codes = codes.filter(F.col("field") == name).select(
        F.col("value").alias(name), F.col("code").alias(code_col)
    )
    missing_code_error = F.when(
        F.isnotnull(name), F.raise_error(f"The dictionary lacks a value of {name}.")
    )
    return rows.join(field_codes, name, "left").withColumn(
        code_col, F.coalesce(code_col, missing_code_error)
    )


def _bit_mask(name: str) -> Column:
    bit_index = F.col(f"_code_{name}").bitwiseAND(2**_BIT_INDEX_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
