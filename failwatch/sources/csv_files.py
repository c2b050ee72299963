"""Read and write CSV with a header, using a dialect that round-trips every value losslessly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failwatch import schemas
from failwatch.functions import text

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a nullValue that never matches real data, an unquoted empty field reads as null and a quoted one as "".
_NULL_SENTINEL = "\x00null\x00"

_RECORDS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, path: str, order: Sequence[Column] = (), compression: str = "none"
) -> None:
    """Write a DataFrame to a new directory of CSV files, with nulls as empty fields.

    If ``order`` is given, write a single sorted file. This is intended for aggregated, human-readable reports.
    """
    if order:
        df = df.repartition(1).sortWithinPartitions(*order)
    double_columns = [
        field.name for field in df.schema if field.dataType == schemas.DOUBLE
    ]
    formatted_df = df.withColumns(
        {name: text.format_plain_number(F.col(name)) for name in double_columns}
    )
    writer = formatted_df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=0 if order else _RECORDS_PER_FILE
    )
    writer.csv(path, compression=compression)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV export as string columns, in order. Fails on a header mismatch or a wrong field count."""
    return (
        spark.read.schema(schemas.layout(**dict.fromkeys(columns, schemas.TEXT)))
        .options(
            **_CSV_OPTIONS,
            nullValue=_NULL_SENTINEL,
            enforceSchema=False,
            mode="FAILFAST",
        )
        .csv(path, multiLine=True)
    )
