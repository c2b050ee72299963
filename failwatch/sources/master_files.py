"""Read and write the 20-column master file, and parse later deliveries with the same schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from failwatch.functions import text
from failwatch.schemas import MASTER, TEXT
from failwatch.sources import csv_files, scratch, text_files

HEADER = ",".join(MASTER.names)

_NON_STRING_FIELDS = [field for field in MASTER if field.dataType != TEXT]


def write_master(events_df: DataFrame, path: str, compression: str = "none") -> None:
    """Write the 20 master columns, in schema order, to a new directory of CSV files with a header.

    Each file holds at most a million records. ``gzip`` files are not splittable, so each is read by a single task.
    """
    csv_files.write_csv(events_df.select(*MASTER.names), path, compression=compression)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Read a master file, or a directory of them, with the declared schema. A malformed record fails the job.

    Each file is read in parallel, even if quoted fields contain line breaks. Unquoted empty strings are read as null.
    """
    line, fields = F.col("line"), F.col("fields")

    def parse_column(field: StructField) -> Column:
        raw_value = F.col(field.name)
        if field.dataType == TEXT:
            return F.when((raw_value != "") | F.col("has_quotes"), raw_value)
        parse_error = text_files.raise_file_error(
            f"Bad value for {field.name}", raw_value
        )
        return F.when(
            raw_value != "",
            F.coalesce(text.parse_field(raw_value, field.dataType), parse_error),
        )

    validated_fields = F.when(F.array_size(fields) == len(MASTER), fields).otherwise(
        text_files.raise_file_error("Bad record", line)
    )
    raw_columns = (fields[index].alias(name) for index, name in enumerate(MASTER.names))
    records_df = text_files.read_records(spark, path, HEADER).withColumn(
        "fields", text_files.split_fields(line)
    )
    raw_df = records_df.withColumn("fields", validated_fields).select(
        "file", line.contains('"').alias("has_quotes"), *raw_columns
    )
    return raw_df.select(*(parse_column(field).alias(field.name) for field in MASTER))


def is_valid_header() -> Column:
    """Return a predicate for lines that are first in their file and exactly match the master header."""
    return (F.col("line_no") == 1) & (F.col("line") == HEADER)


def is_data_line() -> Column:
    """Return a predicate for non-empty lines after the header."""
    return (F.col("line_no") > 1) & (F.col("line") != "")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the 20 typed master columns to each line, plus a ``fault`` column that is null for well-formed lines.

    Fields are projected to columns before casting. Otherwise the generated code is too large for the JVM to compile.
    """
    raw_df = lines_df.withColumn(
        "fields", text_files.split_fields(F.col("line"))
    ).select(
        *lines_df.columns,
        F.array_size("fields").alias("width"),
        *(
            F.get("fields", index).alias(f"raw_{name}")
            for index, name in enumerate(MASTER.names)
        ),
    )
    error_reason = F.when(F.col("width").isNull(), "bad quoting").when(
        F.col("width") != len(MASTER), "wrong field count"
    )
    for field in _NON_STRING_FIELDS:
        error_reason = error_reason.when(
            F.col(field.name).isNull() & (F.col(f"raw_{field.name}") != ""),
            f"bad {field.name}",
        )
    typed_columns = {
        field.name: text.parse_field(F.col(f"raw_{field.name}"), field.dataType)
        for field in MASTER
    }
    return raw_df.withColumns(typed_columns).select(
        *lines_df.columns, *MASTER.names, error_reason.alias("fault")
    )


def parse_deliveries(lines_df: DataFrame) -> DataFrame:
    """Parse every data line. If a file has no valid header, ``fault`` is ``refused file`` for all of its lines."""
    valid_files_df = scratch.materialize(
        lines_df.filter(is_valid_header()).select(
            "file_name", F.lit(True).alias("accepted")
        )
    )
    parsed_df = parse_lines(
        lines_df.filter(is_data_line()).join(valid_files_df, "file_name", "left")
    )
    error_reason = F.when(F.col("accepted"), F.col("fault")).otherwise("refused file")
    return parsed_df.withColumn("fault", error_reason).drop("accepted")
