"""Read the public fails feed, delivered as pipe-delimited Latin-1 text in ZIP archives or plain files.

Python is only used to decompress the archives into blocks of complete lines. The blocks are repartitioned so that a
large member is parsed in parallel, then split and cast with built-in Spark functions.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from failwatch.functions import text
from failwatch.schemas import FEED
from failwatch.sources import text_files, zip_members
from failwatch.sources.tables import create_stream_reader

ARCHIVE_PREFIX = "cnsfails"
ARCHIVE_SUFFIX = ".zip"
LINEAGE_COLUMNS = ("archive_name", "member_name", "line_no")

# Loading a small archive in one read is cheaper than fetching its central directory and each member separately.
MAX_IN_MEMORY_ARCHIVE_BYTES = 2**25

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_TRAILER_PATTERN = r"\AEND records \d+\z"


def read_archives(
    spark: SparkSession,
    directory: str,
    max_in_memory_bytes: int = MAX_IN_MEMORY_ARCHIVE_BYTES,
) -> DataFrame:
    """Return one row per archive in a download directory, with ``archive_name`` and either ``content`` or ``path``.

    Archives above ``max_in_memory_bytes`` get a path. They have no size limit, and their members are read in parallel.
    """
    archives_df = _load_archives(spark.read, directory)
    is_small = F.col("length") <= max_in_memory_bytes
    small_df = archives_df.filter(is_small).select("archive_name", "content")
    large_df = archives_df.filter(~is_small).select(
        "archive_name", F.col("_metadata.file_path").alias("path")
    )
    return small_df.unionByName(large_df, allowMissingColumns=True)


def read_archive_stream(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream archives of up to 2 GB from a download directory. Each is picked up once it has its final name."""
    return _load_archives(
        create_stream_reader(spark, files_per_batch), directory
    ).select("archive_name", "content")


def parse_archive_lines(archives_df: DataFrame) -> DataFrame:
    """Parse each line of each member into typed columns, plus lineage, the archive's ``status`` and the line's ``kind``.

    ``kind`` is ``header``, ``record``, ``trailer``, ``empty`` or ``dropped``. Each archive also yields one row of kind
    ``archive``, which is the only row for an ``ignored`` or ``unreadable`` archive.
    """
    archive_name = F.col("archive_name")
    is_feed_archive = archive_name.startswith(ARCHIVE_PREFIX) & archive_name.endswith(
        ARCHIVE_SUFFIX
    )
    archives_df = archives_df.withColumn(
        "content", F.when(is_feed_archive, F.col("content"))
    )
    if "path" in archives_df.columns:
        small_df = archives_df.filter("path is null")
        large_df = archives_df.filter("path is not null")
        blocks_df = zip_members.decompress_contents(small_df).union(
            zip_members.decompress_files(large_df)
        )
    else:
        blocks_df = zip_members.decompress_contents(archives_df)

    repartitioned_df = blocks_df.repartition(
        "archive_name", "member_name", "first_line_no"
    )
    lines_df = repartitioned_df.select(
        "*", F.posexplode_outer(F.split("text", "\n")).alias("offset", "line")
    )
    parsed_df = _parse_feed_lines(
        lines_df.withColumn("line_no", F.col("first_line_no") + F.col("offset"))
    )
    status = F.when(is_feed_archive, F.col("status")).otherwise("ignored")
    declared_count = F.when(
        F.col("kind") == "trailer", F.substring_index("line", " ", -1).try_cast("long")
    )
    return parsed_df.select(
        *LINEAGE_COLUMNS,
        *FEED.names,
        status.alias("status"),
        "kind",
        declared_count.alias("declared_records"),
    )


def records(lines_df: DataFrame) -> DataFrame:
    """Filter parsed archive lines to data records with their lineage columns. Does not deduplicate."""
    return lines_df.filter(F.col("kind") == "record").select(
        *LINEAGE_COLUMNS, *FEED.names
    )


def find_unreadable_archives(lines_df: DataFrame) -> DataFrame:
    """Return the names of feed archives that could not be read because they are corrupt."""
    return lines_df.filter(F.col("status") == "unreadable").select("archive_name")


def read_unzipped_records(spark: SparkSession, directory: str) -> DataFrame:
    """Read records and their ``file_name`` from a directory of unzipped feed files, parsed like archive members."""
    lines_df = _parse_feed_lines(text_files.read_lines(spark, directory, "ISO-8859-1"))
    return lines_df.filter(F.col("kind") == "record").select("file_name", *FEED.names)


def _parse_feed_lines(lines_df: DataFrame) -> DataFrame:
    typed_columns = {
        field.name: text.parse_field(F.get("fields", index), field.dataType)
        for index, field in enumerate(FEED)
    }
    typed_columns["settlement_date"] = text.parse_compact_date(F.get("fields", 0))
    kind = (
        F.when(F.col("line").isNull(), "archive")
        .when(F.col("line_no") == 1, "header")
        .when(
            F.col("settlement_date").isNotNull() & (F.size("fields") <= len(FEED)),
            "record",
        )
        .when(F.col("line").rlike(_TRAILER_PATTERN), "trailer")
        .when(F.col("line") == "", "empty")
        .otherwise("dropped")
    )
    return (
        lines_df.withColumn("fields", F.split("line", r"\|"))
        .withColumns(typed_columns)
        .withColumn("kind", kind)
    )


def _load_archives(
    reader: DataFrameReader | DataStreamReader, directory: str
) -> DataFrame:
    glob_pattern = f"{ARCHIVE_PREFIX}*{ARCHIVE_SUFFIX}"
    archives_df = reader.load(
        directory,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        pathGlobFilter=glob_pattern,
    )
    return archives_df.withColumn("archive_name", F.substring_index("path", "/", -1))
