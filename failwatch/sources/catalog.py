"""Register warehouse tables in the Spark catalog so that later sessions can query them by name."""

import hashlib

from pyspark.sql import SparkSession

from failwatch.sources import files
from failwatch.sources.warehouse import Warehouse

_DATABASE_COMMENT = "Attached from a failwatch warehouse"


def register_tables(
    spark: SparkSession, root: str, database: str | None = None
) -> list[str]:
    """Register the committed tables under ``root``, switch to their database, and return the table names.

    The tables are external, so no data is copied and dropping one deletes no rows. Partitions are registered too, which
    enables partition pruning for filters on month or day. As in any catalog table, the partition column comes last.
    The default in-memory catalog is sufficient; use a metastore to persist the entries.

    Each entry points to the version that was current at registration. Register again to pick up newer versions.
    """
    warehouse = Warehouse(spark, files.qualify_path(spark, root))
    if not (table_names := warehouse.tables()):
        raise FileNotFoundError(f"{root} holds no finished table.")
    database = _quote_identifier(
        database
        or f"failwatch_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:12]}"
    )
    # Dropping a database deletes its location, so give it a dedicated empty directory.
    spark.sql(
        f"create database if not exists {database} location {_quote_literal(warehouse.path('_database'))}"
    )

    existing_tables = [
        table for table in spark.catalog.listTables(database) if not table.isTemporary
    ]
    if conflicts := [
        table.name
        for table in existing_tables
        if table.name in table_names and table.description != _DATABASE_COMMENT
    ]:
        raise FileExistsError(
            f"{database} has tables of its own that will not be replaced: {', '.join(conflicts)}."
        )
    for table in existing_tables:
        if table.description == _DATABASE_COMMENT:
            spark.sql(f"drop table {database}.{_quote_identifier(table.name)}")

    for name in table_names:
        table, metadata = f"{database}.{_quote_identifier(name)}", warehouse.describe(
            name
        )
        partition_clause = (
            f"partitioned by ({_quote_identifier(metadata.layout[0])})"
            if metadata.layout
            else ""
        )
        storage_clause = f"using parquet {partition_clause} location {_quote_literal(metadata.folder)} comment {_quote_literal(_DATABASE_COMMENT)}"
        spark.sql(
            f"create table {table} ({metadata.schema.toNullable().toDDL()}) {storage_clause}"
        )
        if metadata.layout:
            spark.catalog.recoverPartitions(table)
    spark.sql(f"use {database}")
    return table_names


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
