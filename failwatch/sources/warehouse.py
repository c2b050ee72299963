"""A directory of named Parquet tables that supports overwrite, append and merge."""

from __future__ import annotations

import copy
import logging
import math
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from failwatch.operators.keyed import build_pushdown_filter, anti_join
from failwatch.sources import csv_files, files, scratch
from failwatch.sources.outputs import VersionedOutput, list_outputs

log = logging.getLogger(__name__)

# Daily partitioning suits datasets in which one day fills whole files, i.e. from about 100 GB upwards.
DATE_LAYOUTS = {
    "month": ("month_start", "settlement_date"),
    "day": ("settlement_date",),
}

_EXPORTS_DIR = "exports"
_METADATA_DIR = "_tables"
_SWITCH_KEY = "switch"
_TASK_ID_COLUMN = "_task"
_VERSION_PREFIX = "version"
_WRITERS_PER_PARTITION = 8

# Skip the shuffle if the output files would average at least this many rows without it.
_MIN_ROWS_PER_FILE = 10_000
# Rows take about 15x their Parquet size while being sorted, so cap the input split size of tasks that sort.
_SORTED_SPLIT_BYTES = 32 * 2**20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Parquet files can only be split at row group boundaries.
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(_SORTED_SPLIT_BYTES // 4)}

# By default, output from the finished tasks of a crashed append stays hidden until the next append commits it too.
# Committing files per task makes them visible to that next append, so it can skip their rows.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

_split_size_lock = threading.RLock()


class IncompleteTableError(LookupError):
    """The table was never written, or the job writing it was interrupted and must be rerun."""


class TableMetadata(NamedTuple):
    """The location, schema and layout of a table's current version."""

    folder: str
    schema: StructType
    layout: Sequence[str]


class PartitionStats(NamedTuple):
    """A table's row count and approximate counts of its partitions and (file, partition) pairs (``pieces``)."""

    rows: int
    partitions: int
    pieces: int

    @staticmethod
    def figures(partition: Column, row_filter: Column) -> dict[str, Column]:
        """Return the ``replace_observing`` metrics for a table whose filtered rows will be rewritten by ``partition``."""
        return {
            "rows": F.count_if(row_filter),
            "partitions": F.approx_count_distinct(
                F.when(row_filter, F.xxhash64(partition))
            ),
            "pieces": F.approx_count_distinct(
                F.when(row_filter, F.xxhash64(partition, _TASK_ID_COLUMN))
            ),
        }


class Warehouse:
    """Plain Parquet tables under one root directory. Supports one writer per table at a time.

    A metadata file in ``_tables`` points to each table's current version. Replacing a table is atomic: the data is
    written to a new directory before the metadata is updated, so readers never see a partial result, even after a crash.
    A *layout* lists a table's partition column, followed by the columns that its files are sorted by.

    With a ``run_id``, each table is replaced at most once per run, so a restarted run skips completed tables.
    New date-partitioned tables are partitioned by ``month`` or ``day``. Existing tables keep their layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_id: str | None = None,
        partition_by: str = "month",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id
        self.date_layout = DATE_LAYOUTS[partition_by]
        self._staged: dict[str, files.ManagedDirectory] = {}
        self._own_versions: dict[str, list[files.ManagedDirectory]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, scratch.create_scratch_dir(spark, "warehouse"))

    def for_run(self, run_id: str | None) -> Warehouse:
        """Return a shallow copy of this warehouse with the given run ID, which may be None."""
        warehouse = copy.copy(self)
        warehouse.run_id = run_id
        return warehouse

    def path(self, *parts: str) -> str:
        """Return the path of a table or other output."""
        return "/".join((self.root, *parts))

    def export_path(self, name: str) -> str:
        """Return the directory of a completed CSV export's current version."""
        output = VersionedOutput(self.spark, self.path(_EXPORTS_DIR, name))
        if (path := output.current()) is None:
            raise IncompleteTableError(output.folder)
        return path

    def exports(self) -> dict[str, str]:
        """Return the current directory of every completed CSV export, keyed by name."""
        outputs = list_outputs(self.spark, self.path(_EXPORTS_DIR))
        return {
            name: path for name, output in outputs.items() if (path := output.current())
        }

    def claim(self, *parts: str) -> str:
        """Mark an output path as warehouse-managed and return it. Raise if it exists but is not managed."""
        path = self.path(*parts)
        marker = self._note_path(".".join(parts))
        if not files.exists(self.spark, marker):
            if files.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} was not written by this warehouse and will not be replaced."
                )
            files.write_metadata(self.spark, marker, None)
        return path

    def has(self, name: str) -> bool:
        """Return whether a table has been committed."""
        return self._note(name) is not None

    def tables(self) -> list[str]:
        """Return the names of the tables that are currently readable."""
        names = (
            filename.removesuffix(".json")
            for filename in files.list_directory(self.spark, self.path(_METADATA_DIR))
        )
        return [
            name
            for name in names
            if "." not in name and self.has(name) and not self._pending_merge(name)
        ]

    def unused_folders(self) -> list[str]:
        """List the superseded versions of tables and other outputs. A run only cleans up versions that it wrote."""
        versions = {
            self.path(name, entry)
            for name in self.tables()
            for entry in self._versions(name)
        }
        for parent in (self.root, self.path(_EXPORTS_DIR)):
            versions.update(
                *(
                    output.unused_folders()
                    for output in list_outputs(self.spark, parent).values()
                )
            )
        return sorted(versions - {self.describe(name).folder for name in self.tables()})

    def is_done(self, name: str) -> bool:
        """Return whether the current run has already written a table."""
        return (
            self.run_id is not None
            and (self._note(name) or {}).get("run_id") == self.run_id
        )

    def describe(self, name: str) -> TableMetadata:
        """Return the directory, schema and layout of a committed table."""
        if self._pending_merge(name):
            raise IncompleteTableError(self.path(name))
        return self._stored(name)

    def read(self, name: str) -> DataFrame:
        """Read a committed table and register it as a temporary view of the same name."""
        df = self._scan(name)
        df.createOrReplaceTempView(name)
        return df

    def read_partitions(self, name: str, filter_df: DataFrame) -> DataFrame:
        """Read only the table partitions whose values appear in ``filter_df``."""
        table_df = self.read(name)
        layout = self._stored(name).layout
        return (
            table_df.where(build_pushdown_filter(filter_df, layout[0]))
            if layout
            else table_df
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: Sequence[str] = (),
        from_files: bool = False,
    ) -> DataFrame:
        """Create or replace a table and read it back. ``rows`` may be derived from the table itself.

        Set ``from_files`` for a direct file scan: rows are counted first and shuffled only if needed to avoid small files.
        """
        if not self.is_done(name):
            with _apply_write_layout(rows, layout, from_files) as output_df:
                self._write_version(name, output_df, layout)
        return self.read(name)

    def replace_observing(
        self,
        name: str,
        rows: DataFrame,
        metrics: Mapping[str, Column],
        layout: Sequence[str] = (),
        from_files: bool = False,
        spread: PartitionStats | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Like ``replace``, but also return one row of ``metrics`` (non-distinct aggregates) without an extra scan.

        Metrics are observed in the write stage, after the last shuffle, where retried tasks are counted only once.
        With ``from_files``, rows are counted first only if ``spread`` is missing or cannot decide whether to shuffle.
        """
        aggregates = [metric.alias(label) for label, metric in metrics.items()]
        observed_metrics = {}
        if not self.is_done(name):
            observation = Observation()
            with _apply_write_layout(rows, layout, from_files, spread) as output_df:
                self._write_version(
                    name,
                    _with_task_id(output_df)
                    .observe(observation, *aggregates)
                    .drop(_TASK_ID_COLUMN),
                    layout,
                )
            observed_metrics = observation.get
        table_df = self.read(name)
        metrics_df = _with_task_id(table_df).agg(*aggregates)
        if not observed_metrics:
            return table_df, metrics_df
        return table_df, self.spark.createDataFrame(
            pa.Table.from_pylist([observed_metrics], to_arrow_schema(metrics_df.schema))
        )

    @contextmanager
    def drafting(self) -> Iterator[Warehouse]:
        """Yield a staging warehouse in which tables can be replaced, unregistered and validated in isolation.

        If the block exits normally, all its changes are committed atomically. If it raises, or the job stops before
        the commit, every table is left unchanged. Appends, merges and exports are not part of the transaction.
        """
        staging = _StagingWarehouse(self)
        try:
            yield staging
        except BaseException:
            for _, version in staging.versions:
                version.remove()
            raise
        self._switch_together(staging.notes)
        for name, version in staging.versions:
            self._adopt(name, version)
            if self.has(name):
                self._refresh_view(name)

    def export(self, name: str, rows: DataFrame, order: Sequence[Column] = ()) -> None:
        """Create or atomically replace a CSV export. If ``order`` is given, write a single sorted file."""
        with VersionedOutput(
            self.spark, self.claim(_EXPORTS_DIR, name)
        ).replacing() as path:
            csv_files.write_csv(rows, path, order)

    def declare(
        self,
        name: str,
        schema: StructType,
        layout: Sequence[str] = (),
        version: str | None = None,
    ) -> None:
        """Register the files in a table's directory, or in its ``version`` subdirectory, under the table name."""
        metadata = {
            "schema": schema.jsonValue(),
            "layout": list(layout),
            "version": version,
            "run_id": self.run_id,
        }
        self._write_note(name, metadata)

    def withdraw(self, name: str) -> None:
        """Unregister a stale table without deleting its files."""
        for metadata_name in filter(self._note, (name, f"{name}.merge")):
            self._write_note(metadata_name, None)

    def append(self, name: str, rows: DataFrame, layout: Sequence[str] = ()) -> None:
        """Append rows without rewriting any file. Not atomic: an interrupted job may leave a partial append."""
        if not self.has(name):
            self.replace(name, rows, layout)
            return
        self.finish_merge(name)
        self._write(name, rows, "append", **_TASK_COMMIT_OPTIONS)
        self._refresh_view(name)

    def append_missing(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        layout: Sequence[str] = (),
    ) -> None:
        """Append the rows whose non-null key is not yet in the table, without rewriting any file."""
        if not self.has(name):
            self.replace(name, rows, layout)
            return
        self.finish_merge(name)
        existing_df = self.read_partitions(name, rows)
        self.append(
            name,
            rows.join(existing_df.select(*keys), list(keys), "left_anti").select(
                *existing_df.columns
            ),
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        layout: Sequence[str] = (),
    ) -> None:
        """Insert rows, replacing all existing rows with the same key. The key must determine the partition."""
        self.merge(
            name,
            rows,
            lambda existing_df, new_df: anti_join(
                existing_df, new_df, keys
            ).unionByName(new_df),
            layout,
        )

    def merge(
        self,
        name: str,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        layout: Sequence[str] = (),
    ) -> None:
        """Overwrite only the partitions affected by ``rows`` with ``merge_fn(existing_df, rows)``.

        The result is fully staged before any partition is overwritten. If the overwrite is interrupted, the next
        merge first replays it from the staged copy. A missing table is created with ``layout``.
        """
        if not self.has(name):
            self.replace(name, merge_fn(rows.limit(0), rows), layout)
            return
        self.finish_merge(name)
        staging_dir = files.ManagedDirectory(self.spark, self.path("_staged"), name)
        self._staged[staging_dir.path] = staging_dir
        with scratch.cached(rows):
            merge_fn(self.read_partitions(name, rows), rows).write.options(
                **_ROW_GROUP_OPTIONS
            ).parquet(staging_dir.path)
        self._write_note(
            f"{name}.merge",
            {"staged": staging_dir.path, "version": self._note(name).get("version")},
        )
        self.finish_merge(name)

    def finish_merge(self, name: str) -> None:
        """Commit a table's pending merge, if any. Writers that read the table before merging must call this first."""
        if pending := self._pending_merge(name):
            staged_df = self.spark.read.schema(self._stored(name).schema).parquet(
                pending["staged"]
            )
            self._write(
                name,
                staged_df,
                "overwrite",
                from_files=True,
                partitionOverwriteMode="dynamic",
            )
            self._write_note(f"{name}.merge", None)
            self._refresh_view(name)
            if pending["staged"] in self._staged:
                self._staged.pop(pending["staged"]).remove()
            else:
                log.warning(
                    "%s, left by an earlier run, is no longer needed and can be deleted.",
                    pending["staged"],
                )

    def _refresh_view(self, name: str) -> None:
        """Recreate a table's view after its files change, because views cache their file listing."""
        self.read(name)

    def _stored(self, name: str) -> TableMetadata:
        if (metadata := self._note(name)) is None:
            raise IncompleteTableError(self.path(name))
        folder = (
            self.path(name, metadata["version"])
            if metadata.get("version")
            else self.path(name)
        )
        return TableMetadata(
            folder, StructType.fromJson(metadata["schema"]), metadata["layout"]
        )

    def _scan(self, name: str) -> DataFrame:
        folder, schema, _ = self.describe(name)
        return self.spark.read.schema(schema).parquet(folder).select(*schema.names)

    def _versions(self, name: str) -> list[str]:
        return [
            entry
            for entry in files.list_directory(self.spark, self.path(name))
            if entry.startswith(f"{_VERSION_PREFIX}-")
        ]

    def _pending_merge(self, name: str) -> dict | None:
        """Return the metadata of an unfinished merge, unless the table has since been replaced."""
        pending = self._note(f"{name}.merge")
        return (
            pending
            if pending
            and pending.get("version") == (self._note(name) or {}).get("version")
            else None
        )

    def _write_version(self, name: str, rows: DataFrame, layout: Sequence[str]) -> None:
        version = files.ManagedDirectory(self.spark, self.claim(name), _VERSION_PREFIX)
        try:
            rows.write.options(**_ROW_GROUP_OPTIONS).partitionBy(*layout[:1]).parquet(
                version.path
            )
        except BaseException:
            version.remove()
            raise
        self.declare(name, rows.schema, layout, version.name)
        self._adopt(name, version)

    def _adopt(self, name: str, version: files.ManagedDirectory) -> None:
        """Track a committed version and delete this run's older ones, retaining the previous one for active readers."""
        run_versions = self._own_versions.setdefault(name, [])
        run_versions.append(version)
        while len(run_versions) > 2:
            run_versions.pop(0).remove()

    def _write(
        self,
        name: str,
        rows: DataFrame,
        mode: str,
        from_files: bool = False,
        **options: str,
    ) -> None:
        folder, _, layout = self._stored(name)
        with _apply_write_layout(rows, layout, from_files) as output_df:
            output_df.write.mode(mode).options(
                **_ROW_GROUP_OPTIONS, **options
            ).partitionBy(*layout[:1]).parquet(folder)

    def _note(self, name: str) -> dict | None:
        metadata = files.read_metadata(self.spark, self._note_path(name))
        if metadata and _SWITCH_KEY in metadata:
            return metadata["after" if self._note(metadata[_SWITCH_KEY]) else "before"]
        return metadata

    def _switch_together(self, metadata_updates: Mapping[str, dict | None]) -> None:
        """Commit updates atomically: write the old and new state to each metadata file, then one shared commit marker."""
        commit_marker = f"{uuid.uuid4().hex}.{_SWITCH_KEY}"
        for name, metadata in metadata_updates.items():
            self._write_note(
                name,
                {
                    _SWITCH_KEY: commit_marker,
                    "before": self._note(name),
                    "after": metadata,
                },
            )
        self._write_note(commit_marker, {"notes": list(metadata_updates)})

    def _write_note(self, name: str, metadata: dict | None) -> None:
        files.write_metadata(self.spark, self._note_path(name), metadata)

    def _note_path(self, name: str) -> str:
        return self.path(_METADATA_DIR, f"{name}.json")


class _StagingWarehouse(Warehouse):
    """A warehouse that buffers metadata changes in memory and does not register views."""

    def __init__(self, warehouse: Warehouse):
        vars(self).update(vars(warehouse))
        self.notes: dict[str, dict | None] = {}
        self.versions: list[tuple[str, files.ManagedDirectory]] = []
        self._published = warehouse

    def read(self, name: str) -> DataFrame:
        return self._scan(name)

    def _adopt(self, name: str, version: files.ManagedDirectory) -> None:
        self.versions.append((name, version))

    def _note(self, name: str) -> dict | None:
        return self.notes[name] if name in self.notes else self._published._note(name)

    def _write_note(self, name: str, metadata: dict | None) -> None:
        self.notes[name] = metadata

    def _switch_together(self, metadata_updates: Mapping[str, dict | None]) -> None:
        self.notes.update(metadata_updates)


@contextmanager
def _apply_write_layout(
    rows: DataFrame,
    layout: Sequence[str],
    from_files: bool,
    spread: PartitionStats | None = None,
) -> Iterator[DataFrame]:
    """Yield the rows partitioned and sorted for ``layout``. The write must happen inside the ``with`` block."""
    if layout and from_files:
        with _use_small_splits(rows.sparkSession):
            if _has_enough_rows_per_file(rows, layout[0], spread):
                yield rows.sortWithinPartitions(*layout)
                return
    yield _rebalance_and_sort(rows, layout)


def _with_task_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_TASK_ID_COLUMN, F.spark_partition_id())


def _has_enough_rows_per_file(
    rows: DataFrame, partition_column: str, spread: PartitionStats | None
) -> bool:
    """Return whether tasks hold enough rows per table partition, on average, to write without a shuffle."""
    if spread:
        # Lower bound on output files: one per partition.
        # Upper bound: (file, partition) pairs times the average number of tasks per input file.
        max_files = spread.rows / _MIN_ROWS_PER_FILE
        if max_files < max(spread.partitions, 1):
            return False
        if max_files >= spread.pieces * math.ceil(
            rows.rdd.getNumPartitions() / len(rows.inputFiles())
        ):
            return True
    row_counts_df = (
        _with_task_id(rows.select(partition_column))
        .groupBy(_TASK_ID_COLUMN, partition_column)
        .count()
    )
    return (row_counts_df.agg(F.avg("count")).first()[0] or 0) >= _MIN_ROWS_PER_FILE


@contextmanager
def _use_small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size so tasks can sort without spilling. The setting is session-wide, hence the lock."""
    with _split_size_lock:
        original_split_size = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
        spark.conf.set(
            _MAX_PARTITION_BYTES_KEY,
            min(files.parse_byte_size(spark, original_split_size), _SORTED_SPLIT_BYTES),
        )
        try:
            yield
        finally:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_split_size)


def _rebalance_and_sort(rows: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Shuffle and sort so each table partition is written as a few files. Rebalancing splits oversized ones further."""
    if not layout:
        return rows
    salted_df = rows.withColumn(
        "_salt", F.spark_partition_id() % _WRITERS_PER_PARTITION
    )
    return (
        salted_df.hint("rebalance", layout[0], "_salt")
        .drop("_salt")
        .sortWithinPartitions(*layout)
    )
