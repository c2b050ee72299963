"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from failwatch.sources.files import ManagedDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_dirs: list[ManagedDirectory] = []


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="failwatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared directory so that iterative algorithms can truncate lineage."""
    shared_dir = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    scratch_dir = ManagedDirectory(spark, get_shared_dir(spark), f"failwatch-{purpose}")
    _scratch_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block. DataFrames that read them become unusable."""
    initial_count = len(_scratch_dirs)
    try:
        yield
    finally:
        while len(_scratch_dirs) > initial_count:
            _scratch_dirs.pop().remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, so that it is computed only once.

    Spark knows the size of the written data, so joins broadcast it if it is small and shuffle it otherwise.
    """
    path = create_scratch_dir(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def written(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the data back with the given ``spark`` session and delete it on exit."""
    scratch_dir = ManagedDirectory(spark, get_shared_dir(spark), "failwatch-rows")
    try:
        rows.write.parquet(scratch_dir.path)
        yield spark.read.schema(rows.schema).parquet(scratch_dir.path)
    finally:
        scratch_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
