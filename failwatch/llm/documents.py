"""Document keys, and helpers for joining results computed without the text back to their documents."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failwatch.sources import scratch

_KEY_FIELDS = "doc_id: bigint, digest: bigint"
KEY_TYPE = f"struct<{_KEY_FIELDS}>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_conf_lock = Lock()
_active_writers: Counter[SparkSession] = Counter()
_original_confs: dict[SparkSession, dict[str, str]] = {}


def text_or_empty() -> Column:
    """Return the ``text`` column, with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join ``key`` that is equal for rows with the same id, text and ``extra_cols``.

    The key is cast to the exact type it has when read back from storage, so rows stay partitioned by it after a join
    with a materialized table.
    """
    fields = ", ".join([_KEY_FIELDS, *(f"{name}: string" for name in extra_cols)])
    return (
        F.struct("doc_id", F.xxhash64(text_or_empty()), *extra_cols)
        .cast(f"struct<{fields}>")
        .alias("key")
    )


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of every row."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def to_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each row's ``key`` and nest the row in a ``doc`` struct to avoid column name collisions."""
    return docs.select(document_key(*extra_cols), F.struct("*").alias("doc"))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back, releasing its upstream shuffle files.

    Skew join optimization is forced during the write, regardless of session settings. Spark cannot split a skewed
    join that directly reads an aggregate on the same key, so materialize such an aggregate before joining it back.
    """
    with _materialization_conf(df.sparkSession):
        return scratch.materialize(df)


@contextmanager
def _materialization_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup and skew join optimization.

    The settings are session-wide, so the first concurrent writer enables them and the last one restores them.
    """
    with _conf_lock:
        if not _active_writers[spark]:
            _original_confs[spark] = {
                name: spark.conf.get(name)
                for name in (_SHUFFLE_CLEANUP_CONF, _SKEW_JOIN_CONF)
            }
            for name in _original_confs[spark]:
                spark.conf.set(name, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                for name, value in _original_confs.pop(spark).items():
                    spark.conf.set(name, value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]
