"""Sinks and triggers for streaming queries.

Each query keeps its checkpoint in the warehouse, so it resumes where it left off after a restart. No query uses
a watermark, so late data is never dropped.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from failwatch.sources import scratch
from failwatch.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class WarehouseSinks:
    """Streaming sinks that write to a warehouse.

    ``every`` is the trigger interval, such as "1 minute". If it is unset, queries process the available data and stop.
    ``state_partitions`` is fixed when a query first starts, and defaults to the session's shuffle partitions.
    """

    warehouse: Warehouse
    every: str | None = None
    state_partitions: int | None = None

    def append(
        self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> StreamingQuery:
        """Append each row exactly once to a table owned by this query."""
        writer = df.writeStream.format("parquet").option(
            "path", self.warehouse.claim(table)
        )
        query = self._start(table, writer.partitionBy(*partition_by))
        self.warehouse.declare(table, df.schema, partition_by)
        return query

    def update(
        self, name: str, df: DataFrame, batch_fn: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each micro-batch's new or updated rows. A batch may be replayed after a crash."""
        return self.update_numbered(name, df, lambda batch_df, _: batch_fn(batch_df))

    def update_numbered(
        self, name: str, df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Like ``update``, but also pass the batch ID to ``batch_fn`` so that it can detect replays.

        The batch is materialized first, so the state is updated only once however often ``batch_fn`` reads it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.written(batch_df, self.warehouse.spark) as materialized_df:
                batch_fn(materialized_df, batch_id)

        return self._start(
            name, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", self.warehouse.path("_checkpoints", name)
        ).trigger(**trigger)
        # Shuffle partitions have no per-query option, so override the session config, which the query copies on start.
        conf = self.warehouse.spark.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(_SHUFFLE_PARTITIONS_KEY, self.state_partitions or original_partitions)
        try:
            return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
