"""Writes a corpus as compressed token ids ordered by document id, and reads it back.

A token folder contains two Parquet tables, so that Spark can commit it safely on any file system:

- ``frames``: one file per *shard*, a range of document ids. A frame stores whole documents: their ``doc_ids`` and
  ``lengths``, the frame's ``start`` token offset within the shard, and the token ids in range-coded ``blocks``.
- ``shards``: the global token offset ``shard_start`` of each shard. It is written last and marks the folder complete.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failwatch.llm.documents import text_or_empty
from failwatch.llm.range_coder import decode_blocks, encode_blocks
from failwatch.llm.tokenizing import (
    to_binary_array,
    encode_batches,
    broadcast_tokenizer,
)
from failwatch.llm.words import lengths_to_offsets

FRAMES_SCHEMA = "shard int, start long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
SHARDS_SCHEMA = "shard int, shard_start long"

# Range coding is vectorized across blocks. Larger batches amortize the per-step overhead; smaller ones use less memory.
_BLOCKS_PER_BATCH = 2048


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 4096,
) -> None:
    """Tokenize every text, append ``end_id`` and write a token folder, which must not already exist.

    A null or empty text is encoded as just the end id. Null document ids sort last, ties are broken by a hash of the
    text, and duplicate rows are all written. A long text spans as many blocks as it needs.
    Extra columns are ignored, and empty input produces a folder that reads back as no rows.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frames in _batch_frames(
            _iter_frames(encode_batches(batches, tokenizer, end_id), block_ids)
        ):
            encoded_blocks = iter(
                encode_blocks([ids for frame in frames for ids in frame["blocks"]])
            )
            rows = [
                frame | {"blocks": list(islice(encoded_blocks, len(frame["blocks"])))}
                for frame in frames
            ]
            int64_list = pa.list_(pa.int64())
            field_types = (
                pa.int32(),
                pa.int64(),
                int64_list,
                int64_list,
                pa.list_(pa.binary()),
            )
            yield pa.RecordBatch.from_pylist(rows, pa.schema(zip(rows[0], field_types)))

    # Duplicate rows are interchangeable, so the last key is only a salt that spreads many duplicates across shards.
    sort_keys = F.asc_nulls_last("doc_id"), "digest", "origin"
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    texts = texts.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = shards.select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    shards.mapInArrow(encode_partition, FRAMES_SCHEMA).write.parquet(
        f"{folder}/frames", compression="none"
    )

    frame_token_count = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    shard_sizes = (
        _read_table(spark, folder, "frames", FRAMES_SCHEMA)
        .groupBy("shard")
        .agg(F.sum(frame_token_count).alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the read with ``CorruptBlockError``.
    """

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frames in _batch_frames(
            frame.as_py() for batch in batches for frame in batch.to_struct_array()
        ):
            decoded_blocks = iter(
                decode_blocks(
                    list(chain.from_iterable(frame["blocks"] for frame in frames))
                )
            )
            for frame in frames:
                ids = np.concatenate(list(islice(decoded_blocks, len(frame["blocks"]))))
                offsets = lengths_to_offsets(frame["lengths"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                        "start": frame["shard_start"] + frame["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets),
                    }
                )

    # The shards table is safe to broadcast: it has one small row per write task.
    frames = _read_table(spark, folder, "frames", FRAMES_SCHEMA).join(
        F.broadcast(_read_table(spark, folder, "shards", SHARDS_SCHEMA)), "shard"
    )
    return frames.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{name}")


def _iter_frames(
    encoded_batches: Iterable[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
    block_ids: int,
) -> Iterator[dict]:
    """Yield one frame per batch of documents, with its token ids split into uncompressed blocks."""
    start = 0
    for batch, ids, offsets in encoded_batches:
        yield {
            "shard": batch["shard"][0].as_py(),
            "start": start,
            "doc_ids": batch["doc_id"].to_pylist(),
            "lengths": np.diff(offsets),
            "blocks": [ids[i : i + block_ids] for i in range(0, len(ids), block_ids)],
        }
        start += len(ids)


def _batch_frames(frames: Iterable[dict]) -> Iterator[list[dict]]:
    batch, n_blocks = [], 0
    for frame in frames:
        batch.append(frame)
        n_blocks += len(frame["blocks"])
        if n_blocks >= _BLOCKS_PER_BATCH:
            yield batch
            batch, n_blocks = [], 0
    if batch:
        yield batch
