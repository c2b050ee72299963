"""Splits documents into training sequences whose lengths are powers of two (Pouransari et al., 2024).

Each document is split by the binary decomposition of its length, and chunks of equal length form a bucket from which
batches are sampled. Sequences never cross document boundaries and need no padding.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.documents import to_keyed_texts, materialize
from failwatch.llm.tokenizing import (
    to_binary_array,
    encode_batches,
    broadcast_tokenizer,
)
from failwatch.llm.words import lengths_to_offsets, run_start_mask
from failwatch.operators.ordered import with_running_totals

# Columns that identify a contiguous range of rows read in order by one task.
_FILE_SPLIT_KEYS = ["file", "split", "task"]
_CHUNKS_SCHEMA = """
    file string, split long, task int, number long, doc_id long, start long, length long, doc_tokens long, ids binary
"""


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 1024,
    in_file_order: bool = False,
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``length``, ``doc_id``, ``start``, ``doc_tokens`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. It is split into as many
    ``max_length`` sequences as fit, then one per set bit of the remainder, longest first. ``start`` is the sequence's
    token offset within the document, and ``ids`` holds little-endian unsigned 32-bit integers.

    Sequence ids are consecutive from 0 and assigned bucket by bucket, longest first, so a range of ids is a batch of
    equal-length sequences. Each bucket is ordered by ``doc_id`` and ``start``, regardless of partitioning.

    With ``in_file_order``, sequences instead follow the row order of the files behind ``docs``, taken in Spark's
    part-file order. This preserves the order of a table that was written sorted, such as a mix, without a shuffle.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicate rows and rows with
    duplicate or null ids. Empty input returns no rows, and extra columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_split = defaultdict(Counter)
        for batch, ids, offsets in encode_batches(
            _slice_by_file_split(batches), tokenizer, end_id
        ):
            bucket_counts = counts_by_split[
                batch["file"][0].as_py(), batch["split"][0].as_py()
            ]
            doc_indices, lengths = decompose(np.diff(offsets), max_length)
            chunk_offsets = lengths_to_offsets(lengths)
            chunk_numbers = np.zeros_like(lengths)
            for length in np.unique(lengths):
                (chunk_indices,) = (lengths == length).nonzero()
                chunk_numbers[chunk_indices] = bucket_counts[length] + np.arange(
                    len(chunk_indices)
                )
                bucket_counts[length] += len(chunk_indices)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(doc_indices) for name in _FILE_SPLIT_KEYS
                    },
                    "number": chunk_numbers,
                    "doc_id": batch["key"].field("doc_id").take(doc_indices),
                    "start": chunk_offsets[:-1] - offsets[doc_indices],
                    "length": lengths,
                    "doc_tokens": np.diff(offsets)[doc_indices],
                    "ids": to_binary_array(ids, chunk_offsets),
                }
            )

    texts = to_keyed_texts(docs)
    split_columns = (F.input_file_name(), F.input_file_block_start())
    if not in_file_order:
        texts = texts.repartitionByRange("key").sortWithinPartitions("key")
        split_columns = (F.lit(""), F.lit(0).cast("long"))
    chunks = materialize(
        texts.withColumns(
            dict(zip(_FILE_SPLIT_KEYS, (*split_columns, F.spark_partition_id())))
        ).mapInArrow(chunk_documents, _CHUNKS_SCHEMA)
    )
    sort_order = [F.desc("length"), F.length("file"), *map(F.col, _FILE_SPLIT_KEYS)]
    chunk_counts = with_running_totals(
        chunks.groupBy("length", *_FILE_SPLIT_KEYS).count(), [], sort_order, ["count"]
    )
    id_offsets = materialize(
        chunk_counts.select(
            "length",
            *_FILE_SPLIT_KEYS,
            (F.col("running_count") - F.col("count")).alias("first")
        )
    )
    return chunks.join(id_offsets, ["length", *_FILE_SPLIT_KEYS]).select(
        (F.col("first") + F.col("number")).alias("sequence_id"),
        "length",
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences to a new directory as Parquet, partitioned by length."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(output_dir)


def decompose(doc_tokens: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, in order."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // powers
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_tokens)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(powers, len(doc_tokens)), counts.ravel())


def _slice_by_file_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches wherever the input file or file split changes."""
    for batch in batches:
        file_indices = batch["file"].dictionary_encode().indices.to_numpy()
        boundaries = np.flatnonzero(
            run_start_mask(file_indices) | run_start_mask(batch["split"].to_numpy())
        )
        yield from (
            batch[start:end]
            for start, end in zip(boundaries, [*boundaries[1:], len(batch)])
        )
