"""Computes exact token statistics from a histogram of document lengths.

The corpus is tokenized once. A corpus of n tokens has at most sqrt(2n) + 1 distinct document lengths, so the
histogram is small, and all later statistics are derived from its suffix sums without rereading the texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.documents import materialize, text_or_empty
from failwatch.llm.tokenizing import encode_batches, broadcast_tokenizer
from failwatch.operators.ordered import with_running_totals


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct ``length`` in tokens, with the number of ``documents`` of that length and:

    - ``documents_at_least`` and ``tokens_at_least``: the document and token counts for that length or longer;
    - ``truncated_tokens``: the tokens remaining if every document is truncated to that length;
    - ``total_documents`` and ``total_tokens``.

    Null and empty texts have length 0. Duplicate rows all count, and empty input returns an empty histogram.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, offsets in encode_batches(batches, tokenizer):
            yield pa.record_batch({"length": np.diff(offsets)})

    lengths = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_tokens, "length long"
    )
    counts = materialize(
        lengths.groupBy("length").agg(
            F.count("*").alias("documents"), F.sum("length").alias("tokens")
        )
    )
    shorter_doc_tokens = F.col("total_tokens") - F.col("running_tokens")
    return with_running_totals(
        counts, [], [F.desc("length")], ["documents", "tokens"]
    ).select(
        "length",
        "documents",
        F.col("running_documents").alias("documents_at_least"),
        F.col("running_tokens").alias("tokens_at_least"),
        (shorter_doc_tokens + F.col("length") * F.col("running_documents")).alias(
            "truncated_tokens"
        ),
        "total_documents",
        "total_tokens",
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for truncation at each ``context_limit``."""
    limit = F.col("context_limit")
    exceeds_limit = F.col("length") > F.col("context_limit")
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    long_docs = F.max(F.when(exceeds_limit, F.col("documents_at_least")).otherwise(0))
    long_doc_tokens = F.max(
        F.when(exceeds_limit, F.col("tokens_at_least")).otherwise(0)
    )
    tokens_lost = long_doc_tokens - limit * long_docs
    return with_limits.groupBy(limit).agg(
        long_docs.alias("documents_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``length`` whose cumulative document fraction reaches it."""
    exact_probabilities = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    cumulative_docs = (
        F.col("total_documents") - F.col("documents_at_least") + F.col("documents")
    )
    with_probabilities = histogram.withColumn("share", F.explode(exact_probabilities))
    candidates = with_probabilities.filter(
        cumulative_docs >= F.col("share") * F.col("total_documents")
    )
    return candidates.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("length").alias("length")
    )
