"""Detect benchmark contamination in a corpus using Wu-Manber multi-pattern search.

Here a word is a run of digits, letters and non-ASCII characters, with A to Z lowercased, so matching ignores
punctuation and whitespace. Words are encoded with the benchmark's vocabulary and compared by exact word id; hashes
are only used to find candidate positions.

The benchmark is split into *shards* of bounded size. Each shard is compiled, broadcast and matched in one pass over
the texts, which are never shuffled. Only the per-shard findings are joined.
"""

import pickle
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failwatch.llm.documents import (
    KEY_TYPE,
    to_keyed_rows,
    to_keyed_texts,
    let,
    materialize,
    text_or_empty,
)
from failwatch.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    split_words,
    run_start_mask,
    slice_text_batches,
)
from failwatch.llm.wu_manber import WuManberMatcher
from failwatch.operators.ordered import with_running_totals
from failwatch.operators.sifting import bloom_split

# A compiled shard is about fifteen times the size of its text.
SHARD_BYTES = 2**23

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_UNKNOWN_WORD_ID = 0
_FINDINGS_SCHEMA = f"key {KEY_TYPE}, n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"


class BenchmarkShard:
    """Matchers for the distinct word n-grams of a benchmark shard, with an inverted index from n-gram to items."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        words, offsets = split_words(
            pc.ascii_lower(items["text"].combine_chunks()), _IS_WORD_BYTE
        )
        self._codes = {
            word: word_id
            for word_id, word in enumerate(
                words.dictionary.to_pylist(), _UNKNOWN_WORD_ID + 1
            )
        }
        word_ids = self._encode(words)
        word_counts = np.diff(offsets)

        self.matchers: list[WuManberMatcher] = []
        postings = [np.zeros(0, np.int64)]
        ngram_lengths = np.minimum(word_counts, window)
        for length in np.unique(ngram_lengths[word_counts > 0]):
            (item_indices,) = (ngram_lengths == length).nonzero()
            ngram_counts = word_counts[item_indices] - length + 1
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[
                concat_ranges(offsets[item_indices], ngram_counts)
            ]
            patterns, local_ids = np.unique(
                ngrams.view(f"V{ngrams.itemsize * length}").ravel(), return_inverse=True
            )
            id_offset = sum(len(matcher.patterns) for matcher in self.matchers)
            postings.append(
                np.unique(
                    (id_offset + local_ids) << 32
                    | np.repeat(item_indices, ngram_counts)
                )
            )
            self.matchers.append(
                WuManberMatcher(patterns.view(ngrams.dtype).reshape(-1, length))
            )
        pattern_ids, self._holders = np.divmod(np.concatenate(postings), 2**32)
        self._first_holders = lengths_to_offsets(np.bincount(pattern_ids))

    def search(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's ``n_words``, the ``spans`` covered by matches, and the matching ``item_ids``."""
        words, offsets = split_words(pc.ascii_lower(texts), _IS_WORD_BYTE)
        starts, ends, pattern_ids = self._occurrences(self._encode(words))
        # The texts were searched as one concatenated sequence, so drop matches that cross a text boundary.
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = ends <= offsets[text_indices + 1]
        text_indices, starts, ends, pattern_ids = (
            column[in_bounds] for column in (text_indices, starts, ends, pattern_ids)
        )
        return {
            "n_words": pa.array(np.diff(offsets)),
            "spans": _covered_spans(text_indices, starts, ends, offsets),
            "item_ids": self._items(text_indices, pattern_ids, len(texts)),
        }

    def _encode(self, words: pa.DictionaryArray) -> np.ndarray:
        word_ids = [
            self._codes.get(word, _UNKNOWN_WORD_ID)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        return np.array(word_ids, np.int32)[words.indices.to_numpy()]

    def _occurrences(self, word_ids: np.ndarray) -> np.ndarray:
        """Return all matches as three rows (starts, ends and pattern ids), sorted by start."""
        matches = [np.zeros((3, 0), np.int64)]
        id_offset = 0
        for matcher in self.matchers:
            starts, local_ids = matcher.search(word_ids)
            matches.append(
                np.stack([starts, starts + matcher.length, id_offset + local_ids])
            )
            id_offset += len(matcher.patterns)
        all_matches = np.hstack(matches)
        return all_matches[:, np.argsort(all_matches[0])]

    def _items(
        self, text_indices: np.ndarray, pattern_ids: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        """Look up matching item ids one text at a time, so that no lookup exceeds the shard's total postings."""
        bounds = np.searchsorted(text_indices, np.arange(num_texts + 1))
        item_indices = [np.zeros(0, np.int64)]
        counts = np.zeros(num_texts, np.int64)
        for text_index in np.unique(text_indices):
            matched_ids = np.unique(
                pattern_ids[bounds[text_index] : bounds[text_index + 1]]
            )
            starts = self._first_holders[matched_ids]
            item_indices.append(
                np.unique(
                    self._holders[
                        concat_ranges(
                            starts, self._first_holders[matched_ids + 1] - starts
                        )
                    ]
                )
            )
            counts[text_index] = len(item_indices[-1])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), self.item_ids.take(np.concatenate(item_indices))
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Every n-gram of ``window`` words in an item is a search pattern, and a
    shorter item is matched in full. ``n_hit`` counts the words inside any match. Spans are maximal, use 0-based word
    offsets and have exclusive ends. ``item_ids`` lists the items with a matching n-gram, as sorted strings.

    Texts that are null or have no words match nothing on either side, and texts are never truncated. Every document
    gets a row, even if it or its id is null or duplicated. Benchmark rows with the same id, including null, form one
    item. An empty corpus returns no rows, an empty benchmark matches nothing, and extra columns are ignored.

    A shard holds at most ``shard_bytes`` of items plus one more item. This setting never affects the result.
    """
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    findings = _search_benchmark(docs, benchmark, window, shard_bytes)
    item_ids = F.sort_array(F.array_distinct("item_ids")).alias("item_ids")
    return findings.select(
        "key.doc_id", "n_words", n_hit.alias("n_hit"), "spans", item_ids
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_contamination`` finds no match, keeping all columns."""
    contaminated_keys = materialize(
        _search_benchmark(docs, benchmark, window, shard_bytes)
        .filter(F.size("spans") > 0)
        .select("key")
        .distinct()
    )
    candidate_docs, clean_docs = bloom_split(
        to_keyed_rows(docs), contaminated_keys, "key"
    )
    return clean_docs.union(
        candidate_docs.join(contaminated_keys, "key", "left_anti")
    ).select("doc.*")


def summarize_leaked_items(findings: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Aggregate ``find_contamination`` output by benchmark item, to show which items are still safe for evaluation.

    Each distinct ``item_id``, including null, gets a row with ``n_documents`` and the minimum document id as
    ``first_doc_id``; these are 0 and null for an item with no matches. Duplicate documents are all counted. Map-side
    aggregation avoids skew, so an item may match any fraction of the corpus. An empty benchmark returns no rows.
    """
    matches = findings.select(
        F.explode("item_ids").alias("item_id"), "doc_id", F.lit(1).alias("found")
    )
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"))
    by_item = matches.unionByName(items, allowMissingColumns=True).groupBy("item_id")
    return by_item.agg(
        F.count("found").alias("n_documents"), F.min("doc_id").alias("first_doc_id")
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = to_keyed_texts(docs)
    return reduce(
        _merge_findings,
        (
            _search_shard(texts, BenchmarkShard(items, window))
            for items in _iter_shards(benchmark, shard_bytes)
        ),
    )


def _iter_shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the items of each shard as an Arrow table. An empty benchmark yields one empty shard."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    with_sizes = items.withColumn(
        "bytes", F.octet_length(F.concat_ws(" ", "item_id", "text"))
    )
    with_totals = with_running_totals(
        with_sizes, [], [F.col("item_id"), F.sha2("text", 256)], ["bytes"]
    )
    shard_col = F.floor((F.col("running_bytes") - F.col("bytes")) / shard_bytes).alias(
        "shard"
    )
    sharded = materialize(with_totals.select(shard_col, "item_id", "text"))
    for (shard_id,) in sharded.select("shard").distinct().collect() or [(0,)]:
        yield sharded.filter(F.col("shard") == shard_id).toArrow()


def _search_shard(texts: DataFrame, shard: BenchmarkShard) -> DataFrame:
    # Use cloudpickle so that the shard's classes are shipped to executors that do not have the package installed.
    broadcast_shard = texts.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(shard)
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_shard = pickle.loads(broadcast_shard.value)
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"key": batch["key"], **local_shard.search(batch["text"])}
            )

    try:
        return materialize(texts.mapInArrow(search_partition, _FINDINGS_SCHEMA))
    finally:
        broadcast_shard.destroy()


def _covered_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merge matches, sorted by start, into maximal word spans for each text."""
    max_ends = np.maximum.accumulate(ends)
    is_span_start = run_start_mask(text_indices)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    text_starts = offsets[text_indices[is_span_start]]
    spans = pa.record_batch(
        {
            "start": starts[is_span_start] - text_starts,
            "end": max_ends[np.roll(is_span_start, -1)] - text_starts,
        }
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices[is_span_start], np.arange(len(offsets))),
        spans.to_struct_array(),
    )


def _merge_findings(findings: DataFrame, further: DataFrame) -> DataFrame:
    hits = (
        further.filter(F.size("spans") > 0)
        .select("key", F.struct("spans", "item_ids").alias("more"))
        .distinct()
    )
    combined = {
        name: F.coalesce(F.concat(name, f"more.{name}"), name)
        for name in ("spans", "item_ids")
    }
    joined = findings.join(materialize(hits), "key", "left")
    return materialize(
        joined.withColumns(
            {"spans": _merge_spans(combined["spans"]), "item_ids": combined["item_ids"]}
        ).drop("more")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping spans. With starts and ends sorted separately, a start after the previous end marks a gap."""

    def split_at_gaps(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (start > F.get(ends, i - 1)) | (i == 0)
        )
        merged_ends = F.filter(
            ends, lambda end, i: (F.get(starts, i + 1) > end) | (i == F.size(ends) - 1)
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return let(
        starts,
        lambda sorted_starts: let(
            ends, lambda sorted_ends: split_at_gaps(sorted_starts, sorted_ends)
        ),
    )
