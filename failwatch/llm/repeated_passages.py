"""Removes passages that occur more than once in a corpus, using recompression to detect them.

Each window of words has an *anchor*, a high-level symbol shared by all copies of the window. Consecutive windows with
the same anchor form a *segment*, so the shuffle moves about one row per twelve words. Detection has three stages:

1. Count anchors. A segment with a unique anchor contains no duplicates, which rules out most of the corpus.
2. Count the remaining segments by content hash. If a segment occurs more than once, all its windows are duplicates.
3. Where distinct segments (*variants*) share an anchor, compare one copy of each window by window.

Passages are considered equal if both their anchor and an independent hash of their words, keyed with a secret, match.
Every stage aggregates before the shuffle and joins the counts back, so a passage can have any number of copies. Texts
without duplicates are not shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.documents import KEY_TYPE, to_keyed_texts, materialize
from failwatch.llm.recompression import find_window_anchors
from failwatch.llm.words import (
    hash_spans,
    hash_words,
    generate_hash_key,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_text_batches,
    find_word_starts,
)
from failwatch.operators.sifting import bloom_split, bloom_join

# A segment's repeated windows are stored as a bitmask, which must fit in one long.
_MAX_SEGMENT_LENGTH = 62


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs at another position.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as zero-based word
    indices with exclusive ends, and the remaining ``text``. Whitespace following a removed word is removed too.

    All copies are removed, including those within one document, and windows are matched against the original input.
    Duplicate rows count as copies whether their ids are equal, different or null. Texts shorter than a window are
    unchanged, and null texts become empty strings. Empty input returns no rows, and extra columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = to_keyed_texts(docs)
    hash_key = generate_hash_key()
    segments = materialize(_segment_texts(texts, window, hash_key)).select(
        "key", F.inline("segments")
    )

    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("uses"),
        (F.min("content") < F.max("content")).alias("varies"),
    )
    candidates = materialize(
        segments.join(materialize(anchors.filter("uses > 1").drop("uses")), "anchor")
    )

    variants = materialize(
        candidates.groupBy("anchor", "content", "varies", "windows").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("key", "first")).alias("sample"),
        )
    )
    partial = _find_repeated_windows(
        materialize(_hash_windows(texts, variants.filter("varies"), window, hash_key))
    )
    full = variants.filter("copies > 1").selectExpr(
        "anchor", "content", "shiftleft(1L, windows) - 1 as repeats"
    )
    bitmasks = materialize(
        partial.union(full)
        .groupBy("anchor", "content")
        .agg(F.bit_or("repeats").alias("repeats"))
    )

    matches = candidates.join(bitmasks, ["anchor", "content"])
    doc_matches = materialize(
        matches.groupBy("key").agg(
            F.collect_set(F.struct("first", "repeats")).alias("found")
        )
    )
    maybe_matched, unmatched = bloom_split(texts, doc_matches, "key")
    annotated = maybe_matched.join(doc_matches, "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return _remove_repeated_spans(annotated, window)


def _segment_texts(texts: DataFrame, window: int, hash_key: int) -> DataFrame:
    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            # An anchor depends only on its window, so the texts can be parsed as one concatenated sequence.
            word_hashes, keyed_hashes, offsets = hash_words(batch["text"], hash_key)
            anchors, occurrences = find_window_anchors(word_hashes, window)
            counts = np.maximum(np.diff(offsets) - window + 1, 0)
            starts = concat_ranges(offsets[:-1], counts)
            window_offsets = lengths_to_offsets(counts)

            is_segment_start = run_start_mask(occurrences[starts])
            is_segment_start[window_offsets[:-1][counts > 0]] = True
            if window > _MAX_SEGMENT_LENGTH:
                is_segment_start[::_MAX_SEGMENT_LENGTH] = True
            (segment_starts,) = is_segment_start.nonzero()
            starts = starts[segment_starts]
            num_windows = np.diff(segment_starts, append=len(is_segment_start))
            segment_offsets = np.searchsorted(segment_starts, window_offsets)
            fields = {
                "anchor": anchors[starts].view(np.int64),
                "content": hash_spans(
                    keyed_hashes, starts, starts + num_windows + window - 1
                ).view(np.int64),
                "first": (
                    starts - np.repeat(offsets[:-1], np.diff(segment_offsets))
                ).astype(np.int32),
                "windows": num_windows.astype(np.int32),
            }
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "segments": _to_list_array(segment_offsets, fields),
                }
            )

    segment_schema = "anchor: long, content: long, first: int, windows: int"
    return texts.mapInArrow(
        segment_batches, f"key {KEY_TYPE}, segments array<struct<{segment_schema}>>"
    )


def _hash_windows(
    texts: DataFrame, variants: DataFrame, window: int, hash_key: int
) -> DataFrame:
    """Compute the window ``hashes`` of each variant from one sample document that contains it."""
    request = F.struct("anchor", "content", "sample.first", "windows")
    requests = variants.groupBy("sample.key").agg(
        F.collect_list(request).alias("asked")
    )

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, keyed_hashes, offsets = hash_words(batch["text"], hash_key)
            anchors, contents, positions, counts = (
                field.to_numpy() for field in batch["asked"].flatten().flatten()
            )
            starts = concat_ranges(
                positions + np.repeat(offsets[:-1], batch["asked"].value_lengths()),
                counts,
            )
            hashes = hash_spans(keyed_hashes, starts, starts + window).view(np.int64)
            hash_lists = pa.ListArray.from_arrays(lengths_to_offsets(counts), hashes)
            yield pa.record_batch(
                {"anchor": anchors, "content": contents, "hashes": hash_lists}
            )

    sample_docs = bloom_join(texts, materialize(requests), "key").dropDuplicates(
        ["key"]
    )
    return sample_docs.mapInArrow(
        hash_batches, "anchor long, content long, hashes array<long>"
    )


def _find_repeated_windows(variants: DataFrame) -> DataFrame:
    """Return one row per variant window that also occurs in another variant, with its bit set in ``repeats``."""
    windows = variants.select(
        "anchor", "content", F.posexplode("hashes").alias("place", "hash")
    )
    repeated = materialize(
        windows.groupBy("anchor", "hash").count().filter("count > 1").drop("count")
    )
    return windows.join(repeated, ["anchor", "hash"]).selectExpr(
        "anchor", "content", "shiftleft(1L, place) as repeats"
    )


def _remove_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    def remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            word_starts, offsets = find_word_starts(batch["text"])
            span_rows, span_starts, span_ends = _covered_spans(batch["found"], window)
            span_offsets = np.searchsorted(span_rows, np.arange(len(batch) + 1))

            cleaned_texts = batch["text"].cast(pa.large_binary()).to_pylist()
            for row in np.unique(span_rows):
                text, spans = cleaned_texts[row], slice(
                    span_offsets[row], span_offsets[row + 1]
                )
                byte_offsets = np.append(
                    word_starts[offsets[row] : offsets[row + 1]], len(text)
                )
                keep_ranges = zip(
                    [0, *byte_offsets[span_ends[spans]]],
                    [*byte_offsets[span_starts[spans]], len(text)],
                )
                cleaned_texts[row] = b"".join(
                    text[start:end] for start, end in keep_ranges
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["key"].field("doc_id"),
                    "n_words": np.diff(offsets),
                    "n_removed": np.diff(
                        lengths_to_offsets(span_ends - span_starts)[span_offsets]
                    ),
                    "spans": _to_list_array(
                        span_offsets, {"start": span_starts, "end": span_ends}
                    ),
                    "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                }
            )

    spans_type = "array<struct<start: long, end: long>>"
    return texts.mapInArrow(
        remove_spans,
        f"doc_id long, n_words long, n_removed long, spans {spans_type}, text string",
    )


def _covered_spans(
    matches: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge repeated windows into maximal spans and return each span's row, start and exclusive end, in order."""
    segment_starts, bitmasks = (
        field.to_numpy() for field in matches.flatten().flatten()
    )
    rows = np.repeat(np.arange(len(matches)), matches.value_lengths().fill_null(0))
    set_bits = np.flatnonzero(
        np.unpackbits(bitmasks.astype("<i8").view(np.uint8), bitorder="little")
    )
    starts = np.sort((rows << 32 | segment_starts)[set_bits >> 6] + (set_bits & 63))
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = np.diff(starts) > window
    first_windows = starts[is_boundary[:-1]]
    last_windows = starts[is_boundary[1:]]
    return (
        first_windows >> 32,
        first_windows & 0xFFFFFFFF,
        (last_windows & 0xFFFFFFFF) + window,
    )


def _to_list_array(offsets: np.ndarray, fields: dict[str, np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
