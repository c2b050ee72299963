"""Groups spelling variants under their most frequent forms, using tiled prefix and suffix comparisons.

Two words have edit distance 1 if and only if their common prefix and suffix lengths sum to at least the longer length
minus one. Tasks test this for a whole *tile* (one block of words against another) on padded code point matrices.

Blocking eliminates most tiles. A word gets one entry per *range* of positions that may contain the edit, and can only
match words in the same *group*: those that share its blocking key, the characters before and after that range. Ranges
start as the two halves of a word and are bisected again wherever a group is oversized. The cost therefore grows
linearly with the vocabulary rather than quadratically, even if a third of the words share a stem. Tiles return match
counts and best matches, never pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.documents import materialize, text_or_empty
from failwatch.llm.words import run_start_mask

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# ``length`` is the length of the longer word in a pair, and the edit range covers its positions [``start``, ``end``).
_BLOCKING_KEYS = ("length", "start", "end", "outside")
_PADDING = -1
_CELLS_PER_TILE = 2**22


@dataclass(frozen=True)
class TilingConfig:
    """Size limits for partitioning the comparisons. Neither setting affects the result."""

    block_words: int = 64
    # A group with more words than this has its range bisected, down to a single position.
    frame_words: int = 512


def extract_words(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of the ``letters`` character class, with A-Z lowercased."""
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(f"[{letters}]+"), 0)).alias(
            "word"
        ),
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count ``n`` of each ``word`` meeting the minimum code point length and count. Duplicate rows all count."""
    long_words = occurrences.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame, dominance: float = 2, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Given rows of ``word`` and count ``n``, return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n_near`` counts the words that differ by one inserted, deleted or substituted code point. The most frequent of
    them is the ``form``, provided its count ``form_n`` is at least ``dominance`` times the word's; ties go to the
    smallest in code point order. The ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Null or empty words and words without a positive count are excluded. Words
    may have any length, extra columns are ignored, and empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or following forms might never end."
        )
    totals = (
        vocabulary.filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    words = materialize(totals.filter("n > 0"))

    partial_matches = _find_near_matches(
        _assign_blocking_keys(words, tiling.frame_words), tiling.block_words
    )
    best_match = F.min(F.struct((-F.col("best_n")).alias("rarity"), "best"))
    near_matches = partial_matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best_match.alias("nearest")
    )
    best_n = -F.col("nearest.rarity")
    is_dominant = best_n >= F.col("n") * dominance
    with_forms = materialize(
        words.join(near_matches, "word", "left").select(
            "word",
            F.when(is_dominant, F.col("nearest.best")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_dominant, best_n).alias("form_n"),
        )
    )
    with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def to_code_point_matrices(
    words: list[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward and reversed code point matrices, one row per position and one column per word, padded to ``width``."""
    char_mask = np.arange(width) < np.array(list(map(len, words)))[:, None]
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
    forward, backward = np.full((2, len(words), width), _PADDING, np.int32)
    forward[char_mask] = code_points
    backward[char_mask[:, ::-1]] = code_points
    return forward.T.copy(), backward.T[::-1].copy()


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of every column of ``left`` with every column of ``right``."""
    is_equal = left[:, :, None] == right[:, None, :]
    stride = 1
    while stride < len(is_equal):
        is_equal[stride:] &= is_equal[:-stride]
        stride *= 2
    return is_equal.sum(axis=0, dtype=np.int32)


def _assign_blocking_keys(words: DataFrame, frame_words: int) -> DataFrame:
    """Assign each word blocking keys whose ranges cover every position once, for matches of equal length or one longer."""
    word_length = F.length("word")
    entries = words.select(
        "word", "n", F.explode(F.array(word_length, word_length + 1)).alias("length")
    )
    entries = entries.withColumns({"start": F.lit(0), "end": F.col("length")})
    finalized = []
    while True:
        halves = _bisect_blocking_ranges(entries)
        splittable = halves.filter(F.col("end") - F.col("start") > 1)
        oversized_keys = materialize(
            splittable.groupBy(*_BLOCKING_KEYS)
            .count()
            .filter(F.col("count") > frame_words)
            .drop("count")
        )
        if oversized_keys.isEmpty():
            return reduce(DataFrame.unionByName, finalized, halves)
        flagged = materialize(
            halves.join(
                oversized_keys.withColumn("is_crowded", F.lit(True)),
                list(_BLOCKING_KEYS),
                "left",
            )
        )
        finalized.append(flagged.filter("is_crowded is null").drop("is_crowded"))
        entries = flagged.filter("is_crowded")


def _bisect_blocking_ranges(entries: DataFrame) -> DataFrame:
    start, end = F.col("start"), F.col("end")
    midpoint = F.shiftright(start + end, 1)
    halves = F.array(
        F.struct(start, midpoint.alias("end")), F.struct(midpoint.alias("start"), end)
    )
    affixes = F.concat(F.left("word", start), F.right("word", F.col("length") - end))
    return (
        entries.select("word", "n", "length", F.inline(halves))
        .filter(start < end)
        .withColumn("outside", affixes)
    )


def _find_near_matches(entries: DataFrame, block_words: int) -> DataFrame:
    """Return the match count and ``best`` match for each entry that has near matches in its group."""

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches):
            yield _count_near_matches(batch, block_words)

    partitioned = entries.repartition(*_BLOCKING_KEYS).sortWithinPartitions(
        *_BLOCKING_KEYS, F.desc("n"), "word"
    )
    return partitioned.mapInArrow(
        match_partition, "word string, n_near long, best string, best_n long"
    )


def _is_group_start(entries: pa.RecordBatch) -> np.ndarray:
    is_start = np.ones(len(entries), bool)
    is_start[1:] = reduce(
        pc.or_,
        (
            pc.not_equal(entries[name][1:], entries[name][:-1])
            for name in _BLOCKING_KEYS
        ),
    )
    return is_start


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted entries so that each batch has a single ``length`` and no group is split across batches."""
    pending = []
    for batch in filter(len, batches):
        entries = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(_is_group_start(entries))[-1]
        boundaries = [
            *np.flatnonzero(
                run_start_mask(entries["length"].to_numpy()[:last_group_start])
            ),
            last_group_start,
        ]
        yield from (
            entries[start:end] for start, end in zip(boundaries, boundaries[1:])
        )
        pending = [entries[last_group_start:]]
    yield from pending


def _count_near_matches(entries: pa.RecordBatch, block_words: int) -> pa.RecordBatch:
    """Compare word blocks that share a group. Groups are sorted by descending count, so the first match is the best."""
    n_entries = len(entries)
    length = entries["length"][0].as_py()
    group_ids = _is_group_start(entries).cumsum()
    starts = entries["start"].to_numpy()
    ends = entries["end"].to_numpy()
    forward, backward = to_code_point_matrices(entries["word"].to_pylist(), length)
    is_full_length = forward[-1] != _PADDING
    n_near = np.zeros(n_entries, np.int64)
    best_indices = np.full(n_entries, n_entries)

    def record_matches(is_near: np.ndarray, source: slice, target: slice) -> None:
        match_counts = is_near.sum(axis=1)
        n_near[source] += match_counts
        np.minimum(
            best_indices[source],
            target.start + is_near.argmax(axis=1),
            out=best_indices[source],
            where=match_counts > 0,
        )

    tile_size = max(min(block_words, int((_CELLS_PER_TILE / length) ** 0.5)), 1)
    for row_start in range(0, n_entries, tile_size):
        rows = slice(row_start, row_start + tile_size)
        for column_start in range(
            row_start,
            np.searchsorted(group_ids, group_ids[rows][-1], "right"),
            tile_size,
        ):
            columns = slice(column_start, column_start + tile_size)
            prefix = common_prefix_lengths(forward[:, rows], forward[:, columns])
            suffix = common_prefix_lengths(backward[:, rows], backward[:, columns])
            is_near = (prefix + suffix >= length - 1) & (
                is_full_length[rows, None] | is_full_length[columns]
            )
            # A pair can appear in several groups. Count it only in the one whose range contains its first mismatch.
            is_near &= (
                (group_ids[rows, None] == group_ids[columns])
                & (starts[columns] <= prefix)
                & (prefix < ends[columns])
            )
            record_matches(is_near, rows, columns)
            if column_start > row_start:
                record_matches(is_near.T, columns, rows)

    (matched_indices,) = n_near.nonzero()
    best_matches = entries.take(best_indices[matched_indices])
    columns = [
        entries["word"].take(matched_indices),
        n_near[matched_indices],
        best_matches["word"],
        best_matches["n"],
    ]
    return pa.record_batch(columns, ["word", "n_near", "best", "best_n"])


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``word`` that has a form. Pointer jumping doubles the hops followed per iteration."""
    links = with_forms.filter("form is not null").select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = materialize(links.join(links.toDF("root", "further"), "root", "left"))
        links = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further is not null").isEmpty():
            return links
