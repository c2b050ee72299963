"""Computes text statistics using built-in functions only, in time near linear in the text length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from failwatch.llm.documents import let
from failwatch.llm.words import WORD_PATTERN

REPEAT_WINDOW = 5
SEGMENT_WORDS = 200


def text_statistics(text: Column) -> Column:
    """Return a struct of long-typed counts for a non-null text.

    - ``n_words``: the word count; ``word_chars``: the code points in words;
    - ``n_symbols``: the symbols among those code points;
    - ``n_segments``: the fewest near-equal segments of at most ``SEGMENT_WORDS`` words, at least one;
    - ``n_fresh_words``: the distinct words per segment, summed over all segments;
    - ``n_mixed_words``: words containing a non-letter; ``n_capital_words``: words containing an uppercase letter;
    - ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by 5-grams that occur more than once, including the first occurrence.
    """

    def build_statistics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "n_segments": _count_segments(words),
            "n_fresh_words": _count_distinct_words_by_segment(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_mixed_words": F.regexp_count(text, F.lit(r"[^a-z\s\p{L}\p{M}]\S*")),
            "n_capital_words": F.regexp_count(text, F.lit(r"\p{Lu}\S*")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_statistics(words, lines)),
    )


def _count_segments(words: Column) -> Column:
    return F.greatest(F.ceil(F.size(words) / SEGMENT_WORDS), F.lit(1))


def _count_distinct_words_by_segment(words: Column) -> Column:
    n_segments = _count_segments(words)

    def add_segment(acc: Column, segment_number: Column) -> Column:
        start, end = (
            F.call_function("div", i * F.size(words), n_segments).cast("int")
            for i in (segment_number - 1, segment_number)
        )
        return acc + F.size(F.array_distinct(F.slice(words, start + 1, end - start)))

    return F.aggregate(F.sequence(F.lit(1), n_segments), F.lit(0), add_segment)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. A cheap hash check rules out most texts; the rest sort n-grams to find duplicates."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram_words(start)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram_words(start)))
    ngrams = F.transform(starts, build_ngram_struct)
    has_duplicate_hashes = (
        F.size(F.array_distinct(hashes)) <= F.size(words) - REPEAT_WINDOW
    )
    return F.when(
        has_duplicate_hashes,
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
