"""Test repeated passage removal against a brute-force count of all sliding windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from failwatch.llm import definitions, queries
from failwatch.llm.recompression import find_window_anchors
from failwatch.llm.repeated_passages import remove_repeated_passages
from failwatch.llm.words import mix64, run_start_mask
from tests.llm.corpus import (
    HASH_COLLISION_WORDS,
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    run_reference_sql,
    read_corpus_rows,
    words_of,
)


def reference_remove_repeats(rows, window):
    words_by_doc = [words_of(row[1]) for row in rows]
    windows = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(passage for doc_windows in windows for passage in doc_windows)
    for row, words, doc_windows in zip(rows, words_by_doc, windows):
        removed = {
            i + offset
            for i, passage in enumerate(doc_windows)
            if counts[passage] > 1
            for offset in range(window)
        }
        remaining_words = (word for i, word in enumerate(words) if i not in removed)
        yield row[0], len(words), len(removed), frozenset(removed), *remaining_words


def run_remove_repeats(spark, rows, window):
    for row in remove_repeated_passages(documents(spark, rows), window).collect():
        removed = frozenset(
            i for span in row.spans for i in range(span.start, span.end)
        )
        yield row.doc_id, row.n_words, row.n_removed, removed, *words_of(row.text)


def test_corpus_matches_reference(spark, medium_dir):
    expected = run_reference_sql(
        definitions.REPEATED_PASSAGE_REMOVAL, medium_dir, "documents"
    )
    assert to_multiset(queries.repeated_passage_removal(spark, medium_dir)) == expected
    reference_rows = reference_remove_repeats(read_corpus_rows(medium_dir), 35)
    assert (
        to_multiset(
            (*row[:3], hashlib.sha256(" ".join(row[4:]).encode()).hexdigest())
            for row in reference_rows
        )
        == expected
    )


@pytest.mark.usefixtures("many_tasks", "saturated_filter")
@pytest.mark.parametrize("window", [3, 35, 100])
def test_boundary_length_excerpts_runs_and_periodic_texts(spark, window):
    rng = random.Random(window)
    source = generate_text(6000, 1).split()
    texts = [" ".join(source)]
    for seed in range(2, 80):
        start = rng.randrange(5800)
        length = window + rng.randint(-2, 3)
        texts.append(
            " ".join(
                [
                    generate_text(rng.randrange(20), seed),
                    *source[start : start + length],
                    generate_text(seed % 3, -seed),
                ]
            )
        )
    texts += [
        "a " * window,
        "b " * (window + 1),
        "c d " * window,
        "e e f " * 300,
        *[generate_text(window + 9, 99)] * 60,
    ]
    texts += [" ".join(rng.choices("xy", (9, 1), k=400)) for _ in range(10)]
    rows = list(enumerate(texts))
    assert to_multiset(run_remove_repeats(spark, rows, window)) == to_multiset(
        reference_remove_repeats(rows, window)
    )


def test_edge_case_rows_and_hash_collisions(spark):
    rows = edge_case_rows() + [
        (8, f"{context} {word}")
        for context in (generate_text(34, 8), "a " * 34)
        for word in HASH_COLLISION_WORDS
    ]
    assert to_multiset(run_remove_repeats(spark, rows, 35)) == to_multiset(
        reference_remove_repeats(rows, 35)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    cleaned_df = remove_repeated_passages(
        documents(spark, [(1, "é\t\tx y\nz  end\n"), (2, " x  y z"), (3, None)]),
        window=3,
    )
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        [(1, "é\t\tend\n"), (2, " "), (3, "")]
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize("vocabulary", [2, 3, 8, 5000])
def test_equal_windows_get_equal_anchors_regardless_of_context(vocabulary):
    rng = np.random.default_rng(vocabulary)
    source = rng.integers(1, vocabulary + 1, 3000)
    excerpts = [
        source[start : start + rng.integers(20, 70)]
        for start in rng.integers(0, 2900, 1000)
    ]
    word_hashes = mix64(np.concatenate(excerpts).astype(np.uint64))
    anchors, occurrences = find_window_anchors(word_hashes, 35)
    windows = [word_hashes[i : i + 35].tobytes() for i in range(len(anchors))]
    assert len(set(zip(windows, anchors))) == len(set(windows)) < len(windows)
    assert len(set(zip(windows, occurrences))) == len(windows)


def test_non_repetitive_text_has_low_anchor_density():
    _, occurrences = find_window_anchors(mix64(np.arange(50_000, dtype=np.uint64)), 35)
    assert run_start_mask(occurrences).mean() < 0.1
