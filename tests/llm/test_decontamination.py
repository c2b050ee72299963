"""Test benchmark decontamination against a brute-force n-gram lookup. Benchmark items defined here are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from failwatch.llm import queries
from failwatch.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    summarize_leaked_items,
)
from failwatch.llm.wu_manber import WuManberMatcher
from failwatch.sources import scratch
from tests.comparing import plan_of
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    read_corpus_rows,
)


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_overlap(rows, items, ngram_size=10):
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            items_by_ngram[tuple(words[start : start + ngram_size])].add(
                None if item_id is None else str(item_id)
            )
    lengths = set(map(len, items_by_ngram))
    for doc_id, text, *_ in rows:
        words = reference_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), frozenset(hit_positions), tuple(
            sorted(matched_ids, key=lambda item_id: item_id or "")
        )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 as shard", "0 as position"
    )


def compute_overlap(spark, rows, items, **options):
    for row in find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), **options
    ).collect():
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
        hit_positions = frozenset(
            position for span in row.spans for position in range(span.start, span.end)
        )
        yield row.doc_id, row.n_words, row.n_hit, hit_positions, tuple(row.item_ids)


def test_sample_corpus_matches_reference_without_shuffling_documents(
    spark, medium_dir, monkeypatch
):
    plans, materialize = [], scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda rows: plans.append(plan_of(rows)) or materialize(rows),
    )
    items = zip(*pq.read_table(f"{medium_dir}/benchmark.parquet").to_pydict().values())
    expected = [
        (
            doc_id,
            num_words,
            num_hits,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            num_hits > 0,
        )
        for doc_id, num_words, num_hits, _, ids in reference_overlap(
            read_corpus_rows(medium_dir), items
        )
    ]
    assert to_multiset(queries.benchmark_overlap(spark, medium_dir)) == to_multiset(
        expected
    )
    assert 0 < sum(row[-1] for row in expected) < len(expected) / 4
    assert ["Exchange" in plan for plan in plans if "MapInArrow" in plan] == [False]


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 600}])
def test_overlapping_ngrams_match_reference_regardless_of_sharding(spark, options):
    rng = random.Random(1)

    def random_text(num_words):
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [(item_id, random_text(item_id % 25 + 3)) for item_id in range(40)] + [
        (40, "Solo!"),
        (41, "two words"),
    ]
    texts = [random_text(rng.randrange(300)) for _ in range(60)] + [
        f"{random_text(5)} {text} solo" for _, text in items[::3]
    ]
    rows = [*enumerate([*texts, "two", "words", "TWO--WORDS", "solos"]), (0, texts[0])]
    assert to_multiset(compute_overlap(spark, rows, items, **options)) == to_multiset(
        reference_overlap(rows, items)
    )


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (1, None),
        (2, " ... "),
        (None, generate_text(60, 1)),
        (10, "one"),
        (9, "ONE"),
        (9, "ONE"),
        (9, generate_text(70, 3)),
    ]
    items += [(11, generate_text(120_000, 7)), (12, "Ünï cödé 😀"), (13, "ünï cödé")]
    expected = list(reference_overlap(edge_case_rows(), items))
    assert to_multiset(compute_overlap(spark, edge_case_rows(), items)) == to_multiset(
        expected
    )

    docs = documents(spark, edge_case_rows())
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert clean_df.dtypes == docs.dtypes
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row[:2] for row, overlap in zip(edge_case_rows(), expected) if not overlap[2]
    )


def test_summary_counts_matching_documents_per_item(spark):
    items = make_benchmark_df(
        spark,
        [(1, "red fox"), (1, "blue jay"), (2, "green frog"), (None, "jay"), (3, None)],
    )
    docs = documents(
        spark,
        [
            (7, "Red fox, blue jay"),
            (7, "Red fox, blue jay"),
            (None, "a jay"),
            (5, "red fox"),
        ],
    )
    matches_df = find_contamination(docs, items)
    assert to_multiset(summarize_leaked_items(matches_df, items)) == to_multiset(
        [("1", 3, 5), ("2", 0, None), (None, 3, 7), ("3", 0, None)]
    )
    assert summarize_leaked_items(matches_df.limit(0), items.limit(0)).isEmpty()


def test_handles_empty_corpus_or_benchmark(spark):
    assert not list(compute_overlap(spark, [], [(1, "a b")]))
    assert list(compute_overlap(spark, [(1, "a b")], [])) == [
        (1, 2, 0, frozenset(), ())
    ]


def test_matcher_skips_most_positions_and_distinguishes_templated_patterns(monkeypatch):
    patterns = np.tile(np.arange(10), (5000, 1))
    patterns[:, 4] = np.arange(5000)
    matcher = WuManberMatcher(patterns)
    text = np.random.default_rng(1).integers(10, 5000, 100_000)
    text[700:710] = patterns[1234]
    probed_positions = []
    original_slots = matcher._slots
    monkeypatch.setattr(
        matcher,
        "_slots",
        lambda words, end_positions: probed_positions.extend(end_positions)
        or original_slots(words, end_positions),
    )
    assert np.array_equal(matcher.search(text), [[700], [1234]])
    assert len(probed_positions) < len(text) / 7


def test_matcher_resolves_hash_collisions_by_comparing_words(monkeypatch):
    monkeypatch.setattr("failwatch.llm.wu_manber.name_pairs", lambda hashes, _: hashes)
    starts, pattern_indices = WuManberMatcher(
        np.array([[1, 2, 1], [2, 1, 2], [3, 3, 3]])
    ).search(np.array([1, 2, 1, 2, 1, 3, 3]))
    assert sorted(zip(starts, pattern_indices)) == [(0, 0), (1, 1), (2, 0)]
