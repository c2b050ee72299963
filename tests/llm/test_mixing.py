"""Test mix targets against iterative water-filling, and the schedule against weighted fair queueing."""

from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from failwatch.llm import mixing, queries
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    read_corpus_rows,
    words_of,
)


def reference_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if uncapped[source] * words_per_weight > 2 * sizes[source]
        }
        if not newly_capped:
            return sizes, capped | {
                source: weight * words_per_weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_matches_targets(summary, rows):
    sizes, targets = reference_targets(rows)
    expected = to_multiset(
        (doc_id, len(words_of(text)), sizes[source]) for doc_id, text, _, source in rows
    )
    assert to_multiset(row[:3] for row in summary) == expected
    assert all(row.target == pytest.approx(targets[row.source]) for row in summary)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in summary)
    max_doc_size = max(row.size for row in summary)
    assert 0 <= 1.5 * sizes.total() - sum(row.taken for row in summary) < max_doc_size
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in summary if row.source == source) - target)
            <= max_doc_size
        )


def test_sample_corpus_matches_reference_targets(spark, medium_dir):
    assert_matches_targets(
        queries.source_mix(spark, medium_dir).collect(), read_corpus_rows(medium_dir)
    )


def test_schedule_matches_reference_fair_queue(spark, small_dir):
    mix = queries.build_standard_mix(queries.read_corpus(spark, small_dir))
    targets = dict(mix.targets.select("source", "target").collect())
    epoch_hashes = F.array(
        *(F.xxhash64(F.lit(1), F.lit(epoch), "key") for epoch in (0, 1))
    )
    served_words, finish_times = Counter(), []
    candidates = mix.sizes.select(
        F.posexplode(epoch_hashes), "key.doc_id", "source", "size"
    ).collect()
    for *_, doc_id, source, size in sorted(candidates):
        served_words[source] += size
        finish_times += (
            [(served_words[source] / targets[source], doc_id, size)] if size else []
        )
    finish_times.sort()
    running_totals = accumulate(size for *_, size in finish_times)
    expected_ids = [
        doc_id
        for (_, doc_id, _), total in zip(finish_times, running_totals)
        if total <= 1.5 * served_words.total() / 2
    ]
    assert to_multiset(mix.schedule.select("position", "key.doc_id")) == to_multiset(
        enumerate(expected_ids, 1)
    )


def test_edge_case_rows_appear_once_per_sample(spark):
    docs = documents(spark, edge_case_rows())
    mix = queries.build_standard_mix(docs)
    summary = mix.summary().collect()
    mixed_df = mix.documents(docs)
    assert_matches_targets(summary, edge_case_rows())
    assert mixed_df.dtypes == docs.dtypes
    expected = [
        (row.doc_id, row.size)
        for row in summary
        if row.size
        for _ in range(row.taken // row.size)
    ]
    assert to_multiset(
        (row.doc_id, len(words_of(row.text))) for row in mixed_df.collect()
    ) == to_multiset(expected)


def test_every_prefix_matches_target_proportions_regardless_of_partitioning(
    spark, configure
):
    rows = [
        (n, generate_text(10, n), "en", ("big", "big", None, "unwanted")[n % 4])
        for n in range(400)
    ]
    weights = spark.createDataFrame(
        [("big", 3), (None, 1), ("absent", 9)], "source string, weight int"
    )

    def collect_mix(num_partitions, seed=1):
        docs = documents(spark, rows, num_partitions)
        return (
            mixing.plan_mix(mixing.compute_document_sizes(docs), weights, 1.0, 3, seed)
            .documents(docs)
            .collect()
        )

    mixed_rows = collect_mix(1)
    assert Counter(row.source for row in mixed_rows) == {"big": 300, None: 100}
    assert all(
        abs(sum(row.source is None for row in mixed_rows[:end]) - end / 4) <= 1
        for end in range(400)
    )
    first_epoch = [row.doc_id for row in mixed_rows if row.source == "big"][:200]
    assert len(set(first_epoch)) == 200 and first_epoch != sorted(first_epoch)
    assert collect_mix(1, seed=2) != mixed_rows
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_mix(7) == mixed_rows


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    mix = queries.build_standard_mix(docs)
    assert to_multiset(mix.summary().select("target", "taken")) == to_multiset(
        [(0, 0)] * len(rows)
    )
    assert mix.documents(docs).count() == 0
