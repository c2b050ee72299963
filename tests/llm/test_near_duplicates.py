"""Test near-duplicate grouping against an exact all-pairs Jaccard comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from failwatch.llm import near_duplicates, queries
from failwatch.llm.components import connected_components
from failwatch.llm.minhash import CirculantMinHash, required_band_count
from failwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from failwatch.sources import scratch
from tests.llm.corpus import (
    HASH_COLLISION_WORDS,
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    read_corpus_rows,
    words_of,
)


def get_shingles(text):
    words = words_of((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_groups(rows, threshold_pct):
    shingle_sets = [get_shingles(row[1]) for row in rows]
    inverted_index = defaultdict(list)
    groups = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(shingle_sets):
        for j, num_shared in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if 100 * num_shared >= threshold_pct * (
                len(shingles) + len(shingle_sets[j]) - num_shared
            ):
                merged = groups[i] | groups[j]
                for member in merged:
                    groups[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(i)
    for row, shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        yield row[0], len(shingles), min_doc_id, row[0] == min_doc_id


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_sample_corpus_matches_reference(spark, medium_dir):
    assert to_multiset(queries.near_duplicate_groups(spark, medium_dir)) == to_multiset(
        reference_groups(read_corpus_rows(medium_dir), 85)
    )


@pytest.mark.usefixtures("many_tasks")
def test_splitting_large_buckets_into_blocks_preserves_groups(spark):
    rng = random.Random(1)
    template = generate_text(150, 1)
    boilerplate = generate_text(90, 2)
    texts = [apply_random_edits(template, rng.randint(1, 4), rng) for _ in range(200)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:80]]
    texts += [
        f"{boilerplate} {generate_text(rng.randint(3, 30), seed)}"
        for seed in range(10, 90)
    ] + [template.upper()] * 150
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    actual = find_duplicate_groups(
        documents(spark, rows), SimilarityConfig(percent=85, block_shingles=4000)
    )
    assert to_multiset(actual) == to_multiset(reference_groups(rows, 85))


@pytest.mark.usefixtures("saturated_filter")
def test_templated_documents_are_compared_once_using_shingle_differences(
    spark, monkeypatch
):
    captured_args = []
    original_links_in_blocks = near_duplicates._links_in_blocks
    monkeypatch.setattr(
        near_duplicates,
        "_links_in_blocks",
        lambda *args: captured_args.extend(args) or original_links_in_blocks(*args),
    )
    rng = random.Random(2)
    template = generate_text(200, 3)
    rows = [(doc_id, apply_random_edits(template, 3, rng)) for doc_id in range(500)]
    assert to_multiset(
        find_duplicate_groups(documents(spark, rows), SimilarityConfig(percent=85))
    ) == to_multiset(reference_groups(rows, 85))
    members = captured_args[0].collect()
    assert 400 < len(members) == len({member.node for member in members})
    assert max(len(member.differences) for member in members) <= 30


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    at_threshold = generate_text(104, 20).split()
    below_threshold = generate_text(104, 21).split()
    rows = edge_case_rows() + [
        (20 + n, " ".join(words))
        for n, words in enumerate(
            (at_threshold, at_threshold[:84], below_threshold, below_threshold[:83])
        )
    ]
    rows += [(30, "É b"), (31, "é b"), *enumerate(HASH_COLLISION_WORDS, 40)]
    actual = to_multiset(find_duplicate_groups(documents(spark, rows)))
    assert actual == to_multiset(reference_groups(rows, 80))
    assert {(21, 80, 20, False), (23, 79, 23, True), (31, 1, 31, True)} <= set(actual)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(spark, edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(deduplicated_df) == to_multiset(
        docs.distinct().filter("text is distinct from 'oNE\\n'")
    )


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_long_shuffled_paths(spark):
    nodes = random.Random(1).sample(range(1000), 60)
    paths = nodes[:45], nodes[45:]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [(1001, 1001)]
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert to_multiset(actual) == to_multiset(
        (node, min(path)) for path in paths for node in set(path) - {min(path)}
    )


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_uses_skew_join_for_hub_nodes(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    plans, materialize = [], scratch.materialize

    def materialize_spy(df):
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        plans.append(plan.toString())
        return materialize(df)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    actual = connected_components(spark.range(20_000).withColumn("hub", F.lit(20_000)))
    assert to_multiset(actual) == to_multiset((node, 0) for node in range(1, 20_001))
    assert any("skew=true" in plan for plan in plans)
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_minhash_signature_uses_circular_shifts_and_estimates_jaccard_similarity():
    minhash = CirculantMinHash(bands=200, seed=1)
    items = np.random.default_rng(1).integers(-(2**63), 2**63, 1000)
    positions = minhash.scattering[items % len(minhash.scattering)]
    permutation = minhash.ranking
    assert minhash.signature(items)[:20].tolist() == [
        np.roll(permutation, -shift)[positions].min() for shift in range(20)
    ]
    assert (
        minhash.signature(items[:900]) == minhash.signature(items[100:])
    ).mean() == pytest.approx(0.8, abs=0.04)


def test_band_count_decreases_as_threshold_increases():
    assert [required_band_count(similarity, 1e-6) for similarity in (0.8, 0.85, 1)] == [
        46,
        30,
        1,
    ]
