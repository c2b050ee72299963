"""Test spelling variants against an all-pairs edit distance check, using synthetic words and misspellings."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from failwatch.llm import spelling
from failwatch.llm.spelling import (
    TilingConfig,
    count_words,
    group_variants,
    extract_words,
)
from tests.llm.corpus import to_multiset, documents, edge_case_rows
from tests.llm.plain import (
    is_one_edit_apart,
    reference_letter_runs,
    reference_variants,
    reference_vocabulary,
)


def make_vocabulary_df(spark, counts):
    df = spark.createDataFrame(list(counts), "word string, n long").repartition(3)
    return df.withColumns(
        dict.fromkeys(("length", "start", "outside", "form", "root"), F.lit("x"))
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(block_words=3, frame_words=4)]
)
def test_dense_vocabulary_matches_reference_regardless_of_tiling(
    spark, configure, tiling
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(1)
    words = {
        "".join(rng.choices("ab～\U0001f600", (5, 5, 1, 1), k=rng.randint(1, 9)))
        for _ in range(1200)
    }
    words |= {f"stem{letter}" for letter in "abcdefghij\x00é"} | {
        "x" * 3000,
        "x" * 2999,
        "x" * 1500 + "y" + "x" * 1499,
    }
    counts = {word: 2 ** rng.randrange(6) for word in sorted(words)}
    pairs = (pair for pair in combinations(counts, 2) if is_one_edit_apart(*pair))
    assert to_multiset(
        group_variants(make_vocabulary_df(spark, counts.items()), tiling=tiling)
    ) == to_multiset(reference_variants(counts, pairs))


def test_long_chains_ties_and_edge_case_words(spark):
    chain = [("o" * length, 2**length) for length in range(1, 21)]
    edge_cases = [
        ("cat", 2),
        ("cat", 1),
        ("cut", 6),
        ("cot", 6),
        ("act", 99),
        ("dog", 3),
        ("dig", 5),
    ]
    edge_cases += [(None, 9), ("", 9), ("cap", None), ("car", 0)]
    actual = {
        row.word: row[1:]
        for row in group_variants(
            make_vocabulary_df(spark, chain + edge_cases)
        ).collect()
    }
    assert {actual.pop(word)[1] for word, _ in chain} == {"o" * 20}
    assert actual == {
        "cat": ("cot", "cot", 3, 2, 6),
        "cut": (None, "cut", 6, 2, None),
        "cot": (None, "cot", 6, 2, None),
        "act": (None, "act", 99, 0, None),
        "dog": (None, "dog", 3, 1, None),
        "dig": (None, "dig", 5, 1, None),
    }


def test_shared_prefix_does_not_skew_blocking_keys(spark):
    counts = [
        ("international" + "".join(suffix), 1) for suffix in product("abcdef", repeat=4)
    ]
    key_counts_df = (
        spelling._assign_blocking_keys(
            make_vocabulary_df(spark, counts), frame_words=40
        )
        .groupBy(*spelling._BLOCKING_KEYS)
        .count()
    )
    max_count, total_count = key_counts_df.agg(F.max("count"), F.sum("count")).first()
    assert max_count <= 40 and total_count <= 12 * len(counts)


def test_counts_words_in_edge_case_documents(spark):
    rows = edge_case_rows() + [
        (8, "ÉCOLE école3École Straße×ÿĀword " * 3),
        (9, f"{'z' * 50_000} " * 3),
    ]
    expected = reference_vocabulary(
        word for row in rows for word in reference_letter_runs(row[1])
    )
    assert to_multiset(
        count_words(extract_words(documents(spark, rows)))
    ) == to_multiset(expected.items())
    assert (expected["École"], expected["école"], expected["straße×ÿ"]) == (6, 3, 3)


def test_empty_input_and_invalid_dominance(spark):
    empty_df = count_words(extract_words(documents(spark, [])))
    assert group_variants(empty_df).count() == 0
    with pytest.raises(ValueError):
        group_variants(empty_df, dominance=1)


def test_common_prefix_and_suffix_lengths():
    forwards, backwards = spelling.to_code_point_matrices(
        ["colour", "color", "dolour"], width=6
    )
    assert np.array_equal(
        spelling.common_prefix_lengths(forwards[:, :1], forwards[:, 1:]), [[4, 0]]
    )
    assert np.array_equal(
        spelling.common_prefix_lengths(backwards[:, :1], backwards[:, 1:]), [[1, 5]]
    )
