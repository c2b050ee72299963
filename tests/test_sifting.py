"""Tests for the Bloom filter used to prefilter joins and number duplicate rows."""

import pyarrow.parquet as pq
import pytest

from failwatch.operators import sifting


def test_bloom_split_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = sifting.bloom_split(
        spark.range(50_000), spark.range(0, 50_000, 10), "id"
    )
    assert candidates_df.filter("id % 10 = 0").count() == 5000
    assert 42_500 < unmatched_df.count() == 50_000 - candidates_df.count()


def test_capped_filter_size_only_increases_false_positives(spark, monkeypatch):
    monkeypatch.setattr(sifting, "MAX_FILTER_WORDS", 200)
    candidates_df, unmatched_df = sifting.bloom_split(
        spark.range(50_000), spark.range(0, 50_000, 10), "id"
    )
    assert candidates_df.filter("id % 10 = 0").count() == 5000
    assert 20_000 < unmatched_df.count() == 50_000 - candidates_df.count() < 35_000
