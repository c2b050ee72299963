"""Pipeline that turns raw documents into training sequences: filter, deduplicate, redact, mix and pack.

Run it as ``spark-submit corpus_pipeline.py DATA OUT``, where ``DATA`` contains ``documents.parquet``.

Every stage handles nulls in any column, empty and very long texts, duplicate rows, empty input and extra columns. All
stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from failwatch.llm import mixing, near_duplicates, packing, quality, secrets
from failwatch.llm.tokenizing import resolve_tokenizer_path
from failwatch.session import build_session
from failwatch.sources import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language and source."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of documents with at least 80% five-word shingle similarity."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, keeping all rows."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources in their target proportions. Each row appears at most twice; rows with no words are dropped."""
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, (5, 2, 1))
    return mixing.plan_mix(sizes, weights, budget_share=1.5, max_epochs=2).documents(
        docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row into sequences with power-of-two lengths, numbered in the file order of the stored mix."""
    return packing.pack(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
        max_length=1024,
        in_file_order=True,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, passing intermediate results as Parquet in the shared scratch directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage_dir = scratch.create_scratch_dir(spark, name)
        with scratch.released_afterwards():
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Write the training sequences for a corpus and clean up intermediate results."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the sequences, with one subfolder per length"
    )
    options = parser.parse_args()
    with scratch.released_afterwards():
        packing.write_buckets(run(build_session(), options.data), options.output)


if __name__ == "__main__":
    main()
