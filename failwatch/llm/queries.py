"""Queries that run each corpus operator on a full table with production settings and return easily compared columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failwatch.llm import (
    decontamination,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_passages,
    secrets,
    token_counts,
    token_files,
)
from failwatch.llm.tokenizing import resolve_tokenizer_path
from failwatch.llm.url_filter import Rule, filter_urls
from failwatch.sources import scratch

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def build_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(
        sizes,
        mixing.assign_cyclic_weights(sizes, (5, 2, 1)),
        budget_share=1.5,
        max_epochs=2,
    )


def build_standard_sequences(docs: DataFrame) -> DataFrame:
    """Pack byte-level token ids into sequences of at most 1,024 tokens, with id 0 as the end-of-document token."""
    return packing.pack(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0, max_length=1024
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 85%."""
    return near_duplicates.find_duplicate_groups(
        read_corpus(spark, data_dir), near_duplicates.SimilarityConfig(percent=85)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts by kind and by verdict (live, shared or example)."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    base_kinds = [pattern.name for pattern in secrets.BASE_PATTERNS]
    return secrets.scan(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", name)).cast("long").alias(f"n_{name}")
            for name in base_kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *(
            F.size(filter_findings("verdict", name)).cast("long").alias(f"n_{name}")
            for name in ("live", "shared", "example")
        ),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token ids, read it back, and return each document's offset and checksum."""
    output_dir = scratch.create_scratch_dir(spark, "tokens")
    token_files.write_tokens(
        read_corpus(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    tokens = token_files.read_tokens(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words; return each document's removed word count and a hash of what remains."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    cleaned = repeated_passages.remove_repeated_passages(
        read_corpus(spark, data_dir), window=35
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document counts per token length, with the quantile and the tokens retained at that context limit."""
    histogram = token_counts.length_histogram(
        read_corpus(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    cumulative_count = (
        F.col("total_documents") - F.col("documents_at_least") + F.col("documents")
    )
    return histogram.withColumn("quantile", cumulative_count / F.col("total_documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule."""
    return filter_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return build_standard_mix(read_corpus(spark, data_dir)).summary()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks of every document, each of which fills one sequence."""
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    sequences = build_standard_sequences(read_corpus(spark, data_dir))
    return sequences.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", offset
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.score_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each document's words are in 10-grams shared with benchmark items, and which items match."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
