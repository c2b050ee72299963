"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from failwatch.llm.tokenizing import resolve_tokenizer_path

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "doc",
    "row",
    "node",
    "size",
    "start",
    "kept",
    "group",
    "position",
    "length",
    "n_words",
    "a.b",
)

# The second word is constructed to collide with the first under a hash that is linear in a word's bytes.
HASH_COLLISION_WORDS = ("internationalize", 'riqgfzots2*3"u#&')

_SYLLABLES = (
    "an",
    "ble",
    "co",
    "der",
    "en",
    "fi",
    "ga",
    "hu",
    "ist",
    "jo",
    "ka",
    "lem",
    "mi",
    "nor",
    "os",
    "tion",
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic sentences with no repeated word 5-grams."""
    rng = random.Random(seed)
    words = [
        ("".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))))
        for _ in range(num_words)
    ]
    return " ".join(
        word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11)
        for i, word in enumerate(words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, unusual characters, and duplicate IDs and rows."""
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b\x0c\r ", "en", None),
        (None, generate_text(60, 1), "en", "a"),
        (None, generate_text(50, 2), None, None),
        (None, None, None, None),
        (4, generate_text(70, 3), "en", "b"),
        (4, generate_text(70, 3), "en", "b"),
        (5, generate_text(45, 4), "de", "b"),
        (5, generate_text(55, 5), "de", "é"),
        (-(2**63), "One", "en", "Z"),
        (2**63 - 1, "oNE\n", "en", "Z"),
        (
            6,
            "Ünï\u00a0cödé 😀 \x00 \x1c İΣ e\u0301\u2028中文 <|endoftext|> it's\r\n"
            + generate_text(40, 6),
            "fr",
            "😀",
        ),
        (7, generate_text(120_000, 7), "en", "a"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, adding columns with conflicting names."""
    records = [
        dict(zip(SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :]))) for row in rows
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        num_partitions
    )
    extra_columns = {"n_chars": F.length("text").cast("long")} | dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, F.lit("x")
    )
    return docs.withColumns(extra_columns)


def read_corpus_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in table.to_pylist()]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_reference_sql(sql: str, data_dir: str, table_name: str) -> Counter:
    """Run a DuckDB query over one table and return the rows as a multiset."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return to_multiset(connection.sql(sql).fetchall())


@cache
def library_ids(name: str, text: str | None) -> list[int]:
    """Return reference token IDs by encoding the whole text with the ``tokenizers`` library."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))
