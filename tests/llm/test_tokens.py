"""Test tokenization, token counts, packing and token files against the tokenizers library run on whole texts."""

import cProfile
import json
import math
import random
import re
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from failwatch.llm import packing, queries, range_coder, token_counts, token_files
from failwatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from failwatch.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from failwatch.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    to_multiset,
    documents,
    library_ids,
    edge_case_rows,
    generate_text,
    read_corpus_rows,
)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def reference_chunks(rows, max_length):
    for doc_id, text, *_ in rows:
        ids = library_ids(BYTE_TOKENIZER, text) + [0]
        start = 0
        while start < len(ids):
            length = min(max_length, 2 ** int(math.log2(len(ids) - start)))
            yield doc_id, start, length, pack_token_ids(
                ids[start : start + length]
            ), len(ids)
            start += length


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("memory", [{}, {"slot_bits": 4, "remembered_ids": 64}])
def test_per_word_encoding_matches_whole_text_encoding(name, memory):
    fragments = [
        *"aZsé×÷ßİΣςǅяʰª中😀1²,.'|<>_\x00\x1c\x7f\t\r\x85\xa0\u0301\u0338\u1680\u180e\u2003\u2028\u205f\u3000\u212a"
    ]
    fragments += [
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "word",
        "abcdefghijklmno",
    ]
    rng = random.Random(1)
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text(), **memory)
    assert encoder.cuts_words
    for _ in range(8):
        texts = [None, ""] + [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)
        ]
        texts.append(
            " ".join(
                "".join(chr(rng.randrange(0x41, 0x530)) for _ in range(3))
                for _ in range(2000)
            )
        )
        assert encode_to_lists(encoder, texts) == [
            library_ids(name, text) for text in texts
        ]


def test_unknown_tokenizer_type_falls_back_to_whole_text_encoding():
    definition = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "one two"},
        "content": "three",
    }
    expected = [
        library_ids(BYTE_TOKENIZER, text) for text in ("three four", "", "word")
    ]
    assert (
        encode_to_lists(Encoder(json.dumps(definition)), ["one two four", None, "word"])
        == expected
    )


def test_uncached_words_are_matched_and_translated_in_batches():
    words = ["".join(letters) for letters in product("aBcéЯ", repeat=5)]
    encoder = Encoder(Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text())
    with cProfile.Profile() as profile:
        actual = encode_to_lists(encoder, [" ".join(words)])
    assert actual == [library_ids(WORD_TOKENIZER, " ".join(words))]
    string_method_stats = [
        entry
        for entry in profile.getstats()
        if re.search("method '(fullmatch|translate)'", str(entry.code))
    ]
    assert sum(entry.callcount for entry in string_method_stats) < len(words) / 10


def test_block_encoding_is_stable_and_does_not_advance_context_model(monkeypatch):
    shapes = product((1, 2**20), (3, 11, 401), (1, 16, 17, 64, 65, 600))
    blocks = [
        (np.arange(length) ** 2 // 97 % size * scale).astype(np.uint32)
        for scale, size, length in shapes
    ]
    with monkeypatch.context() as patch:
        patch.delattr(range_coder._ContextModel, "advance")
        encoded = encode_blocks(blocks)
    assert (
        zlib.crc32(
            b"".join(
                range_coder._deserialize_block(block)[2].tobytes() for block in encoded
            )
        )
        == 3215332190
    )
    assert all(map(np.array_equal, decode_blocks(encoded), blocks))


def test_blocks_round_trip_in_batches_and_individually():
    rng = np.random.default_rng(1)
    blocks = [
        rng.integers(0, 2**32, MAX_BLOCK_IDS),
        [2**32 - 1],
        [0] * 5000,
        [7, 8, 9] * 900,
        [1] * 3000 + [2, 3],
    ]
    blocks += [rng.zipf(1.2, length) % 50_000 for length in rng.integers(1, 3000, 40)]
    blocks = [np.array(ids, np.uint32) for ids in blocks]
    encoded = encode_blocks(blocks)
    assert all(map(np.array_equal, decode_blocks(encoded), blocks))
    assert encode_blocks(blocks[7:8]) == encoded[7:8]
    assert np.array_equal(decode_blocks(encoded[7:8])[0], blocks[7])


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    skewed = rng.choice(256, 4096, p=[0.9] + [0.1 / 255] * 255)
    first_order = np.tile(rng.permutation(64), 64)
    second_order = np.tile(
        [symbol for step in range(1, 17) for symbol in (0, step)], 128
    )
    encoded = encode_blocks(
        [rng.integers(0, 256, 4096), skewed, first_order, second_order]
    )
    bits_per_token = [len(block) * 8 / 4096 for block in encoded]
    assert (
        8 < bits_per_token[0] < 8.4
        and bits_per_token[1] < 2.2
        and bits_per_token[2] < 0.4
        and bits_per_token[3] < 0.4
    )


def test_detects_truncation_or_corruption_at_any_byte():
    (block,) = encode_blocks([np.arange(40, dtype=np.uint32)])
    for i in range(len(block)):
        for corrupted in (
            block[:i],
            block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_blocks([corrupted])


@pytest.mark.usefixtures("many_tasks")
def test_corpus_token_file_index_matches_reference(spark, medium_dir):
    ids_by_doc = {
        doc_id: library_ids(WORD_TOKENIZER, text) + [2]
        for doc_id, text, *_ in sorted(read_corpus_rows(medium_dir))
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert to_multiset(queries.token_file_index(spark, medium_dir)) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "none"])
def test_token_files_round_trip(spark, tmp_path, rows):
    token_files.write_tokens(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        block_ids=100,
    )
    actual = sorted(
        token_files.read_tokens(spark, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    expected = to_multiset(
        (row[0], pack_token_ids(library_ids(WORD_TOKENIZER, row[1]) + [2]))
        for row in rows
    )
    assert to_multiset((row.doc_id, row.ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda id_: (id_ is None, id_)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]


def test_corpus_histogram_matches_reference(spark, medium_dir):
    lengths = np.array(
        [
            len(library_ids(BYTE_TOKENIZER, row[1]))
            for row in read_corpus_rows(medium_dir)
        ]
    )

    def expected_row(length):
        tail_lengths = lengths[lengths >= length]
        totals = (
            np.minimum(lengths, length).sum(),
            len(lengths),
            lengths.sum(),
            (lengths <= length).mean(),
        )
        return (
            length,
            (lengths == length).sum(),
            len(tail_lengths),
            tail_lengths.sum(),
            *totals,
        )

    assert to_multiset(
        queries.token_length_histogram(spark, medium_dir)
    ) == to_multiset(map(expected_row, set(lengths)))


@pytest.mark.usefixtures("many_tasks")
def test_computes_truncation_totals_and_quantiles_from_histogram(spark):
    lengths = sorted(
        len(library_ids(BYTE_TOKENIZER, row[1])) for row in edge_case_rows()
    )
    histogram_df = token_counts.length_histogram(
        documents(spark, edge_case_rows()), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    limits = [0, 1, 100, lengths[-2], 10**12]
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    totals = [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]
    assert to_multiset(
        token_counts.compute_truncation_totals(histogram_df, limits)
    ) == to_multiset(totals)
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert to_multiset(
        token_counts.length_quantiles(histogram_df, probabilities)
    ) == to_multiset(zip(probabilities, quantiles))


def test_histogram_is_empty_for_empty_input(spark):
    histogram_df = token_counts.length_histogram(
        documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert (
        histogram_df.count()
        == token_counts.compute_truncation_totals(histogram_df, [8]).count()
        == 0
    )


def test_corpus_packed_sequences_match_reference(spark, medium_dir):
    actual = queries.packed_sequences(spark, medium_dir).collect()
    chunks = reference_chunks(read_corpus_rows(medium_dir), 1024)
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        (*chunk[:3], zlib.crc32(chunk[3]), chunk[4]) for chunk in chunks
    )
    assert sorted((row.sequence_id, row.offset) for row in actual) == [
        (i, 0) for i in range(len(actual))
    ]


@pytest.mark.usefixtures("many_tasks")
def test_packs_edge_case_rows_into_buckets_with_consecutive_ids(spark, tmp_path):
    sequences_df = packing.pack(
        documents(spark, edge_case_rows()),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        0,
        max_length=64,
    )
    packing.write_buckets(sequences_df, str(tmp_path / "buckets"))
    actual = (
        spark.read.parquet(str(tmp_path / "buckets")).orderBy("sequence_id").collect()
    )
    chunks = (
        (row.doc_id, row.start, row.length, row.ids, row.doc_tokens) for row in actual
    )
    assert to_multiset(chunks) == to_multiset(reference_chunks(edge_case_rows(), 64))
    assert [row.sequence_id for row in actual] == list(range(len(actual)))
    sort_keys = [
        (-row.length, row.doc_id is not None, row.doc_id or 0) for row in actual
    ]
    assert sort_keys == sorted(sort_keys)


def test_sequences_follow_file_order_regardless_of_file_and_split_sizes(
    spark, tmp_path, configure
):
    rows = [
        {"doc_id": i * 37 % 120, "text": generate_text(5 + i % 40, i)}
        for i in range(120)
    ]
    for part, file_rows in {
        9: rows[:5],
        99_999: rows[5:100],
        100_000: rows[100:],
    }.items():
        pq.write_table(
            pa.Table.from_pylist(file_rows),
            tmp_path / f"part-{part:05}.parquet",
            row_group_size=10,
        )
    chunks = sorted(
        reference_chunks(map(dict.values, rows), 64), key=lambda chunk: -chunk[2]
    )
    for split_bytes, open_cost in (("128m", "4m"), ("6k", "0")):
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        configure("spark.sql.files.openCostInBytes", open_cost)
        docs_df = spark.read.parquet(str(tmp_path))
        sequences_df = packing.pack(
            docs_df,
            resolve_tokenizer_path(BYTE_TOKENIZER),
            0,
            max_length=64,
            in_file_order=True,
        )
        assert to_multiset(
            sequences_df.select("sequence_id", "doc_id", "start")
        ) == to_multiset((n, *chunk[:2]) for n, chunk in enumerate(chunks))


def test_packing_empty_input_and_invalid_max_length(spark):
    assert queries.build_standard_sequences(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        packing.pack(
            documents(spark, []),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            0,
            max_length=1000,
        )
