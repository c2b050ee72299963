"""End-to-end tests for the corpus pipeline. The credential and low-quality text used here are synthetic."""

import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from failwatch.llm import queries
from failwatch.llm.tokenizing import resolve_tokenizer_path
from failwatch.sources import scratch
from tests.comparing import plan_of
from tests.llm.corpus import (
    to_multiset,
    documents,
    library_ids,
    edge_case_rows,
    generate_text,
    words_of,
)


def test_output_sequences_reflect_every_stage(spark, tmp_path):
    clean_texts = {100 + n: generate_text(200, 100 + n) for n in range(40)}
    low_quality_text = generate_text(200, 50).replace(" ", "$$$ ")
    near_duplicate = clean_texts[100] + " Postscript."
    rows = [
        (doc_id, text, "en", "A")
        for doc_id, text in (
            clean_texts | {50: low_quality_text, 200: near_duplicate}
        ).items()
    ]
    rows += [
        (60, generate_text(200, 60) + " token=Qz81mmTr4x", "en", "A"),
        *edge_case_rows(),
    ]
    # A second large source makes the budget big enough for two full epochs of the first.
    rows += [(-n, generate_text(200, 1000 + n), "en", "a") for n in range(1, 61)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    chunks = to_multiset(
        corpus_pipeline.run(spark, str(tmp_path))
        .where("doc_id >= 50")
        .select("doc_id", "start", "ids")
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    token_bytes_by_doc = {
        doc_id: b"".join(chunk[2] for chunk in sorted(chunks) if chunk[0] == doc_id)
        for doc_id, *_ in chunks
    }
    texts = {
        doc_id: tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
        for doc_id, token_bytes in token_bytes_by_doc.items()
    }
    assert texts == clean_texts | {60: generate_text(200, 60) + " [SECRET]"}
    assert set(chunks.values()) == {2}


@pytest.mark.usefixtures("many_tasks")
def test_downstream_stages_handle_edge_case_rows_and_preserve_mix_order(
    spark, tmp_path
):
    docs = documents(
        spark,
        edge_case_rows()
        + [(100 + n, generate_text(20 + n, n), "en", "AB"[n % 2]) for n in range(60)],
    )
    for name, stage in corpus_pipeline.STAGES[2:]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    files = sorted((tmp_path / "source_mixing").glob("*.parquet"))
    mixed_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    token_counts = [
        (row["doc_id"], len(library_ids(queries.BYTE_TOKENIZER, row["text"])) + 1)
        for row in mixed_rows
    ]
    sequences = docs.orderBy("sequence_id").select("length", "doc_id").collect()
    assert len(files) > 3 and all(words_of(row["text"]) for row in mixed_rows)
    for length in (1, 8, 64):
        expected = [
            doc_id for doc_id, num_tokens in token_counts if num_tokens & length
        ]
        assert (
            [row.doc_id for row in sequences if row.length == length] == expected != []
        )


def test_cli_handles_empty_corpus_and_cleans_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "sequences")]
    )
    corpus_pipeline.main()
    assert [path.name for path in (tmp_path / "sequences").glob("[!.]*")] == [
        "_SUCCESS"
    ]
    assert set(checkpoint_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    "query",
    [queries.packed_sequences, queries.secret_spans, queries.repeated_passage_removal],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, small_dir, query):
    result = query(spark, small_dir)
    expected = to_multiset(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(result) == expected


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.filter_quality, corpus_pipeline.redact_secrets]
)
def test_native_stages_avoid_python_udfs_and_cross_joins(spark, monkeypatch, stage):
    plans, materialize = [], scratch.materialize

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    materialize_spy(stage(spark, documents(spark, [(1, generate_text(20, 1))]), ""))
    assert len(plans) > 2 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
