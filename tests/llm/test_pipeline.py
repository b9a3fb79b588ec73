"""End-to-end pipeline tests on synthetic documents with injected data quality issues."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sample_words,
    add_placeholder_columns,
)
from tidetable.llm import tables
from tidetable.llm.chunks import get_tokenizer_path
from tidetable.llm.queries import BPE_FILE
from tidetable.session import create_local_dataframe


def write_corpus(spark, corpus_dir, texts=(), labels=(), benchmark_items=()):
    docs = [
        (doc_id, text, "en", "test", text and len(text) or 0) for doc_id, text in texts
    ]
    for name, rows in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark_items,
    }.items():
        create_local_dataframe(spark, rows, tables.SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text, *lines = (
        " ".join(sample_words(rng, 60, 10**6)) for _ in range(303)
    )
    # "zorgle" is a placeholder for a toxic word.
    texts = {n: lines[n] + " zorgle" * (n % 3 == 0) for n in range(300)}
    expected = {n: text for n, text in texts.items() if n % 3} | {
        300: lines[300],
        304: "",
    }
    rewrapped = "\n".join(
        " ".join(lines[2].split()[start : start + 20]) for start in (0, 20, 40)
    )
    texts |= {300: f"{lines[1]}\n{lines[300]}", 301: lines[1], 302: rewrapped}
    texts |= {303: f"{lines[301]} {benchmark_text[:150]}", 304: None}
    labels = [(n, 1, int(n % 3 == 0)) for n in range(280)]
    corpus_dir = write_corpus(
        spark, tmp_path, texts.items(), labels, [(1, benchmark_text)]
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
    token_ids = {
        n: tokenizer.encode(text, add_special_tokens=False).ids
        for n, text in expected.items()
    }
    assert_rows_equal(
        corpus_pipeline.run(spark, corpus_dir),
        [(n, len(ids), ids) for n, ids in token_ids.items()],
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_stages_preserve_schema_for_edge_case_and_empty_tables(spark, tmp_path, rows):
    corpus_dir = write_corpus(spark, tmp_path, rows)
    docs = add_placeholder_columns(
        documents(spark, rows), "doc", "toxicity", "removed_lines", "text_hash"
    )
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
    expected_ids = [
        (row[0],) for index, row in enumerate(rows) if index not in (4, 8, 9, 15)
    ]
    assert_rows_equal(docs.select("doc_id"), expected_ids)
    assert set(collect_rows(docs.where("doc_id IN (1, 2, 3)").select("n_tokens"))) <= {
        (0,)
    }
