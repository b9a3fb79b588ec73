"""Test reports against their reference SQL."""

import duckdb
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tidetable.llm import queries, sql, tables
from tidetable.llm.__main__ import main


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["components", "contamination"],
)
def test_report_matches_reference_sql(spark, sample_tables, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        expected = connection.sql(statement)
        result_df = query(spark, sample_tables)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("report", "table", "key"),
    [
        ("document_fingerprints", "documents", "doc_id"),
        ("chat_training_texts", "conversations", "conv_id"),
    ],
)
def test_cli_writes_report(spark, sample_tables, output, report, table, key):
    main([report, "--input", sample_tables, "--output", output])
    ids_df = tables.read(spark, sample_tables, table).select(key).distinct()
    assert_rows_equal(
        spark.read.parquet(output).dropna().select(key), collect_rows(ids_df)
    )
