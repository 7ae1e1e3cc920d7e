"""Verify that each corpus report with a SQL equivalent matches it row for row."""

import pytest
from pyspark.sql.types import StructType

from rollbook.llm import queries
from rollbook.sql import load_statement, list_statement_names
from tests.llm.corpora import generate_edge_case_corpus
from tests.support import assert_same, data_folder, run_sql, write_parquet_table

REPORTS = list_statement_names("llm")


def assert_matches_sql(spark, name, folder):
    assert_same(
        getattr(queries, name)(spark, folder),
        run_sql(load_statement("llm", name), folder),
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_sample_data(spark, name):
    assert_matches_sql(spark, name, data_folder("sf0.01"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_edge_cases(spark, tmp_path, name):
    texts = [text for _, text in generate_edge_case_corpus()]
    texts += [
        f"{text}\n Page {n}\tof 9\r" for n, text in enumerate(filter(None, texts[:30]))
    ]
    rows = [(n, text, [None, "wiki", "forum"][n % 3]) for n, text in enumerate(texts)]
    schema = StructType.fromDDL("doc_id bigint, text string, source string")
    write_parquet_table(tmp_path / "documents.parquet", rows, schema)
    assert_matches_sql(spark, name, str(tmp_path))
