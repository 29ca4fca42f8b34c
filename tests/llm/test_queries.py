"""Test the built-in corpus queries on sample data and the pipeline on synthetic cases."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from hailstat.llm import queries, queries_sql
from hailstat.llm.corpus import TABLES, read_corpus
from hailstat.llm.decontamination import find_contamination
from hailstat.llm.secret_scan import scan_secrets
from hailstat.llm.winnowing import fingerprint_documents
from hailstat.session import create_single_row_df
from hailstat.sources.dataset import table_path
from tests.compare import assert_tables_equal
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    generate_unique_text,
    with_conflicting_columns,
)

# Synthetic test data.
INSULTS = "grumblewort snarkface dunderfool"
FOOTER = "All rights reserved."


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "repeated_passages", "repeated_lines"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(table_path(sample_dir, table)).create(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_tables_equal(getattr(queries, name)(spark, sample_dir), expected)


def test_detects_toxicity_in_held_out_documents(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    by_label = scores_df.join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    ).groupBy("toxic")
    positive_rates = dict(by_label.avg("predicted").collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.05


def test_scans_avoid_shuffles_and_native_scans_avoid_python_udfs(spark, sample_dir):
    docs = spark.read.parquet(table_path(sample_dir, "documents"))
    benchmark_df = read_corpus(spark, sample_dir, "benchmark")
    assert "Exchange" not in plan_of(find_contamination(docs, benchmark_df))
    for plan in map(plan_of, (fingerprint_documents(docs), scan_secrets(docs))):
        assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def write_corpus(spark, data_dir: Path, rows: list) -> str:
    """Write a corpus with documents 100 to 129 labelled toxic and return its path."""
    metadata_columns = {"lang": lit(None).cast("string"), "source": lit("made up")}
    n_chars = length("text").cast("bigint")
    tables = {
        "documents": documents(spark, rows).withColumns(
            metadata_columns | {"n_chars": n_chars}
        ),
        "labels": spark.range(130).selectExpr(
            "id AS doc_id", "1 quality", "int(id >= 100) toxic"
        ),
        "benchmark": create_single_row_df(
            spark, item_id=0, text=generate_unique_text("test", 30)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [(n, f"{generate_unique_text(n, 150)}\n{FOOTER}") for n in range(100)]
    rows += [(n, f"{generate_unique_text(n, 100)} {INSULTS}") for n in range(100, 135)]
    rows += [(200, generate_unique_text(5, 150)), (201, generate_unique_text(6, 148))]
    rows += [
        (202, f"{generate_unique_text(202, 99)} {generate_unique_text('test', 12)}")
    ]
    data_dir = write_corpus(spark, tmp_path, rows)
    output_dir = str(tmp_path / "out")
    result_df = corpus_pipeline.run(spark, data_dir, output_dir)

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(docs.dtypes == read_corpus(spark, data_dir).dtypes for docs in stage_dfs)
    assert stage_dfs[0].columns == list(TABLES["documents"])
    stage_rows = [{row.doc_id: row for row in docs.collect()} for docs in stage_dfs]
    clean_ids = set(range(100))
    assert [set(rows_by_id) - clean_ids for rows_by_id in stage_rows] == [
        {200, 201, 202},
        {200, 201, 202},
        {202},
        set(),
    ]
    assert [row.doc_id for row in stage_rows[1].values() if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in stage_rows[-1].values())
    assert {row.doc_id for row in result_df.collect()} == clean_ids


@pytest.mark.parametrize(
    "name, n_kept",
    [
        ("toxicity", 13),
        ("line_dedup", 13),
        ("near_duplicates", 8),
        ("decontamination", 13),
    ],
)
def test_stages_handle_edge_cases_and_conflicting_columns(
    spark, tmp_path, name, n_kept
):
    data_dir = write_corpus(spark, tmp_path, make_edge_case_documents())
    result_columns = ("score", "toxic", "n_dropped", "clean_text", "contaminated")
    docs = with_conflicting_columns(read_corpus(spark, data_dir))
    docs = docs.withColumns(dict.fromkeys(result_columns, lit(7)))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result_df.dtypes == docs.dtypes
    rows = collect_and_check_passthrough(result_df)
    assert len(rows) == n_kept and all(
        row[column] == 7 for row in rows for column in result_columns
    )
    assert {(row["doc_id"], row["text"]) for row in rows} <= set(
        make_edge_case_documents()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
