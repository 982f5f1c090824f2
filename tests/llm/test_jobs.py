import duckdb
import pytest

from homeworth.llm import jobs, jobs_sql
from homeworth.llm.__main__ import main
from tests.helpers import assert_same_rows, read_arrow


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.judge_quality, jobs_sql.QUALITY_COUNTS),
        (jobs.group_exact_duplicates, jobs_sql.EXACT_DUPLICATE_GROUPS),
        (jobs.group_near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["quality", "exact", "near"],
)
def test_job_matches_reference_sql(spark, larger_sample_dir, job, statement):
    with duckdb.connect() as conn:
        conn.register("documents", read_arrow(larger_sample_dir, "documents"))
        expected = conn.sql(statement).to_arrow_table()
    assert_same_rows(
        job(spark, larger_sample_dir).select(expected.column_names), expected
    )


@pytest.mark.parametrize(
    "job, holds",
    [
        (jobs.measure_repeated_spans, "n_removed BETWEEN 400 * n_spans AND n_bytes"),
        (
            jobs.score_against_good_documents,
            "least(target_loss, background_loss) BETWEEN 0 AND 30",
        ),
        (jobs.encode_sentence_pieces, "round_trips"),
        (jobs.plan_sequences, "piece = 0 AND offset + length <= 2048"),
    ],
)
def test_job_covers_every_document(spark, sample_dir, job, holds):
    doc_ids = [
        row.doc_id
        for row in job(spark, sample_dir).where(holds).select("doc_id").collect()
    ]
    assert sorted(doc_ids) == sorted(
        read_arrow(sample_dir, "documents")["doc_id"].to_pylist()
    )


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["find_near_duplicate_passages", sample_dir, str(tmp_path / "passages")])
    passages = spark.read.parquet(str(tmp_path / "passages")).collect()
    assert min(row.n_words for row in passages) >= 50
    assert all(row.source_doc_id < row.doc_id for row in passages)
