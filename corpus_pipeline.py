"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is
written to Parquet before the next one reads it. All stages except the last return the document
columns. Rerunning with the same output directory resumes after the last completed stage.

Every stage treats null text as empty, passes extra columns through, and returns an empty result
for empty input. Empty texts fail the quality rules, are exact duplicates of each other, are never
near-duplicates, are dropped as blank after span removal, and are packed as an end-of-text token.
Repeated rows are exact duplicates. A row with a null id is processed like any other, except that
it is never a near-duplicate.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from homeworth.llm.exact_dedup import drop_exact_duplicates
from homeworth.llm.jaccard_join import drop_near_duplicates
from homeworth.llm.jobs import read_documents
from homeworth.llm.packing import pack_documents
from homeworth.llm.quality_rules import QualityAssessment
from homeworth.llm.suffix_dedup import remove_repeated_spans
from homeworth.session import build_session
from homeworth.sources.tables import get_job_folder

# Low enough to detect any repeated passage of more than 50 words of prose.
MIN_REPEATED_BYTES = 250


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules."""
    return QualityAssessment.of(docs).kept_documents()


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated spans, drop documents left blank, and recompute ``n_chars``."""
    deduped_df = remove_repeated_spans(docs, MIN_REPEATED_BYTES).where(
        col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    job_folder = get_job_folder(
        spark, output_dir, "corpus_pipeline", sf_dir, "documents"
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = job_folder.store(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
