"""Jobs that run the operators with production settings on a directory of Parquet tables.

The input tables are ``documents`` (``doc_id, text``), ``pages`` (``page_id, url, html``) and
``labels`` (``doc_id, quality``, where 1 marks a high-quality document).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from homeworth.llm.exact_dedup import find_exact_duplicates
from homeworth.llm.html_extraction import extract_main_text
from homeworth.llm.jaccard_join import find_similar_groups
from homeworth.llm.lm_scoring import cross_entropy_difference
from homeworth.llm.packing import pack_documents
from homeworth.llm.passage_dedup import near_duplicate_passages
from homeworth.llm.quality_rules import QualityAssessment
from homeworth.llm.sentence_pieces import encode_documents
from homeworth.llm.suffix_dedup import find_repeated_spans_and_passages
from homeworth.sources.tables import read_table_inferred_schema


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_inferred_schema(spark, data_dir, "documents")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table_inferred_schema(spark, data_dir, "pages"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality rule votes and keep/drop decision."""
    return QualityAssessment.of(read_documents(spark, data_dir)).report()


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest one (largest id) with the same text, ignoring ASCII case."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest")


def measure_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining text.

    ``n_passage_bytes`` counts the bytes in repeats of at least 250 bytes, whether removed or not.
    """
    return find_repeated_spans_and_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(remaining) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
        "aggregate(passages, 0L, (n, span) -> n + span.end - span.start) AS n_passage_bytes",
    )


def score_against_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its cross-entropy under the high-quality set minus the full corpus."""
    target_ids = read_table_inferred_schema(spark, data_dir, "labels").where(
        "quality = 1"
    )
    return cross_entropy_difference(read_documents(spark, data_dir), target_ids)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return find_similar_groups(read_documents(spark, data_dir))


def find_near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are near-duplicates of one in an earlier document."""
    return near_duplicate_passages(read_documents(spark, data_dir))


def plan_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(read_documents(spark, data_dir), with_ids=False)


def encode_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as piece ids and report whether they decode to the original text."""
    encoded_df = encode_documents(read_documents(spark, data_dir), verify=True)
    return encoded_df.withColumn("n_pieces", size("piece_ids").cast("bigint"))
