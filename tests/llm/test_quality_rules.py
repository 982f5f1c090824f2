import re
from collections import Counter

import numpy as np
import pytest

from homeworth.llm.jobs import judge_quality
from homeworth.llm.quality_rules import (
    LabelModel,
    QualityAssessment,
    compute_text_signals,
)
from homeworth.sources.tables import read_table_inferred_schema
from tests.llm.documents import (
    collect_multiset,
    make_docs,
    make_edge_case_rows,
    generate_text,
    split_words,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_brute_force(spark):
    texts = [
        "a a a a",
        "a b c x a b c",
        "x\n\n \nx\nx \n\r\nx",
        "a b",
        "#a* $%&|<> A b c a b c",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts))
    report = QualityAssessment.of(make_docs(spark, rows)).report()
    assert collect_multiset(report, "doc_id", *COUNTS) == Counter(
        (doc_id, *expected_counts(text)) for doc_id, text in rows
    )
    assert report.where("base_failed AND kept").isEmpty()


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())), 4)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_drops_low_quality_documents_but_tolerates_one_failed_rule(spark):
    clean_texts = [generate_text(seed, 150) for seed in range(40)]
    # Synthetic, deliberately corrupted text.
    corrupted_texts = [
        clean_texts[0].replace(" ", "### "),
        clean_texts[1].replace(" ", " | "),
        clean_texts[2].upper().replace(" ", "!! "),
        "spam and eggs " * 50,
    ]
    non_english_text = re.sub(r"\b(the|of|and|to|in|is)\b", r"\1ka", clean_texts[3])
    docs = make_docs(
        spark, list(enumerate([*clean_texts, non_english_text, *corrupted_texts]))
    )
    assessment = QualityAssessment.of(docs)
    assert -1 in assessment.report().where("doc_id = 40").first().votes
    assert collect_multiset(assessment.kept_documents()) == collect_multiset(
        docs.where("doc_id <= 40")
    )


def test_filter_returns_passing_edge_case_rows_unchanged(spark):
    docs = make_docs(spark, make_edge_case_rows())
    expected_df = docs.where(
        "doc_id IN (9001, 9002, 9006) OR doc_id IS NULL AND text IS NOT NULL"
    )
    assert collect_multiset(
        QualityAssessment.of(docs).kept_documents()
    ) == collect_multiset(expected_df)
    assert QualityAssessment.of(make_docs(spark, [])).report().count() == 0


def test_predictions_match_held_out_labels(spark, larger_sample_dir):
    labels = read_table_inferred_schema(spark, larger_sample_dir, "labels")
    predictions_df = (
        judge_quality(spark, larger_sample_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.99


def test_signals_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    signals = compute_text_signals(
        read_table_inferred_schema(spark, sample_dir, "documents")
    )
    plan = signals._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
