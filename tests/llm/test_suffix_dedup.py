import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeworth.llm import jobs, suffix_dedup
from homeworth.llm.suffix_array import build_suffix_array
from homeworth.llm.suffix_dedup import remove_repeated_spans, find_repeated_spans
from tests.helpers import read_arrow
from tests.llm.documents import (
    CLASHING_NAMES,
    collect_multiset,
    apply_random_edits,
    make_docs,
    make_edge_case_rows,
    generate_text,
)


def brute_force_dedup(rows, min_length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                repeat_mask[start : start + min_length] = b"x" * min_length
        spans = tuple(run.span() for run in re.finditer(b"x+", repeat_mask))
        remaining = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results[doc_id, len(text), spans, remaining] += 1
    return results


def assert_matches_brute_force(spark, rows, min_length: int) -> None:
    result_rows = find_repeated_spans(make_docs(spark, rows), min_length).collect()
    actual = (
        (doc_id, n_bytes, tuple(spans), bytes(remaining))
        for doc_id, n_bytes, spans, remaining in result_rows
    )
    assert Counter(actual) == brute_force_dedup(rows, min_length)


@settings(max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=80), st.sampled_from([1, 2**29]))
def test_suffix_array_sorts_all_suffixes(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


def test_injected_passages_and_edge_cases_match_brute_force(spark):
    ascii_text = generate_text(1, 400).encode("ascii", "ignore").decode()
    at_threshold = ascii_text[:400]
    too_short = ascii_text[500:899]
    split_passage = ascii_text[1000:1400]
    texts = [
        *(
            f"{delimiter}{part}{delimiter}"
            for part in (at_threshold, too_short)
            for delimiter in "<>"
        ),
        split_passage,
        split_passage[:200],
        split_passage[200:],
        f"{generate_text(2, 90)} {generate_text(3, 20)} {generate_text(2, 90)}",
        "ab" * 200 + "a",
        "cd" * 201,
        *(apply_random_edits(generate_text(4, 600), 4, seed) for seed in range(6)),
        generate_text(906, 30_000)[100_000:140_000],
    ]
    assert_matches_brute_force(
        spark, make_edge_case_rows() + list(enumerate(texts)), 400
    )


@pytest.mark.parametrize("length", [1, 9, 22])
def test_random_binary_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aé", k=rng.randrange(120))) for _ in range(40)]
    assert_matches_brute_force(spark, list(enumerate([*texts, "xyz"])), length)


def test_splitting_skewed_anchors_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_BYTES", 600)
    passage = generate_text(0, 40)
    texts = [
        f"{generate_text(n // 2, 12)} {passage} {generate_text(100 + n // 3, 12)}"
        for n in range(2, 60)
    ]
    texts += [*[generate_text(7, 50)] * 30, "z" * 900]
    assert_matches_brute_force(spark, list(enumerate(texts)), 100)


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_arrow(sample_dir, "documents").to_pylist()
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_spans_and_passages_match_brute_force_at_separate_min_lengths(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé", k=rng.randrange(120))) for _ in range(40)]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (50, None),
        (51, "z" * 22),
    ]
    result_rows = suffix_dedup.find_repeated_spans_and_passages(
        make_docs(spark, rows), 22, 16
    ).collect()
    span_results = (
        (doc_id, n_bytes, tuple(spans), bytes(remaining))
        for doc_id, n_bytes, spans, remaining, _ in result_rows
    )
    assert Counter(span_results) == brute_force_dedup(rows, 22)
    expected = Counter(
        (doc_id, spans)
        for doc_id, _, spans, _ in brute_force_dedup(rows, 16).elements()
    )
    assert Counter((row.doc_id, tuple(row.passages)) for row in result_rows) == expected


def test_reports_51_word_repeat_below_removal_threshold(spark, tmp_path):
    passage = " ".join(f"w{i:04}" for i in range(51))
    rows = [(1, f"<{passage}>"), (2, f"[{passage}]"), (3, generate_text(1, 200))]
    make_docs(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.measure_repeated_spans(spark, str(tmp_path))
    expected = [(1, 0, len(passage)), (2, 0, len(passage)), (3, 0, 0)]
    assert collect_multiset(
        result_df, "doc_id", "n_removed", "n_passage_bytes"
    ) == Counter(expected)


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    rows = [(1, "1é-shared text-é1"), (2, "2©-shared text-è2"), (3, None), (None, "x")]
    docs = make_docs(spark, rows)
    deduped_df = remove_repeated_spans(docs, 10)
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(1, "11"), (2, "22"), (3, None), (None, "x")]
    )
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df, "doc_id", *CLASHING_NAMES) == collect_multiset(
        docs, "doc_id", *CLASHING_NAMES
    )


def test_long_text_with_thousands_of_spans_can_be_deduplicated_and_filtered(spark):
    words = generate_text(1, 20_000).split()
    text = "".join(f"{word}{i}[the same twenty bytes]" for i, word in enumerate(words))
    deduped_df = remove_repeated_spans(make_docs(spark, [(1, text)]), 20).where(
        "length(text) > 0"
    )
    assert "same" not in deduped_df.first().text


def test_empty_input(spark):
    assert find_repeated_spans(make_docs(spark, [])).count() == 0
