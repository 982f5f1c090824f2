from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from homeworth.llm import exact_dedup
from homeworth.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.documents import (
    ascii_lower,
    collect_multiset,
    make_docs,
    make_edge_case_rows,
)

ROWS = [
    *make_edge_case_rows(),
    *[
        (doc_id, "Hot text" if doc_id % 3 == 0 else f"Text {doc_id % 70}")
        for doc_id in range(300)
    ],
    (400, "É"),
    (401, "é"),
]


def expected_dedup_results(rows, select_id) -> Counter:
    groups, results = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[sha256(ascii_lower(text).encode()).hexdigest()].append(doc_id)
    for digest, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            results[doc_id, keep_id, len(ids), i == ids.index(keep_id), digest] += 1
    return results


@pytest.mark.parametrize(
    "keep, pick, fan_in", [("largest", max, 2), ("smallest", min, 3)]
)
def test_multi_pass_merge_matches_brute_force(spark, monkeypatch, keep, pick, fan_in):
    monkeypatch.setattr(exact_dedup, "RUN_ROWS", 40)
    result_df = find_exact_duplicates(make_docs(spark, ROWS, 5), keep, fan_in=fan_in)
    assert collect_multiset(result_df) == expected_dedup_results(ROWS, pick)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: lit(bytes(32)))
    result_df = find_exact_duplicates(
        make_docs(spark, [(1, "aa"), (2, "bb"), (3, "aa"), (4, "c")])
    )
    assert dict(result_df.select("doc_id", "keep_id").collect()) == {
        1: 1,
        2: 2,
        3: 1,
        4: 4,
    }


def test_drop_exact_duplicates_keeps_one_unmodified_row_per_text(spark):
    docs = make_docs(spark, ROWS)
    deduped_rows = collect_multiset(drop_exact_duplicates(docs, ignore_case=False))
    assert deduped_rows <= collect_multiset(docs)
    texts = sorted(text or "" for _, text, *_ in deduped_rows.elements())
    assert texts == sorted({text or "" for _, text in ROWS})


def test_empty_input(spark):
    assert find_exact_duplicates(make_docs(spark, [])).count() == 0
