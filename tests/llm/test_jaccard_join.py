import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeworth.llm import components, jaccard_join, signature_tree
from homeworth.llm.arrays import lengths_to_offsets
from homeworth.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from homeworth.llm.signature_tree import SignatureTree
from tests.llm.documents import (
    collect_multiset,
    apply_random_edits,
    make_docs,
    make_edge_case_rows,
    generate_text,
    get_shingles,
)


def links_among(sets, threshold=Fraction(4, 5)) -> set:
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in sets
            if shingles and doc_id is not None
        ],
        2,
    )
    return {(a, b) for (a, x), (b, y) in pairs if len(x & y) >= threshold * len(x | y)}


def label_connected_components(ids, edges) -> dict:
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(rows) -> Counter:
    sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    labels = label_connected_components(dict(sets), links_among(sets))
    return Counter((doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in sets)


def make_near_duplicates() -> list:
    words = generate_text(1, 300).split()
    texts = [
        *(" ".join(words[start : start + 100]) for start in range(0, 100, 8)),
        *(" ".join(words[200 : 200 + size]) for size in (54, 44, 35)),
        *(
            apply_random_edits(generate_text(2, 150), seed % 5, seed)
            for seed in range(60)
        ),
        *(
            f"{generate_text(3, 60)} {generate_text(10 + n % 4, 20)} {generate_text(20 + n // 4, 20)}"
            for n in range(16)
        ),
        "Two WORDS",
        "two\twords ",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=30),
    st.booleans(),
)
def test_signature_tree_matches_brute_force(sets, force_collisions):
    sets = [
        {token * 40 + copy for token in tokens for copy in range(40)} for tokens in sets
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    with pytest.MonkeyPatch.context() as patch:
        if force_collisions:
            patch.setattr(signature_tree, "_MIN_BITS", 1)
            patch.setattr(signature_tree, "_BITS_PER_TOKEN", 0)
        tree = SignatureTree(
            np.array([t for tokens in sets for t in tokens]),
            lengths_to_offsets(sizes),
            sizes,
        )
    expected = links_among(enumerate(sets), Fraction(2, 3))
    ids = range(len(sets))
    assert set(map(tuple, tree.links(Fraction(2, 3)).T.tolist())) == expected
    spanning_edges = tree.links(Fraction(2, 3), np.arange(len(sets))).T.tolist()
    assert label_connected_components(
        ids, spanning_edges
    ) == label_connected_components(ids, expected)


@pytest.mark.parametrize("block_shingles", [jaccard_join.BLOCK_SHINGLES, 900])
def test_groups_match_brute_force(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block_shingles)
    rows = make_edge_case_rows() + make_near_duplicates()
    assert collect_multiset(
        find_similar_groups(make_docs(spark, rows))
    ) == brute_force_clusters(rows)


def test_pairs_include_all_edges_between_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 2000)
    sets = [
        (doc_id, frozenset(get_shingles(text, 3)))
        for doc_id, text in make_near_duplicates()
    ]
    first_ids = {}
    exact_pairs = {
        (first_ids[shingles], doc_id, True)
        for doc_id, shingles in sets
        if first_ids.setdefault(shingles, doc_id) != doc_id
    }
    edges = links_among(
        [(doc_id, shingles) for shingles, doc_id in first_ids.items()], Fraction(7, 10)
    )
    pairs_df = find_similar_pairs(
        make_docs(spark, make_near_duplicates()), threshold=0.7, shingle_words=3
    )
    assert collect_multiset(pairs_df) == Counter(
        exact_pairs | {(*edge, False) for edge in edges}
    )


def test_drop_near_duplicates_keeps_first_document_per_group(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    docs = make_docs(spark, rows)
    first_ids = {label for _, _, label in brute_force_clusters(rows)}
    expected = {
        row: count
        for row, count in collect_multiset(docs).items()
        if row[0] in first_ids
    }
    assert collect_multiset(drop_near_duplicates(docs)) == expected


def test_empty_input(spark):
    assert find_similar_groups(make_docs(spark, [])).count() == 0


def test_connected_components_converge_on_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_PART", 150)
    edges = [(node, node + 1) for node in range(250)] + [
        (999, node) for node in range(500, 600)
    ]
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert dict(components_df.collect()) == {
        node: 0 if node < 500 else 500 for edge in edges for node in edge
    }
