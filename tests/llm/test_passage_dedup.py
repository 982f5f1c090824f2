from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from homeworth.llm import passage_matching, passage_retry
from homeworth.llm.arrays import lengths_to_offsets
from homeworth.llm.compact_windows import build_compact_windows
from homeworth.llm.passage_dedup import (
    near_duplicate_passages,
    remove_near_duplicate_passages,
)
from homeworth.llm.passage_matching import (
    PassageSearchConfig,
    find_nearest_matches,
    find_similar_ranges,
)
from tests.llm.documents import (
    collect_multiset,
    apply_random_edits,
    make_docs,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    split_words,
)


def build_tree_nodes(
    hashes: list[int], left: int, right: int, min_length: int
) -> list[tuple]:
    if right - left + 1 < min_length:
        return []
    centre = min(range(left, right + 1), key=hashes.__getitem__)
    left_nodes = build_tree_nodes(hashes, left, centre - 1, min_length)
    return [
        *left_nodes,
        (left, centre, right),
        *build_tree_nodes(hashes, centre + 1, right, min_length),
    ]


@given(
    st.lists(st.lists(st.integers(0, 20), max_size=40), max_size=4), st.integers(1, 8)
)
def test_windows_match_cartesian_tree_nodes_of_at_least_min_length(texts, min_length):
    hashes = sum(texts, [])
    offsets = lengths_to_offsets([len(text) for text in texts])
    windows = build_compact_windows(np.array(hashes, np.uint64), offsets, min_length)
    expected = [
        build_tree_nodes(hashes, start, end - 1, min_length)
        for start, end in pairwise(offsets)
    ]
    assert list(zip(*windows)) == sum(expected, [])


def test_finds_injected_passages_without_false_positives(spark):
    texts, injected_lengths = {}, {}
    for doc_id in range(0, 120, 2):
        n_words = (50, 60, 120, 400)[doc_id // 2 % 4]
        passage = generate_text(doc_id, n_words)
        near_duplicate = apply_random_edits(passage, n_words // 100, doc_id)
        texts[doc_id] = (
            f"{generate_text(1000 + doc_id, doc_id)} {passage} {generate_text(2000 + doc_id, 30)}"
        )
        texts[doc_id + 1] = (
            f"{generate_text(3000 + doc_id, 70)} {near_duplicate} {generate_text(4000 + doc_id, doc_id % 3 * 40)}"
        )
        injected_lengths[doc_id + 1, doc_id] = n_words
    for doc_id in range(200, 209):
        texts[doc_id] = (
            f"{generate_text(5000 + doc_id, 60)} {generate_text(7, 35)} {generate_text(6000 + doc_id, 60)}"
        )
    texts |= {
        300 + i: f"{generate_text(7000 + i, 60)} {generate_text(9, 80)}"
        for i in range(40)
    }
    injected_lengths |= {(300 + i, 300): 80 for i in range(1, 40)}

    matches = near_duplicate_passages(
        make_docs(spark, [*texts.items(), *make_edge_case_rows()])
    ).collect()
    assert sorted((row.doc_id, row.source_doc_id) for row in matches) == sorted(
        injected_lengths
    )
    for row in matches:
        passage = texts[row.doc_id].encode()[row.start : row.end].decode()
        source = (
            texts[row.source_doc_id]
            .encode()[row.source_start : row.source_end]
            .decode()
        )
        shingles = get_shingles(passage)
        source_shingles = get_shingles(source)
        assert (
            row.similarity
            == len(shingles & source_shingles) / len(shingles | source_shingles)
            >= 0.8
        )
        assert (
            row.n_words
            == len(split_words(passage))
            >= 0.9 * injected_lengths[row.doc_id, row.source_doc_id]
        )


def test_aligns_passage_when_its_phrase_also_occurs_earlier_in_source(spark):
    texts, expected = {}, []
    for doc_id in range(0, 20, 2):
        words = generate_text(doc_id, 60).split()
        passage = " ".join(words)
        phrase = " ".join(words[28:33])
        texts[doc_id] = (
            f"{generate_text(1000 + doc_id, 30)} {phrase} {generate_text(2000 + doc_id, 35)} {passage}"
        )
        texts[doc_id + 1] = f"{generate_text(3000 + doc_id, 70)} {passage}"
        expected.append(
            (
                doc_id + 1,
                doc_id,
                texts[doc_id].encode().index(passage.encode()),
                60,
                1.0,
            )
        )
    matches_df = near_duplicate_passages(make_docs(spark, list(texts.items())))
    matches_df = matches_df.select(
        "doc_id", "source_doc_id", "source_start", "n_words", "similarity"
    )
    assert sorted(matches_df.collect()) == expected


def test_finds_source_despite_partial_matches_in_earlier_documents(spark, monkeypatch):
    monkeypatch.setattr(passage_retry, "REQUEST_BLOCK_BYTES", 2_000)
    texts, expected = {}, []
    for base_id, n_words, width in [
        (100, 50, 5),
        (200, 55, 20),
        (300, 60, 49),
        (400, 120, 45),
    ]:
        words = generate_text(base_id, n_words).split()
        for start in range(n_words - width + 1):
            doc_id = base_id + start
            fragment = " ".join(words[start : start + width])
            texts[doc_id] = (
                f"{generate_text(1000 + doc_id, 50)} {fragment} {generate_text(2000 + doc_id, 50)}"
            )
        for copy_id in range(base_id + 90, base_id + 94):
            texts[copy_id] = (
                f"{generate_text(3000 + copy_id, 40)} {' '.join(words)} {generate_text(4000 + copy_id, 40)}"
            )
        expected += [
            (copy_id, base_id + 90, n_words, 1.0)
            for copy_id in range(base_id + 91, base_id + 94)
        ]
    matches_df = near_duplicate_passages(make_docs(spark, list(texts.items())))
    matches_df = matches_df.select("doc_id", "source_doc_id", "n_words", "similarity")
    assert sorted(matches_df.collect()) == expected


def build_index(
    texts: list[str], config: PassageSearchConfig
) -> passage_retry._SegmentIndex:
    ids = np.arange(len(texts))
    columns = {"doc_id": ids, "text_hash": ids, "start": 0 * ids, "text": texts}
    return passage_retry._SegmentIndex(
        pa.table(columns | {"end": pa.nulls(len(ids))}), config
    )


def brute_force_matches(
    query, query_positions, source, config: PassageSearchConfig
) -> dict:
    matches = {}
    for pos in query_positions:
        for shift in np.flatnonzero(source == query[pos]) - pos:
            window_start = max(shift - config.min_shingles, 0)
            window = source[window_start : shift + len(query) + config.min_shingles]
            expected_positions = np.arange(len(query)) + shift - window_start
            query_idx, window_idx = find_nearest_matches(
                query, window, expected_positions, np.arange(len(window))
            )
            for match in find_similar_ranges(
                query, source, (query_idx, window_idx + window_start), config
            ):
                if match[0].start <= pos < match[0].stop:
                    matches.setdefault(pos, match)
    return matches


def test_source_pruning_matches_brute_force():
    rng = np.random.default_rng(0)
    config = PassageSearchConfig(9, 0.7, 2)
    n_matches = 0
    for vocab_size in [2, 3, 5, 12, 40, 1_000, 1_000, 1_000] * 12:
        repeats = rng.choice([1, 1, 1, 1, 2, 9], 30) if vocab_size < 1_000 else 1
        base = np.repeat(rng.integers(0, vocab_size, 30), repeats)[:30]
        copies = np.where(
            rng.random((12, 30)) < 0.2, rng.integers(0, vocab_size, (12, 30)), base
        )
        texts = [" ".join(map(str, copy[rng.random(30) < 0.95])) for copy in copies]
        index = build_index(texts, config)
        *sources, query = (
            index.shingles.hashes[index.shingles.of_text(row)] for row in range(12)
        )
        query_positions = np.flatnonzero(rng.random(len(query)) < 0.3)
        expected = {}
        for row, source in enumerate(sources):
            for pos, match in brute_force_matches(
                query, query_positions, source, config
            ).items():
                expected.setdefault(pos, (row, match))
        matches = index._sources(query, query_positions, np.arange(len(sources)))
        assert {
            pos: (row, match) for row, positions, match in matches for pos in positions
        } == expected
        n_matches += len(expected)
    assert n_matches > 100


def test_dissimilar_candidates_are_pruned_before_alignment(monkeypatch):
    # Synthetic near duplicates: each text replaces every 30th word with a word unique to that text.
    words = generate_text(1, 300).split()
    texts = [
        " ".join(f"own{i}" if pos % 30 == 0 else word for pos, word in enumerate(words))
        for i in range(200)
    ]
    texts.append(
        " ".join("last" if pos % 30 == 15 else word for pos, word in enumerate(words))
    )
    index = build_index(texts, PassageSearchConfig())
    alignment_calls = []
    monkeypatch.setattr(
        passage_retry, "_parts_around", lambda *args: alignment_calls.append(args)
    )
    query = index.shingles.hashes[index.shingles.of_text(200)]
    assert list(index._sources(query, np.arange(len(query)), np.arange(200))) == []
    assert len(alignment_calls) == 0


def test_skips_shingle_counting_for_repetitive_ranges_that_cannot_match(monkeypatch):
    # Synthetic spam: a repeated 31-word line that differs by one word between the two texts.
    line = generate_text(1, 30)
    config = PassageSearchConfig()
    index = build_index([f"{line} early " * 20, f"{line} late " * 20], config)
    count_shingles = passage_matching.count_shingles
    recorded_counts = []

    def count_shingles_spy(*ranges):
        recorded_counts.append(count_shingles(*ranges))
        return recorded_counts[-1]

    monkeypatch.setattr(passage_matching, "count_shingles", count_shingles_spy)
    source, query = (
        index.shingles.hashes[index.shingles.of_text(row)] for row in range(2)
    )
    query_positions = np.array([0, 300])
    matches = index._sources(query, query_positions, np.arange(1))
    matches = {pos: match for _, positions, match in matches for pos in positions}
    assert (
        sum(
            n_common / n_distinct < config.threshold
            for n_common, n_distinct in recorded_counts
        )
        <= 1
    )
    assert matches == brute_force_matches(query, query_positions, source, config)


def test_removal_preserves_first_occurrence_and_non_duplicate_text(spark):
    passage = generate_text(1, 80)
    long_text = generate_text(906, 30_000)
    unchanged_rows = [(1, f"{passage} first"), (None, passage), *make_edge_case_rows()]
    duplicate_rows = [(2, f"before {passage} after")] * 2 + [
        (9007, f"{long_text} more")
    ]
    deduped_df = remove_near_duplicate_passages(
        make_docs(spark, unchanged_rows + duplicate_rows)
    )
    expected = unchanged_rows + [(2, "before  after")] * 2 + [(9007, " more")]
    assert collect_multiset(deduped_df) == collect_multiset(make_docs(spark, expected))


def test_empty_input(spark):
    assert near_duplicate_passages(make_docs(spark, [])).count() == 0
