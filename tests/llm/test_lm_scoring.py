import math
import random
from collections import Counter

import pytest

from homeworth.llm.lm_scoring import cross_entropy_difference
from tests.llm.documents import ascii_lower, make_docs, make_edge_case_rows, split_words


def brute_force_scores(
    texts, in_target, order: int, prior_weight: float
) -> list[tuple]:
    """Score each document with leave-one-out target and background n-gram models."""
    words = [split_words(ascii_lower(text)) for text in texts]
    target_counts = Counter(
        word
        for doc_words, is_target in zip(words, in_target)
        if is_target
        for word in doc_words
    )
    vocabulary = {word for word, count in target_counts.items() if count >= 2}
    tokens = [
        [word if word in vocabulary else 0 for word in doc_words] + [1]
        for doc_words in words
    ]

    def get_ngrams(doc_tokens: list) -> list[list[tuple]]:
        padded = [1] * order + doc_tokens
        ends = range(order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - size : end]) for size in range(1, order + 1)]
            for end in ends
        ]

    counts = [
        Counter(ngram for ngrams in get_ngrams(doc_tokens) for ngram in ngrams)
        for doc_tokens in tokens
    ]

    def compute_loss(
        doc_tokens: list, train_rows: list[int], target_size: int
    ) -> float:
        model = sum((counts[i] for i in train_rows), Counter())
        context_counts = Counter()
        for ngram, count in model.items():
            context_counts[ngram[:-1]] += count
        scale = target_size / max(context_counts[()], 1)
        total = 0
        for unigram, *higher_order in get_ngrams(doc_tokens):
            prob = (scale * model[unigram] + 1) / (target_size + len(vocabulary) + 2)
            for ngram in higher_order:
                ngram_count = scale * model[ngram]
                context_count = scale * context_counts[ngram[:-1]]
                prob = (ngram_count + prior_weight * prob) / (
                    context_count + prior_weight
                )
            total -= math.log2(prob)
        return total / len(doc_tokens)

    results = []
    for row, doc_tokens in enumerate(tokens):
        background_rows = [i for i in range(len(tokens)) if i != row]
        target_rows = [i for i in background_rows if in_target[i]]
        target_size = sum(len(tokens[i]) for i in target_rows)
        results.append(
            (
                len(doc_tokens),
                doc_tokens.count(0),
                compute_loss(doc_tokens, target_rows, target_size),
                compute_loss(doc_tokens, background_rows, target_size),
            )
        )
    return results


def generate_markov_text(seed: int, step: int) -> str:
    """Generate text from a 30-word Markov chain that usually advances by ``step`` words."""
    rng, word, words = random.Random(seed), 0, []
    for _ in range(rng.randint(40, 80)):
        word = (word + step) % 30 if rng.random() < 0.7 else rng.randrange(30)
        words.append(f"W{word}")
    return " ".join(words)


@pytest.mark.parametrize("order", [1, 3])
def test_losses_match_brute_force(spark, order):
    rows = make_edge_case_rows() + [
        (doc_id, generate_markov_text(doc_id, 1 + doc_id % 2)) for doc_id in range(12)
    ]
    docs = make_docs(spark, rows)
    target_ids = docs.where("doc_id % 2 != 0 OR doc_id IS NULL").select("doc_id")
    unknown_ids = spark.range(500, 600)
    scores = cross_entropy_difference(
        docs, target_ids.union(unknown_ids), order, prior_weight=5.0
    )
    in_target = [doc_id is not None and doc_id % 2 != 0 for doc_id, _ in rows]
    expected = brute_force_scores([text for _, text in rows], in_target, order, 5.0)
    expected = sorted(
        (str(doc_id), *result) for (doc_id, _), result in zip(rows, expected)
    )
    actual = sorted(
        (str(doc_id), *result) for doc_id, *result in scores.drop("score").collect()
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_unlabeled_in_domain_documents_score_lowest(spark):
    docs = make_docs(
        spark,
        [
            (doc_id, generate_markov_text(doc_id, 1 if doc_id < 100 else 7))
            for doc_id in range(200)
        ],
    )
    scored_df = cross_entropy_difference(docs, docs.where("doc_id < 50"))
    scores = [row.score for row in sorted(scored_df.collect())]
    assert max(scores[50:100]) < 0 < min(scores[100:])


def test_empty_target_gives_zero_scores(spark):
    docs = make_docs(spark, [(1, "a b a"), (2, "a c"), (3, None)])
    assert [
        row.score for row in cross_entropy_difference(docs, docs.limit(0)).collect()
    ] == [0] * 3
    assert cross_entropy_difference(make_docs(spark, []), docs).count() == 0
