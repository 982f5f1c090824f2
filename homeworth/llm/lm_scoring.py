"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained on full texts: a target model on the target documents and a background
model on all documents. They are configured identically, so they differ only in their training data:

- They share a vocabulary of words that occur often enough in the target. Out-of-vocabulary words
  map to a single unknown token.
- They use the same order and smoothing: each order is a Dirichlet prior for the next (MacKay and
  Peto, 1995), and unigrams use add-one smoothing.
- Background counts are scaled down to the size of the target instead of being sampled.
- Scoring is leave-one-out: a document's own counts are subtracted from both models so that they do
  not bias its score.

Neither model is ever collected on one node. Each shard's counts are range-partitioned by n-gram and
aggregated, and the shard receives corpus totals only for the n-grams it contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, xxhash64

from homeworth.llm import arrays, corpus
from homeworth.llm.shards import Facts, ShardedCorpus, add_up
from homeworth.llm.words import combine_hashes, hash_words

NGRAM_ORDER = 2
MIN_WORD_COUNT = 2
PRIOR_WEIGHT = 200.0

# Sentinel hashes for the document boundary, unknown word, total token count and vocabulary size.
_BORDER, _UNKNOWN, _ALL_TOKENS, _VOCABULARY = arrays.splitmix64_mix(
    np.arange(1, 5, dtype=np.uint64)
)
_SPARE_KEY_BITS = 24
# Estimated number of distinct keys per byte of a shard.
_WORDS_PER_BYTE, _NGRAMS_PER_BYTE = 1 / 24, 1 / 10
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_unknown bigint, target_loss double, background_loss double"


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = NGRAM_ORDER,
    min_word_count: int = MIN_WORD_COUNT,
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """Score each row; a lower ``score`` means it is more similar to the ``target_ids`` documents.

    Returns ``doc_id``, ``n_tokens`` (words plus the end token), ``n_unknown``, ``target_loss`` and
    ``background_loss`` in bits per token, and their difference as ``score``. ``prior_weight`` is
    the pseudo-count given to the next lower-order model.

    A null or empty text consists of only the end token. Null, duplicate and unmatched ``doc_id``
    values in ``target_ids`` are ignored, and all scores are 0 if there are no target documents.
    Rows with a null or duplicate id are still scored; duplicate rows all contribute to the counts
    and get the same score.
    """
    if order < 1 or min_word_count < 1 or prior_weight <= 0:
        raise ValueError("order, min_word_count and prior_weight must be positive")

    def count_ngrams(shard: pa.Table, words: Facts) -> tuple[np.ndarray, Facts]:
        return _NgramIndex.of(shard, words, min_word_count, order).counts()

    def score_shard(shard: pa.Table, words: Facts, totals: Facts) -> dict:
        scores = _NgramIndex.of(shard, words, min_word_count, order).scores(
            totals, prior_weight
        )
        return {"doc_id": _flag_target_documents(shard)["doc_id"], **scores}

    # Co-partition target ids with their documents as null-text marker rows to avoid a join.
    target_markers = target_ids.select(
        corpus.doc_id(), lit(None).alias("text")
    ).distinct()
    combined_df = docs.select(corpus.doc_id(), corpus.text()).union(target_markers)
    shards = ShardedCorpus.deal(combined_df, coalesce("doc_id", xxhash64("text")))
    shards = shards.ask(
        _count_words, _reduce_word_stats, 2, _WORDS_PER_BYTE, _SPARE_KEY_BITS
    )
    shards = shards.ask(
        count_ngrams, add_up, 2, order * _NGRAMS_PER_BYTE, _SPARE_KEY_BITS
    )
    return shards.apply(score_shard, _SCORES_SCHEMA).selectExpr(
        "*", "target_loss - background_loss AS score"
    )


def _flag_target_documents(shard: pa.Table) -> pa.Table:
    is_marker = shard["text"].is_null()
    is_target = pc.is_in(
        shard["doc_id"], shard["doc_id"].filter(is_marker), skip_nulls=True
    )
    return shard.append_column("is_target", is_target).filter(pc.invert(is_marker))


def _count_words(shard: pa.Table) -> tuple[np.ndarray, Facts]:
    """Return the distinct words, each with its count in the target documents and this shard's id."""
    docs = _flag_target_documents(shard)
    hashes, offsets = hash_words(docs["text"])
    words, word_indices = np.unique(hashes, return_inverse=True)
    in_target = np.repeat(docs["is_target"].to_numpy(), np.diff(offsets))
    counts = np.bincount(word_indices[in_target], minlength=len(words))
    return words, np.stack([counts, np.full(len(words), shard["shard"][0].as_py())])


def _reduce_word_stats(words: Facts, firsts: np.ndarray) -> Facts:
    return np.stack(
        [np.add.reduceat(words[0], firsts), np.minimum.reduceat(words[1], firsts)]
    )


@dataclass(frozen=True)
class _NgramIndex:
    """Index of the distinct n-grams in a shard.

    ``places[n - 1, i]`` is the index into ``keys`` of the n-gram that ends at token ``i``.
    """

    keys: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    is_target: np.ndarray
    n_unknown: np.ndarray
    n_vocabulary_words: int

    @classmethod
    def of(
        cls, shard: pa.Table, words: Facts, min_word_count: int, order: int
    ) -> _NgramIndex:
        docs = _flag_target_documents(shard)
        hashes, offsets = hash_words(docs["text"])
        in_vocabulary = words[0] >= min_word_count
        is_known = in_vocabulary[np.unique(hashes, return_inverse=True)[1]]
        n_unknown = np.diff(arrays.lengths_to_offsets(~is_known)[offsets])
        tokens = np.insert(np.where(is_known, hashes, _UNKNOWN), offsets[1:], _BORDER)
        offsets = offsets + np.arange(len(offsets))
        ngrams = [tokens]
        boundary_hash = np.array([_BORDER])
        for _ in range(order - 1):
            ngrams.append(
                combine_hashes(
                    _lag_within_documents(ngrams[-1], offsets, boundary_hash), tokens
                )
            )
            boundary_hash = combine_hashes(boundary_hash, _BORDER)
        hashes = np.concatenate([*ngrams, [_ALL_TOKENS, _VOCABULARY]])
        keys, key_indices = np.unique(hashes, return_inverse=True)
        key_indices = key_indices[:-2].astype(np.int32).reshape(order, len(tokens))
        # Only the lowest-numbered shard containing a word counts it towards the vocabulary size.
        n_owned_words = np.count_nonzero(
            words[1, in_vocabulary] == shard["shard"][0].as_py()
        )
        return cls(
            keys,
            key_indices,
            offsets,
            docs["is_target"].to_numpy(),
            n_unknown,
            n_owned_words,
        )

    def counts(self) -> tuple[np.ndarray, Facts]:
        """Return the keys and their counts in target and non-target documents.

        Two sentinel keys carry the token total and vocabulary size needed for smoothing.
        """
        in_target = np.repeat(self.is_target, np.diff(self.offsets))
        splits = [self.places[:, mask] for mask in (in_target, ~in_target)]
        counts = np.stack(
            [np.bincount(split.ravel(), minlength=len(self.keys)) for split in splits]
        )
        counts[:, self._place(_ALL_TOKENS)] = [split.shape[1] for split in splits]
        counts[0, self._place(_VOCABULARY)] = self.n_vocabulary_words
        return self.keys, counts

    def scores(self, totals: Facts, prior_weight: float) -> dict:
        n_tokens = np.diff(self.offsets)
        vocab_size = totals[0, self._place(_VOCABULARY)] + len([_BORDER, _UNKNOWN])
        target_size = totals[0, self._place(_ALL_TOKENS)] - self.is_target * n_tokens
        ngrams_by_order = list(zip(self.places, self._own_counts()))

        def compute_loss(counts: np.ndarray, in_model: np.ndarray) -> np.ndarray:
            """Return each document's leave-one-out loss; ``in_model`` flags those in ``counts``."""
            corpus_size = counts[self._place(_ALL_TOKENS)] - in_model * n_tokens
            scale = target_size / np.maximum(corpus_size, 1)
            n_docs = scale * (counts[self._place(_BORDER)] - in_model)
            scale, in_model = np.repeat(scale, n_tokens), np.repeat(in_model, n_tokens)
            adjusted_counts = (
                scale * (counts[idx] - in_model * doc_counts)
                for idx, doc_counts in ngrams_by_order
            )
            lower_order_counts = next(adjusted_counts)
            probs = (lower_order_counts + 1) / np.repeat(
                target_size + vocab_size, n_tokens
            )
            for ngram_counts in adjusted_counts:
                context_counts = _lag_within_documents(
                    lower_order_counts, self.offsets, n_docs
                )
                probs = (ngram_counts + prior_weight * probs) / (
                    context_counts + prior_weight
                )
                lower_order_counts = ngram_counts
            return -np.add.reduceat(np.log2(probs), self.offsets[:-1]) / n_tokens

        return {
            "n_tokens": n_tokens,
            "n_unknown": self.n_unknown,
            "target_loss": compute_loss(totals[0], self.is_target),
            "background_loss": compute_loss(
                totals.sum(axis=0), np.ones_like(self.is_target)
            ),
        }

    def _own_counts(self) -> Iterator[np.ndarray]:
        """Yield, for each order, the within-document count of the n-gram ending at each token."""
        doc_keys = arrays.offsets_to_row_indices(self.offsets) << 32
        for key_indices in self.places:
            _, inverse, counts = np.unique(
                doc_keys | key_indices, return_inverse=True, return_counts=True
            )
            yield counts.astype(np.int32)[inverse]

    def _place(self, key: np.uint64) -> int:
        return np.searchsorted(self.keys, key)


def _lag_within_documents(
    values: np.ndarray, offsets: np.ndarray, fill_value: np.ndarray
) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted
