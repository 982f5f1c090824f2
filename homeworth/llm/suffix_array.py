"""Suffix array construction with the DC3 (skew) algorithm (Kärkkäinen and Sanders, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from homeworth.llm.arrays import run_start_mask

_COMPARISON_BATCH_BYTES = 2**20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of positive integer ``symbols`` in lexicographic order."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    padded = np.concatenate([symbols, [0, 0, 0]], dtype=np.int64)
    base = max(int(padded.max()), n) + 1
    bigrams = padded[:-1] * base + padded[1:]
    if (int(bigrams.max()) + 1) * base >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]

    # When n % 3 == 1, also sample the empty suffix as a sentinel between the mod-1 and mod-2 halves.
    mod1_starts = np.arange(1, n + 1, 3)
    mod2_starts = np.arange(2, n, 3)
    sample = np.concatenate([mod1_starts, mod2_starts])
    order = _sort_sample_suffixes(bigrams[sample] * base + padded[sample + 2])[
        int(n % 3 == 1) :
    ]
    sample = sample[order]
    is_mod1 = order < len(mod1_starts)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def unigram_sort_key(starts: np.ndarray) -> np.ndarray:
        return padded[starts] * base + rank[starts + 1]

    def bigram_sort_key(starts: np.ndarray) -> np.ndarray:
        return bigrams[starts] * base + rank[starts + 2]

    mod0_starts = 3 * np.argsort(unigram_sort_key(np.arange(0, n, 3)))
    mod0_ranks = np.arange(len(mod0_starts))
    mod0_ranks += np.searchsorted(
        unigram_sort_key(sample[is_mod1]), unigram_sort_key(mod0_starts)
    )
    mod0_ranks += np.searchsorted(
        bigram_sort_key(sample[~is_mod1]), bigram_sort_key(mod0_starts)
    )
    merged = np.empty(n, np.int64)
    is_sample = np.ones(n, dtype=bool)
    is_sample[mod0_ranks] = False
    merged[mod0_ranks], merged[is_sample] = mod0_starts, sample
    return merged


def _sort_sample_suffixes(triples: np.ndarray) -> np.ndarray:
    """Argsort the sample suffixes by leading triple, recursing on the triples' ranks to break ties."""
    order = np.argsort(triples)
    is_run_start = run_start_mask(triples[order])
    if is_run_start.all():
        return order
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_run_start)
    return build_suffix_array(ranks)


def find_repeated_starts(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted ``starts`` whose ``length``-byte substring also occurs at another of them."""
    is_candidate = np.zeros(len(data), dtype=bool)
    is_candidate[starts] = True
    suffixes = build_suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[is_candidate[suffixes]]
    prefixes = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), dtype=bool)
    batch_size = max(_COMPARISON_BATCH_BYTES // length, 1)
    for batch_start in range(0, len(suffixes), batch_size):
        batch = suffixes[batch_start : batch_start + batch_size + 1]
        batch_prefixes = prefixes[batch]
        matches_next = (batch_prefixes[1:] == batch_prefixes[:-1]).all(axis=1)
        is_repeated[batch[1:][matches_next]] = is_repeated[batch[:-1][matches_next]] = (
            True
        )
    return np.flatnonzero(is_repeated)
