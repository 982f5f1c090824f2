"""Vectorized 64-bit hashing of words and word shingles.

A word is a maximal run of characters other than ASCII whitespace (space and U+0009 to U+000D).
Only A-Z are lowercased before hashing.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from homeworth.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_mix,
)

SHINGLE_WORDS = 5

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    if isinstance(parts, pa.ChunkedArray):
        parts = parts.combine_chunks()
    words = parts.flatten().cast(pa.binary()).dictionary_encode()
    vocab = words.dictionary
    indices = words.indices.to_numpy()
    vocab_bytes = vocab.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab))
    # Leading or trailing whitespace produces an empty string when splitting.
    is_word = (pc.binary_length(vocab).to_numpy() > 0)[indices]
    part_offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    return hashes[indices[is_word]], lengths_to_offsets(is_word)[part_offsets]


def find_word_bounds(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's ``[start, end)`` byte offsets within its text, in ``hash_words`` order."""
    data, offsets = to_byte_buffer(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    text_starts = np.repeat(offsets[:-1], np.diff(np.searchsorted(starts, offsets)))
    return starts - text_starts, inclusive_ends + 1 - text_starts


def combine_hashes(prefix_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Extend the polynomial hash of a word sequence by one word."""
    return prefix_hash * _ODD_MULTIPLIER + word_hash


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order and each text's offset into it.

    A shingle is ``shingle_size`` consecutive words. A shorter text yields a single shingle of all
    its words, and a text with no words yields none.
    """
    n_words = np.diff(offsets)
    n_padding = np.where(n_words > 0, np.maximum(shingle_size - n_words, 0), 0)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], n_padding), 0)
    hashes = padded
    for shift in range(1, shingle_size):
        hashes = combine_hashes(hashes[:-1], padded[shift:])
    n_shingles = np.maximum(n_words + n_padding - shingle_size + 1, 0)
    valid_indices = concat_ranges(
        lengths_to_offsets(n_words + n_padding)[:-1], n_shingles
    )
    return splitmix64_mix(hashes[valid_indices]), lengths_to_offsets(n_shingles)
