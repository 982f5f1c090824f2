"""Batch text encoding that splits texts into pre-tokens and encodes each distinct one once."""

from abc import ABC, abstractmethod
from itertools import pairwise

import numpy as np
import pyarrow as pa

from homeworth.llm import arrays

PRETOKEN_CACHE_SIZE = 300_000

_MAX_CACHED_BYTES = 32


class PretokenEncoder(ABC):
    """Base class for tokenizers whose tokens never cross pre-token boundaries."""

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}

    @abstractmethod
    def borders(self, data: np.ndarray) -> np.ndarray:
        """Mask the bytes that start a pre-token, using one byte of context on either side."""

    @abstractmethod
    def encode_pretokens(self, pretokens: list[bytes]) -> list[bytes]:
        """Return the token IDs of each pre-token as packed 32-bit integers."""

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of pre-tokens and return it with per-text offsets."""
        data, offsets = arrays.to_byte_buffer(texts)
        is_boundary = np.append(self.borders(data), True)
        # Never split before a text's last byte, as that boundary could depend on the next text.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.to_binary_array(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def split_one(self, text: bytes) -> list[bytes]:
        boundaries = [
            0,
            *np.flatnonzero(self.borders(np.frombuffer(text, np.uint8))).tolist(),
            len(text),
        ]
        return [text[start:end] for start, end in pairwise(boundaries) if start < end]

    def ids_of(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all pre-tokens, with per-pre-token offsets."""
        dict_encoded = pretokens.dictionary_encode()
        packed_ids = self.recall(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        data, offsets = arrays.to_byte_buffer(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view(np.int32), offsets // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts, with per-text offsets."""
        pretokens, text_offsets = self.split(texts)
        ids, offsets = self.ids_of(pretokens)
        return ids, offsets[text_offsets]

    def recall(self, pretokens: list[bytes]) -> list[bytes]:
        """Call ``encode_pretokens`` through a bounded cache.

        Entries are never evicted, since frequent pre-tokens tend to fill the cache first.
        """
        packed_ids = list(map(self._known.get, pretokens))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        cache_misses = [pretokens[index] for index in miss_indices]
        for index, pretoken, ids in zip(
            miss_indices, cache_misses, self.encode_pretokens(cache_misses)
        ):
            packed_ids[index] = ids
            if (
                len(self._known) < PRETOKEN_CACHE_SIZE
                and len(pretoken) <= _MAX_CACHED_BYTES
            ):
                self._known[pretoken] = ids
        return packed_ids
