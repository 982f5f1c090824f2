"""Byte-level BPE using the ``tokenizers`` library, encoding each distinct pre-token only once."""

import json
import os
from itertools import chain, pairwise
from string import ascii_letters

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from homeworth.llm import arrays
from homeworth.llm.pretokens import PretokenEncoder
from homeworth.llm.tokenizer_files import (
    BYTE_BPE_FILE,
    BroadcastTokenizer,
    default_tokenizer_path,
)

_PRETOKENS_PER_TEXT = 200
# Byte class bit flags. The four unclassified high bytes can start non-ASCII whitespace in UTF-8.
_SPACE, _NO_SPACE, _LETTER, _STOP = 1, 2, 4, 8
_BYTE_CLASSES = np.where(np.arange(256) > 0x20, _NO_SPACE, 0).astype(np.uint8)
_BYTE_CLASSES[[0xC2, 0xE1, 0xE2, 0xE3]] = 0
_BYTE_CLASSES[list(b" \t\n")] = _SPACE
_BYTE_CLASSES[list(ascii_letters.encode())] |= _LETTER
_BYTE_CLASSES[list(b".,;:!?")] |= _STOP


class ByteBpe(PretokenEncoder):
    """Encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The byte-level pre-tokenizer regex always starts a new match at the last character of a
    whitespace run and at punctuation that follows a letter, so texts are split at those boundaries.
    """

    def __init__(self, definition: bytes) -> None:
        super().__init__()
        _validate_tokenizer_definition(json.loads(definition))
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable parallelism because Spark allocates a single core to this process.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Each character of a vocabulary token represents one byte.
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        id_to_token |= {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(id_to_token) + 1, int)
        self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
        # A whitespace run that directly precedes an added token is not split.
        self._kinds = _BYTE_CLASSES.copy()
        self._kinds[[id_to_token[token_id][0] for token_id in added_tokens]] = 0
        if any(
            len(self.split_one(id_to_token[token_id])) > 1 for token_id in added_tokens
        ):
            raise ValueError("Expected added tokens that are not made of several words")

    def borders(self, data: np.ndarray) -> np.ndarray:
        byte_classes = np.frombuffer(
            b"\0" + data.tobytes().translate(self._kinds) + b"\0", np.uint8
        )
        prev_class = byte_classes[:-2]
        curr_class = byte_classes[1:-1]
        next_class = byte_classes[2:]
        is_last_space = (curr_class & _SPACE > 0) & (next_class & _NO_SPACE > 0)
        return is_last_space | (curr_class & _STOP > 0) & (prev_class & _LETTER > 0)

    def encode_pretokens(self, pretokens: list[bytes]) -> list[bytes]:
        """Encode each pre-token to packed int32 token ids.

        The library is fastest on long inputs, so pre-tokens are concatenated wherever the boundary
        between them is preserved.
        """
        if not pretokens:
            return []
        data = b"".join(pretokens)
        offsets = arrays.lengths_to_offsets(list(map(len, pretokens)))
        is_joined = self.borders(np.frombuffer(data, np.uint8))[offsets[:-1]]
        is_joined &= np.diff(offsets) > 1
        is_joined[::_PRETOKENS_PER_TEXT] = False
        text_ranges = pairwise([*offsets[:-1][~is_joined].tolist(), len(data)])
        texts = [data[start:end].decode() for start, end in text_ranges]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        packed_offsets = ids.itemsize * arrays.lengths_to_offsets(
            self._token_bytes[ids]
        ).searchsorted(offsets)
        packed_ids = ids.tobytes()
        return [
            packed_ids[start:end] for start, end in pairwise(packed_offsets.tolist())
        ]


def broadcast_byte_bpe(
    spark: SparkSession, path: str | None = None
) -> BroadcastTokenizer[ByteBpe]:
    return BroadcastTokenizer.of(
        spark, path or default_tokenizer_path(BYTE_BPE_FILE), ByteBpe
    )


def _validate_tokenizer_definition(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = definition.get("normalizer") or pre_tokenizer.get(
        "add_prefix_space"
    )
    added_tokens = definition.get("added_tokens") or []
    consumes_whitespace = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in added_tokens
    )
    if not is_byte_level or modifies_text or consumes_whitespace:
        raise ValueError(
            "Expected a byte-level tokenizer that leaves texts and spaces alone"
        )
