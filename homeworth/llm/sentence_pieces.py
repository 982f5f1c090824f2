"""SentencePiece encoding and decoding with a unigram model (Kudo, 2018).

The model's pieces are stored in a double-array trie, and Viterbi search finds the segmentation with
the highest sum of log scores. Pieces represent a space as the marker U+2581, and a dummy space is
prepended to each text. Out-of-vocabulary characters fall back to one piece per byte. Texts are not
normalised, and a literal marker in the input is encoded as bytes, so decoding is lossless.

A null or empty text encodes to no ids. Document ids are passed through unchanged, including nulls
and duplicates. No shuffle is required.
"""

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from homeworth.llm import arrays, corpus
from homeworth.llm.double_array import DoubleArrayTrie
from homeworth.llm.pretokens import PretokenEncoder
from homeworth.llm.tokenizer_files import (
    SENTENCEPIECE_FILE,
    BroadcastTokenizer,
    default_tokenizer_path,
)

SPACE_MARKER = "▁"

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_REPLACEMENT_CHAR_BYTES = "�".encode()
# UTF-8 sequence length indexed by lead byte; 0 for continuation bytes.
_UTF8_LENGTH_BY_LEAD_BYTE = (
    [1] * 0x80 + [0] * 0x40 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10
)


def to_log_scores(scores: list[float]) -> list[float]:
    """Convert BPE merge ranks to Zipf log probabilities; return unigram scores unchanged."""
    if not all(score.is_integer() for score in scores):
        return scores
    ranks = np.argsort(np.argsort(-np.array(scores), kind="stable")) + 1
    return np.log(1 / ranks / (1 / ranks).sum()).tolist()


class UnigramModel(PretokenEncoder):
    """Unigram tokenizer loaded from a serialised SentencePiece model with byte fallback."""

    def __init__(self, model_proto: bytes) -> None:
        super().__init__()
        processor = SentencePieceProcessor(model_proto=model_proto)
        surfaces, normal_ids, self._byte_ids = [], [], {}
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    _REPLACEMENT_CHAR_BYTES if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                normal_ids += [piece_id] * (not processor.is_unused(piece_id))
        if len(self._byte_ids) < 256:
            raise ValueError("Expected a model with a fallback piece for every byte")

        self.scores = dict(
            zip(normal_ids, to_log_scores([processor.get_score(i) for i in normal_ids]))
        )
        self._fallback_score = min(self.scores.values()) - _FALLBACK_PENALTY
        self._trie = DoubleArrayTrie({surfaces[i]: i for i in normal_ids})
        self._surfaces = pa.array(
            [*surfaces, _REPLACEMENT_CHAR_BYTES], pa.large_binary()
        )
        self._crosses_words = any(b" " in surfaces[i].lstrip(b" ") for i in normal_ids)

    def borders(self, data: np.ndarray) -> np.ndarray:
        is_boundary = (data == 0x20) & (not self._crosses_words)
        is_boundary[1:] &= data[:-1] != 0x20
        return is_boundary

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.to_byte_buffer(texts)
        has_text = np.diff(offsets) > 0
        prefixed = np.insert(data, offsets[:-1][has_text], 0x20)
        return super().encode(
            arrays.to_binary_array(
                prefixed, offsets + arrays.lengths_to_offsets(has_text)
            )
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode ids to text. Control ids are skipped; null or unknown ids and invalid UTF-8 become U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._surfaces) - 1
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, offsets = arrays.to_byte_buffer(surfaces)
        offsets = offsets[
            arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = arrays.to_binary_array(data, offsets).to_pylist()
        return [text.removeprefix(b" ").decode(errors="replace") for text in texts]

    def encode_pretokens(self, pretokens: list[bytes]) -> list[bytes]:
        return [array("i", self._viterbi(pretoken)).tobytes() for pretoken in pretokens]

    def _viterbi(self, text: bytes) -> list[int]:
        base = self._trie.base
        check = self._trie.check
        piece_id_by_node = self._trie.value
        scores, size = self.scores, len(text)
        best_scores = [0.0] + [-math.inf] * size
        backpointers = [(0, 0)] * (size + 1)
        for start in range(size):
            if not (char_length := _UTF8_LENGTH_BY_LEAD_BYTE[text[start]]):
                continue
            prefix_score, node, end, has_char_piece = (
                best_scores[start],
                0,
                start,
                False,
            )
            while end < size and check[child := base[node] + text[end]] == node:
                node, end = child, end + 1
                if (piece_id := piece_id_by_node[node]) >= 0:
                    has_char_piece = has_char_piece or end == start + char_length
                    if (score := prefix_score + scores[piece_id]) > best_scores[end]:
                        best_scores[end], backpointers[end] = score, (start, piece_id)
            if (
                not has_char_piece
                and (score := prefix_score + self._fallback_score)
                > best_scores[start + char_length]
            ):
                best_scores[start + char_length], backpointers[start + char_length] = (
                    score,
                    (start, -1),
                )

        ids, end = [], size
        while end:
            start, piece_id = backpointers[end]
            ids += (
                [piece_id]
                if piece_id >= 0
                else [self._byte_ids[b] for b in text[start:end][::-1]]
            )
            end = start
        return ids[::-1]


def encode_documents(
    docs: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Tokenize each document into ``doc_id`` and ``piece_ids``. The model is read on the driver.

    With ``verify``, add a ``round_trips`` column indicating whether the ids decode to the input text.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.get()
        for batch in arrays.in_slices(batches):
            ids = arrays.to_list_array(*model.encode(batch["text"]))
            columns = {"doc_id": batch["doc_id"], "piece_ids": ids}
            if verify:
                columns["round_trips"] = pc.equal(
                    pa.array(model.decode(ids)), batch["text"]
                )
            yield pa.record_batch(columns)

    schema = "doc_id bigint, piece_ids array<int>" + ", round_trips boolean" * verify
    return docs.select(corpus.doc_id(), corpus.text()).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``encode_documents`` output to ``doc_id`` and ``text``; null ``piece_ids`` yield empty text."""
    broadcast_model = _broadcast_model(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(
                broadcast_model.get().decode(batch["piece_ids"]), pa.string()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids_df = encoded_df.select(corpus.doc_id(), col("piece_ids").cast("array<int>"))
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def _broadcast_model(
    spark: SparkSession, path: str | None
) -> BroadcastTokenizer[UnigramModel]:
    return BroadcastTokenizer.of(
        spark, path or default_tokenizer_path(SENTENCEPIECE_FILE), UnigramModel
    )
