"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree whose leaves are its pre-tokens and whose nodes hold character
and token sums. An edit finds the affected leaves, includes the neighbours whose boundaries could
shift, re-encodes only that text, and updates the ancestor sums. Trees are serialized to a plain
binary column, so they can be persisted with the documents and updated by a later job.

Null text is treated as an empty string with no tokens. Document IDs are not used to build or edit
trees, so null and duplicate IDs pass through, and neither step shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array, struct

from homeworth.llm import arrays, corpus
from homeworth.llm.byte_bpe import ByteBpe, broadcast_byte_bpe
from homeworth.operators.lookup import salted_lookup_join

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"

_CHARS, _TOKENS = 0, 1
_TOKEN_COUNTS_SCHEMA = "doc_id bigint, text string, n_tokens bigint, token_tree binary"
_EDIT_REPORT_COLUMNS = (
    "n_tokens_before",
    "n_edits",
    "n_rejected_edits",
    "n_encoded_chars",
)


class TokenTree:
    """Segment tree of character and token counts. Node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, leaves: np.ndarray) -> None:
        self.width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        self.sums = np.zeros((2, 2 * self.width), "<i4")
        self.set_leaves(0, leaves)

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenTree:
        tree = cls.__new__(cls)
        tree.sums = (
            np.frombuffer(zstandard.decompress(data), "<i4").reshape(2, -1).copy()
        )
        tree.width = tree.sums.shape[1] // 2
        return tree

    def to_bytes(self, compressor: zstandard.ZstdCompressor) -> bytes:
        return compressor.compress(self.sums)

    @property
    def n_chars(self) -> int:
        return int(self.sums[_CHARS, 1])

    @property
    def n_tokens(self) -> int:
        return int(self.sums[_TOKENS, 1])

    def find(self, char_offset: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing ``char_offset``."""
        char_counts = self.sums[_CHARS].data
        node = 1
        start = 0
        while node < self.width:
            node *= 2
            if char_offset >= start + char_counts[node]:
                start, node = start + char_counts[node], node + 1
        return node - self.width, start, start + char_counts[node]

    def set_leaves(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite leaves starting at ``first_leaf`` and recompute only their ancestors."""
        low = self.width + first_leaf
        high = self.width + first_leaf + leaves.shape[1]
        self.sums[:, low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[:, 2 * low : 2 * high]
            np.add(children[:, ::2], children[:, 1::2], out=self.sums[:, low:high])

    def edit(
        self, text: str, start: int, end: int, replacement: str, encoder: ByteBpe
    ) -> int:
        """Update the tree for an edit that replaces ``text[start:end]`` with ``replacement``.

        Returns the number of characters re-encoded.
        """
        # A pre-token boundary depends on the character before it and the two after it.
        first, region_start, _ = self.find(max(start - 2, 0))
        last, _, region_end = self.find(max(min(end, len(text) - 1), 0))
        region = text[region_start:start] + replacement + text[end:region_end]
        pretokens = encoder.split_one(region.encode())
        # The tree is never resized: unused leaves stay empty and overflow goes into the last one.
        leaves = np.zeros((2, last - first + 1), np.int32)
        for i, (pretoken, packed_ids) in enumerate(
            zip(pretokens, encoder.recall(pretokens))
        ):
            leaves[_CHARS, min(i, last - first)] += len(pretoken.decode())
            leaves[_TOKENS, min(i, last - first)] += len(packed_ids) // 4
        self.set_leaves(first, leaves)
        return len(region)


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and a ``token_tree`` for ``apply_edits``."""
    unedited_df = docs.select("doc_id", "text", lit(None).alias("edits"))
    return apply_edits(unedited_df, tokenizer_path).drop(*_EDIT_REPORT_COLUMNS)


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array column from rows of ``doc_id, edit_no, start, end, replacement``.

    Edits are deduplicated and sorted by ``edit_no``, then by their remaining fields. Edits with a
    null or unmatched ``doc_id`` are ignored.
    """
    edit_struct = struct("edit_no", struct("start", "end", "replacement").alias("edit"))
    sorted_edits = sort_array(collect_set(edit_struct)).getField("edit").alias("edits")
    keyed_docs = docs.drop("edits").select(struct("*").alias("doc"), corpus.doc_id())
    edits_by_doc = edits.groupBy(corpus.doc_id()).agg(sorted_edits)
    return salted_lookup_join(keyed_docs, edits_by_doc, ["doc_id"]).select(
        "doc.*", "edits"
    )


def apply_edits(
    docs: DataFrame, tokenizer_path: str | None = None, tree_column: str | None = None
) -> DataFrame:
    """Apply each document's ``edits`` array in order, updating its token count and tree.

    An edit replaces the code points in ``[start, end)`` of the text left by the preceding edits; a
    null replacement deletes them. Null edits and edits with a null or invalid range are rejected.
    Trees are read from ``tree_column``, and rebuilt if missing or if their character count differs
    from the text length. Returns the ``count_tokens`` columns for the edited text, plus
    ``n_tokens_before``, ``n_edits``, ``n_rejected_edits`` and ``n_encoded_chars``.
    """
    tokenizer = broadcast_byte_bpe(docs.sparkSession, tokenizer_path)

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.get()
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in arrays.in_slices(batches):
            texts = batch["text"].to_pylist()
            counts = []
            serialized_trees = []
            reports = []
            trees = _load_or_build_trees(
                texts, batch["token_tree"].to_pylist(), encoder
            )
            for i, (tree, edits) in enumerate(zip(trees, batch["edits"].to_pylist())):
                texts[i], report = _apply_document_edits(
                    texts[i], tree, edits or [], encoder
                )
                counts.append(tree.n_tokens)
                serialized_trees.append(tree.to_bytes(compressor))
                reports.append(report)
            count_cols = {
                "text": texts,
                "n_tokens": counts,
                "token_tree": serialized_trees,
            }
            report_cols = dict(zip(_EDIT_REPORT_COLUMNS, np.array(reports).T))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **count_cols, **report_cols}
            )

    trees = (
        (col(tree_column) if tree_column else lit(None))
        .cast("binary")
        .alias("token_tree")
    )
    input_df = docs.select(
        corpus.doc_id(), corpus.text(), col("edits").cast(EDITS_TYPE), trees
    )
    return input_df.mapInArrow(
        edit_partition,
        ", ".join(
            [_TOKEN_COUNTS_SCHEMA, *(f"{n} bigint" for n in _EDIT_REPORT_COLUMNS)]
        ),
    )


def _load_or_build_trees(
    texts: list[str], serialized_trees: list[bytes | None], encoder: ByteBpe
) -> list[TokenTree]:
    trees = [TokenTree.from_bytes(data) if data else None for data in serialized_trees]
    stale_indices = [
        i for i, tree in enumerate(trees) if not tree or tree.n_chars != len(texts[i])
    ]
    pretokens, offsets = encoder.split(
        pa.array([texts[i] for i in stale_indices], pa.large_string())
    )
    n_chars = pc.utf8_length(pretokens.view(pa.large_string())).to_numpy()
    leaves = np.stack([n_chars, np.diff(encoder.ids_of(pretokens)[1])])
    for i, (start, end) in zip(stale_indices, pairwise(offsets)):
        trees[i] = TokenTree(leaves[:, start:end])
    return trees


def _apply_document_edits(
    text: str, tree: TokenTree, edits: list[dict | None], encoder: ByteBpe
) -> tuple[str, tuple[int, ...]]:
    n_tokens_before = tree.n_tokens
    n_applied = 0
    n_encoded = 0
    for edit in filter(None, edits):
        start = edit["start"]
        end = edit["end"]
        replacement = edit["replacement"] or ""
        if start is not None and end is not None and 0 <= start <= end <= len(text):
            n_encoded += tree.edit(text, start, end, replacement, encoder)
            text = text[:start] + replacement + text[end:]
            n_applied = n_applied + 1
    return text, (n_tokens_before, n_applied, len(edits) - n_applied, n_encoded)
