import math
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from homeworth.llm import packing
from homeworth.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from homeworth.llm.tokenizer_files import BYTE_BPE_FILE, default_tokenizer_path
from tests.llm.documents import (
    collect_multiset,
    make_docs,
    make_edge_case_rows,
    generate_text,
)

ROWS = make_edge_case_rows() + [
    (doc_id, generate_text(doc_id, random.Random(doc_id).randint(1, 150)))
    for doc_id in range(300)
]


def expected_pieces(rows, max_tokens: int) -> Counter:
    tokenizer = Tokenizer.from_file(default_tokenizer_path(BYTE_BPE_FILE))
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -max_tokens))):
            token_ids = tuple(ids[max(end - max_tokens, 0) : end])
            checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
            pieces[
                doc_id,
                piece_index,
                end - len(token_ids),
                len(token_ids),
                checksum,
                token_ids,
            ] += 1
    return pieces


def test_every_token_is_packed_once_into_nearly_full_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_PIECES", 400)
    packed_df = pack_documents(make_docs(spark, ROWS), SequenceCapacity(tokens=256))
    pieces = packed_df.collect()
    assert Counter(
        (*row[:5], tuple(row.token_ids)) for row in pieces
    ) == expected_pieces(ROWS, 256)

    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    for row in pieces:
        assert (
            sequences[row.sequence_id][row.offset : row.offset + row.length]
            == row.token_ids
        )
    assert max(map(len, sequences.values())) == 256
    assert len(sequences) <= 1.02 * math.ceil(sum(row.length for row in pieces) / 256)


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    docs = make_docs(spark, ROWS, 1)
    reordered_docs = make_docs(spark, ROWS[::-1], 5)
    assert collect_multiset(pack_documents(docs, with_ids=False)) == collect_multiset(
        pack_documents(reordered_docs, with_ids=False)
    )


@given(
    st.lists(st.integers(1, 20), max_size=40),
    st.integers(1, 5),
    st.sampled_from([0.2, 0.5, 1]),
)
def test_best_fit_respects_all_capacity_limits(
    lengths, max_documents, attention_budget
):
    lengths = np.array(sorted(lengths, reverse=True), int)
    sequence_ids, offsets = pack_best_fit(
        lengths, SequenceCapacity(20, max_documents, attention_budget, (1, 1, 1))
    )
    for sequence_id in set(sequence_ids):
        piece_lengths = lengths[sequence_ids == sequence_id]
        assert piece_lengths.sum() <= 20 and len(piece_lengths) <= max_documents
        assert (
            len(piece_lengths) == 1
            or (piece_lengths**2).sum() <= attention_budget * 400
        )
        assert (
            offsets[sequence_ids == sequence_id].tolist()
            == (piece_lengths.cumsum() - piece_lengths).tolist()
        )


def test_weights_select_among_sequences_with_spare_capacity():
    lengths = np.array([8, 3, 2, 2, 1])
    assert pack_best_fit(lengths, SequenceCapacity(10, 4, 1, (1, 0, 0)))[
        0
    ].tolist() == [0, 1, 0, 1, 1]
    assert (
        pack_best_fit(lengths[[0, 1, 1, 4]], SequenceCapacity(10, 4, 1, (1, 0, 0)))[
            0, -1
        ]
        == 0
    )
    assert (
        pack_best_fit(lengths[[0, 1, 1, 4]], SequenceCapacity(10, 4, 1, (0, 1, 0)))[
            0, -1
        ]
        == 1
    )


def test_empty_input_and_zero_capacity(spark):
    assert pack_documents(make_docs(spark, [])).count() == 0
    with pytest.raises(ValueError, match="positive"):
        SequenceCapacity(documents=0)
