from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homeworth.llm import token_counts
from homeworth.llm.byte_bpe import ByteBpe
from homeworth.llm.token_counts import apply_edits, attach_edits, count_tokens
from homeworth.llm.tokenizer_files import BYTE_BPE_FILE, default_tokenizer_path
from tests.llm.documents import (
    collect_multiset,
    make_docs,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [*"  \n\t\xa0\u2003\x1f'sé!.🙂", "  ", "the", "12"]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_tokenizer_path(BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return ByteBpe(Path(default_tokenizer_path(BYTE_BPE_FILE)).read_bytes())


@settings(deadline=None, max_examples=300)
@example(texts=["\n\n<|endoftext|>", "a ", "b", "."])
@given(texts=st.lists(TEXTS | st.text(), max_size=5))
def test_pretoken_encoding_matches_reference_tokenizer(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library, texts))


@settings(deadline=None, max_examples=300)
@given(text=TEXTS, data=st.data())
def test_token_count_is_correct_after_random_edits(encoder, library, text, data):
    (tree,) = token_counts._load_or_build_trees([text], [None], encoder)
    for _ in range(6):
        start = data.draw(st.integers(0, len(text)))
        end = data.draw(st.integers(start, len(text)))
        replacement = data.draw(TEXTS)
        tree.edit(text, start, end, replacement, encoder)
        text = text[:start] + replacement + text[end:]
        assert (tree.n_chars, tree.n_tokens) == (len(text), len(library(text)))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(Path(default_tokenizer_path("word_bpe_49k.json")).read_bytes())


def test_counts_tokens_in_edge_case_rows(spark, library):
    counts_df = count_tokens(make_docs(spark, make_edge_case_rows()))
    expected = [(doc_id, len(library(text))) for doc_id, text in make_edge_case_rows()]
    assert (
        list(map(tuple, counts_df.select("doc_id", "n_tokens").collect())) == expected
    )
    assert count_tokens(make_docs(spark, [])).count() == 0


def test_edits_update_stored_trees_incrementally(spark, library, tmp_path):
    long_text = generate_text(1, 20_000)
    docs = make_docs(
        spark, [(1, long_text), (2, "ab cd"), (2, "ab cd"), (3, None), (None, "x")]
    )
    count_tokens(docs).write.parquet(str(tmp_path / "trees"))
    rows = [
        (1, 1, 5000, 5004, "new words"),
        (2, 2, 0, 1, None),
        (2, 1, 0, 0, "xy"),
        (2, 1, 0, 0, "xy"),
        (2, 3, 4, 99, "beyond the end"),
        (2, 4, None, 1, "no start"),
        (3, 1, 0, 0, "from nothing"),
        (None, 1, 0, 0, "no id"),
    ]
    schema = "doc_id long, edit_no int, start int, end int, replacement string"
    edits = spark.createDataFrame(rows, schema)
    docs_with_edits = attach_edits(spark.read.parquet(str(tmp_path / "trees")), edits)
    result_df = apply_edits(docs_with_edits, tree_column="token_tree")
    texts = [
        long_text[:5000] + "new words" + long_text[5004:],
        "yab cd",
        "from nothing",
        "x",
    ]
    assert collect_multiset(
        result_df, "doc_id", "text", "n_tokens", "n_edits", "n_rejected_edits"
    ) == {
        (1, texts[0], len(library(texts[0])), 1, 0): 1,
        (2, texts[1], len(library(texts[1])), 2, 2): 2,
        (3, texts[2], len(library(texts[2])), 1, 0): 1,
        (None, "x", 1, 0, 0): 1,
    }
    assert result_df.agg(F.max("n_encoded_chars")).first()[0] < 60
