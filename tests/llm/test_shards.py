from collections import Counter

import numpy as np
import pytest

from homeworth.llm import shards
from homeworth.llm.shards import ShardedCorpus, add_up
from homeworth.llm.words import hash_words
from tests.llm.documents import make_docs, generate_text


@pytest.mark.parametrize("fan_out", [shards.MAX_FAN_OUT, 4])
def test_each_shard_receives_global_counts_for_its_keys(spark, monkeypatch, fan_out):
    monkeypatch.setattr(shards, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(shards, "SHARD_BYTES", 1_500)
    monkeypatch.setattr(shards, "KEYS_PER_RANGE", 200)
    texts = [generate_text(doc_id % 70, doc_id % 90) for doc_id in range(200)]

    def count_shard_words(shard):
        words, counts = np.unique(hash_words(shard["text"])[0], return_counts=True)
        return words, counts[None]

    def look_up_global_counts(shard, totals):
        hashes, offsets = hash_words(shard["text"])
        counts = totals[0, np.unique(hashes, return_inverse=True)[1]]
        return {"doc_id": shard["doc_id"], "counts": np.split(counts, offsets[1:-1])}

    docs = make_docs(spark, list(enumerate(texts))).select("doc_id", "text")
    aggregated = ShardedCorpus.deal(docs, "doc_id").ask(
        count_shard_words, add_up, n_facts=1, keys_per_byte=1 / 6
    )
    actual = dict(
        aggregated.apply(
            look_up_global_counts, "doc_id bigint, counts array<bigint>"
        ).collect()
    )
    expected = Counter(" ".join(texts).split())
    assert actual == {
        doc_id: [expected[word] for word in texts[doc_id].split()]
        for doc_id in range(200)
    }
