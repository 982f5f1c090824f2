"""Broadcast tokenizer files from the driver to the workers."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from homeworth.llm import corpus

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
MAX_FILE_BYTES = 64 * 2**20


def default_tokenizer_path(filename: str) -> str:
    """Resolve ``filename`` against the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the tokenizer's path, or set TOKENIZER_DIR to the folder of {filename}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class BroadcastTokenizer[T]:
    """A broadcast tokenizer file. Each worker builds the tokenizer once and caches it."""

    content: Broadcast
    build: Callable[[bytes], T]

    @classmethod
    def of(
        cls, spark: SparkSession, path: str, build: Callable[[bytes], T]
    ) -> BroadcastTokenizer[T]:
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer")
        corpus.prepare_workers(spark)
        return cls(spark.sparkContext.broadcast(Path(path).read_bytes()), build)

    def get(self) -> T:
        return _build_cached_tokenizer(self.build, self.content.value)


@lru_cache(maxsize=1)
def _build_cached_tokenizer(build: Callable, content: bytes):
    return build(content)
