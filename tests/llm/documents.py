"""Small synthetic text corpora for tests."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "doc row_key shard words spans kept votes digest label tile pool start length component_id "
    "bytes score count part"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words grouped into sentences and lines. Different seeds share no phrases."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        word = "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(4, 9)))
        word = (
            rng.choice(["the", "of", "and", "to", "in", "is"])
            if position % 5 == 2
            else word
        )
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0])
    return "".join(words).rstrip()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Cover nulls, empty, short and very long texts, unusual characters, duplicate rows and IDs."""
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-2, "one"),
        (-1, "ONE"),
        (None, None),
        (None, generate_text(901, 120)),
        (None, generate_text(902, 120)),
        (9001, generate_text(903, 120)),
        (9001, generate_text(903, 120)),
        (9002, generate_text(904, 120)),
        (9002, generate_text(905, 120)),
        (
            9003,
            "Ünï 漢字\u3000かな 🙂 ▁x \x00 \xa0 y\x1f\x85 z  \n\n  it's <|endoftext|> 12 ",
        ),
        (9004, "a" * 5000),
        (9005, "la di " * 700),
        (9006, generate_text(906, 30_000)),
        (2**63 - 1, "the last id"),
        (-(2**63), "the last id"),
    ]


def make_docs(spark, rows, n_partitions: int = 3):
    """Build a DataFrame from (ID, text) pairs, with extra columns to test name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    for name in CLASHING_NAMES:
        columns[name] = pa.array(
            [name if text else None for text in texts], pa.string()
        )
    return spark.createDataFrame(pa.table(columns)).coalesce(n_partitions)


def collect_multiset(df, *columns: str) -> Counter:
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
