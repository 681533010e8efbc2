"""Small synthetic text corpora for tests."""

import functools
import random
import re
import string

from flightlag.llm.exchange import FAN_OUT_CONFIG_KEY
from flightlag.session import temporary_settings

DOCUMENTS_SCHEMA = "doc_id long, text string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tä", "vo", "ri", "ße", "do", "Pa", "É"]

# Null, empty and whitespace-only text, whitespace lookalikes, and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    " ",
    "a b\x1cc\x85d",
    "😀 É İ ß",
    "x" * 5000,
    "one\r\ntwo\n",
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


@functools.cache
def book() -> str:
    """Generate over 3 MB of text with one sentence per line."""
    rng = random.Random(0)
    return "\n".join(f"{prose(rng, 100)}." for _ in range(4_200))


def apply_word_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with random word substitutions, insertions and deletions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_corpus(spark, texts, n_partitions: int = 3):
    """Build a repartitioned DataFrame of `texts` with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).repartition(
        n_partitions
    )


def make_dirty_corpus(docs_df, *conflicting_columns: str):
    """Duplicate every row, append a row with a null ID, and add `conflicting_columns`."""
    null_id_df = docs_df.sparkSession.createDataFrame(
        [(None, "a text without an id")], DOCUMENTS_SCHEMA
    )
    dirty_df = docs_df.union(docs_df).union(null_id_df)
    return dirty_df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in conflicting_columns)
    )


def fan_out(spark, max_fan_out: int):
    """Return a context manager that limits fan-out so even a small corpus needs relay stages."""
    return temporary_settings(spark, {FAN_OUT_CONFIG_KEY: str(max_fan_out)})


def collect_by_id(df, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
