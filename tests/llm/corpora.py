"""Small synthetic corpora for tests."""

import random
import re
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "size",
    "start",
    "kept",
    "row",
    "salt",
    "count",
    "spans",
    "score",
    "a.b",
)

_SYLLABLES = "ka lo mi ru te sa no vi é ßu ña".split()


def generate_text(seed: int, word_count: int) -> str:
    """Generate sentences of synthetic words. Different seeds share no long substrings."""
    rng, words = random.Random(seed), []
    for i in range(word_count):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


# Nulls, blanks, special characters, a huge word, a long text, and extreme, duplicate and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "nul\x00byte no break \x1c\x85 😀 İSTANBUL é ΟΔΟΣ"),
    (9006, "z" * 3000),
    (9007, generate_text(9007, 30_000)),
    (-(2**63), generate_text(9008, 60)),
    (2**63 - 1, generate_text(9008, 60)),
    (9009, generate_text(9009, 50)),
    (9009, generate_text(9009, 50)),
    (9009, None),
    (None, generate_text(9010, 50)),
]


def get_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null document ID to its lexicographically greatest text."""
    texts: dict[int, str] = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CLASHING_COLUMNS``."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs = make_df(spark, "doc_id bigint, text string, source string", padded_rows)
    extra_columns = [lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return docs.select("*", *extra_columns).repartition(num_partitions, "doc_id")
