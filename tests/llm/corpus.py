"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "1234 5678 !!!",
    "\x00 nul \x00 bytes",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul straße",
    "日本語の文には空白がありません。次の文です。",
    "emoji 👩‍👩‍👧 and 🇳🇴 flags",
    "no break em　wide \u0085 next",
    "it's  they'll   \n\n  'tis 'd\n",
    "<|endoftext|> <s> ▁piece",
    "a" * 3000,
]


def words(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key])
    )
