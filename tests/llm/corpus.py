"""Helpers for generating synthetic text and document DataFrames that cover edge cases."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va we xi yo zu".split()

# Names that the operators use internally for columns and tables.
CONFLICTING_COLUMNS = "version content place line score host found document row words Kept n_items count a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n\x0b\x0c\r",
    "one",
    "\x00\x00",
    "naïve\u00a0ÉCOLE \U0001f600 漢字\r\n",
    "a\n\n\nb\n",
]


def words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def make_records_with_edge_cases(
    texts: Iterable[str | None], seed: int = 0
) -> list[tuple]:
    """Pair ``texts`` and the edge-case texts with shuffled IDs, including negative values and values beyond 32 bits."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = [(index - 5) * 2**33 for index in range(len(texts))]
    Random(seed).shuffle(ids)
    return list(zip(ids, texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("own").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of IDs and texts, with extra columns that collide with the operators' internal names."""
    return with_conflicting_columns(make_df(spark, records, "doc_id long, text string"))
