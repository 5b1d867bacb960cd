"""Shared helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00\u00a0\u2003\x1f",
    "\ufeff😀 né 中文 İß",
    "a" * 3000,
    "ab " * 900,
]

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "words",
    "block",
    "weights",
    "spans",
    "score",
    "kept",
    "size",
    "count",
    "token_ids",
    "item",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba ko mi tu re la so ne vi da"
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return table(spark, "doc_id bigint, text string", records)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS``, each set to the literal "own", to test column name collisions."""
    return docs.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))
