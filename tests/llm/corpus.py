"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.tables import CORPUS_SCHEMAS
from cardsift.session import local_frame

SYLLABLES = {
    "aa": "ka ki ku ta to ma mi na ro sa shi yo".split(),
    "bb": "schen ber lich ung ver ein stra ge wei ach ü ß".split(),
    "cc": "ра но ви то ле ск да ми же пр ы ё".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1 22 333",
    "x",
    "\U0001f4b3 \xa0e\u0301\x00",
    "a" * 70_000,
    "ha " * 30_000,
]
# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "label",
    "place",
    "key",
    "kept",
    "spans",
    "ids",
    "counts",
    "_doc_id",
    "part",
    "a.b",
)


def random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of random words built from the language's syllables."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def make_documents_df(
    spark: SparkSession, texts: Iterable, lang: str | None = "aa"
) -> DataFrame:
    """Build a documents DataFrame from texts (index used as ID) or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (*row, *(lang, "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return local_frame(spark, rows, CORPUS_SCHEMAS["documents"])


def labels(spark: SparkSession, values: Iterable) -> DataFrame:
    """Build a labels DataFrame, using each value's index as its ``doc_id``."""
    return local_frame(spark, enumerate(values), "doc_id bigint, label int")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with those used by an operator."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect rows sorted by ``doc_id``, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))
