"""Small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Über straße 𝒜lva 🙂 no break space \x1c nul\x00byte ﻿mark",
    "trailing space ",
    "\n\nfour words are here\n",
    "x" * 300,
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "size count key value word group kept spans score shared label features first start shard row a.b".split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random words that do not overlap with other generated texts."""
    words = (
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randrange(2, 10)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_df(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS), "*")


def with_edge_case_rows(docs: DataFrame) -> DataFrame:
    """Add duplicate rows, copies with a null text or ID, and conflicting columns. None should affect ID-keyed operators."""
    subset_df = docs.where(F.col("doc_id") < 3)
    null_text_df, null_id_df = (
        subset_df.withColumn(name, F.lit(None)) for name in ("text", "doc_id")
    )
    return with_conflicting_columns(
        docs.unionByName(subset_df).unionByName(null_text_df).unionByName(null_id_df)
    )
