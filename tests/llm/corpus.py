"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "É ß 漢字 🧿",
    "a\x00b",
    "x" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = [
        "ba",
        "ne",
        "tó",
        "ru",
        "mi",
        "sal",
        "ken",
        "dü",
        "lo",
        "pra",
        "vi",
        "es",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def collect_sorted(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
