"""Small edge-case corpora and pure-Python reference versions of the shared operator helpers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Straße ÉCOLE \U0001f600 x\x00y \x1c\x85 z",
    "a " * 300,
    "\n\n\nline\r\nline\r\n\n",
    "x" * 50_000,
]
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "text_key",
    "count",
    "words",
    "rank",
    "at",
    "row",
    "_fact_doc_id",
    "a.b",
    "doc",
]
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def generate_text(rng: Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    letters = "aeioubdklmnrst"
    tokens = [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame, using each text's index as its `doc_id`."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3, "doc_id")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def has_conflicting_columns(rows: Sequence[dict]) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def write_table(folder: Path, name: str, **columns: Sequence) -> str:
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def index_by_key(rows: Iterable[dict], key: str = "doc_id") -> dict[int, dict]:
    rows = list(rows)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
