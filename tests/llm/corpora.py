"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    anchor bucket component copies count data digest kept key label N_WORDS node original personal_spans
    restored row score size spans tile token_ids
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "İstanbul ǅ ß 😀 中文",
    "nul\0byte",
    "x" * 70_000,
    "ab " * 30_000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo é ñu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id` and `text`, plus extra columns with conflicting names."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return add_conflicting_columns(
        spark.createDataFrame(
            pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def make_labelled_docs(spark: SparkSession, labels: dict[int, int | None]) -> DataFrame:
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "label": pa.array(labels.values(), pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def collect_ordered_values(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by `doc_id`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]
