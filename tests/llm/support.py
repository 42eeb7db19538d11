"""Small synthetic corpora for the tests."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vo", "del", "an", "pi", "or", "est"]

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "fingerprint",
    "ids",
    "size",
    "copies",
    "rule",
    "key",
    "row",
    "word",
    "count",
    "range",
    "spans",
    "secrets",
    "target",
    "leader",
    "shard",
    "lang_pred",
    "verdict",
    "host",
]


def random_text(rng: Random, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two Words",
    "two Words",
    "ÉCOLE École İß no\u00a0break \U0001f600\U0001f600 漢字かな \x00\x1c tail\n",
    "12 345 ... !?",
    random_text(Random(0), 30_000),
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **columns,
) -> DataFrame:
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(list(range(len(texts)) if ids is None else ids), pa.int64())
    extra_columns = {
        name: pa.array(list(values), pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, plus a duplicate row, a duplicate ID with different text, and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "One"),
        (3, "same id but other words"),
        (None, "without an id"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    ids, texts = zip(*edge_case_rows())
    return with_conflicting_columns(documents(spark, texts, ids))
