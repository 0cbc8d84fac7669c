"""Helpers for building small test corpora from synthetic text made of random syllables."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo wu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345 !!!",
    "日本語のテキスト 🙂",
    "nul\0inside",
]


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def edited(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def create_docs_with_ids(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def create_docs(
    spark: SparkSession, texts: Iterable[str | None], n_partitions: int = 3
) -> DataFrame:
    return create_docs_with_ids(spark, enumerate(texts), n_partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add constant columns named after `extra_columns` and the operators' internal columns to test name collisions."""
    internal_columns = (
        "row",
        "result",
        "checksum",
        "key",
        "start",
        "spans",
        "odd.name",
    )
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in dict.fromkeys((*internal_columns, *extra_columns))
        ],
    )


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    return dict(df.select(key, column).collect())
