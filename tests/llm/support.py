"""Synthetic corpora for testing the training-data operators."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Syllables used to generate text in each synthetic language. Related languages share most of their syllables.
SYLLABLES = {
    "en": "th er ing wh ed st an ly the of",
    "de": "sch er ung ei ch st an keit der und",
    "fr": "eau que on la é ment re oi les et",
    "es": "ción que os la ñ ado re ue los y",
    "xx": "ko ta mi zu ki пр ст ов 的 是",
}
# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "score size copies row key pool role shard block features vector count weight class_id rank length".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "123 !?",
    "a",
    "\x00 \xa0 \N{EM SPACE} 🏨",
    "x" * 100_000,
]


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    syllables = SYLLABLES[language].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", "", ",", "."]) for word in words
    ).capitalize()


def _table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a multi-partition DataFrame with ``CONFLICTING_COLUMN_NAMES`` appended. Omitted values are null."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return (
        spark.createDataFrame(table)
        .selectExpr("*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES))
        .coalesce(3)
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return _table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
    )


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return _table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def make_pages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return _table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
