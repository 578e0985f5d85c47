"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the
last preserve their input columns, regardless of column names. See the individual operators for how nulls,
empty texts and duplicate rows are handled. Every stage accepts an empty table.

Run it as ``python corpus_pipeline.py DATA_DIR OUT_DIR``, or with ``spark-submit``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from greffe.llm.jaccard import JaccardJoin
from greffe.llm.language import fit_language_identifier
from greffe.llm.mixing import apply_mix
from greffe.llm.quality import fit_quality_model
from greffe.llm.queries import (
    MIN_QUALITY,
    plan_production_mix,
    pack_production_documents,
    read_table,
    read_trusted_ids,
)
from greffe.session import build_session
from greffe.sources.table import Table
from greffe.sources.workspace import resolve_output_folder

MIN_LANGUAGE_SCORE = 0.65


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model fitted on trusted examples. Keep all documents if none is trusted."""
    model = fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    return docs.filter(model.score("text") >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score. Keep all documents if none has a language label."""
    identifier = fit_language_identifier(docs)
    return (
        docs.filter(identifier.identify("text")["score"] >= MIN_LANGUAGE_SCORE)
        if identifier.families
        else docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ``doc_id``. Rows with a null ID are dropped."""
    canonical_ids = (
        JaccardJoin(docs).groups().filter("doc_id = class_id").select("doc_id")
    )
    return docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their IDs."""
    return apply_mix(docs, plan_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token IDs into training sequence segments. ``copy`` distinguishes repeats of a document."""
    return pack_production_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back for the next stage.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    folder = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{folder}/{name}")
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


if __name__ == "__main__":
    run(build_session("corpus pipeline"), *sys.argv[1:]).drop("ids").show()
