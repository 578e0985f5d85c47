"""Queries that run each operator with production parameters on its full input table.

The data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greffe.llm.extraction import fit_content_model
from greffe.llm.inner_products import quantize, find_top_inner_products
from greffe.llm.jaccard import JaccardJoin
from greffe.llm.language import fit_language_identifier
from greffe.llm.language_model import count_ngrams, fit_weights, score_texts
from greffe.llm.mixing import assign_round_robin_weights, plan_mix
from greffe.llm.neighbours import NeighbourIndex
from greffe.llm.packing import pack_documents
from greffe.llm.page_layouts import generate_synthetic_pages
from greffe.llm.quality import fit_quality_model
from greffe.llm.tokens import TextEncoder
from greffe.llm.warc import read_archive, write_archive
from greffe.sources.workspace import resolve_output_folder

MIN_QUALITY = 0.3
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def plan_production_mix(documents: DataFrame) -> DataFrame:
    """Plan the training mix with round-robin source weights 5, 2, 1, a 150% word budget and at most two repeats."""
    return plan_mix(
        documents,
        assign_round_robin_weights(documents, (5, 2, 1)),
        budget=1.5,
        max_repeats=2,
    )


def pack_production_documents(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each chunk with a checksum of its token ids."""
    chunks = pack_documents(documents, TextEncoder.from_file(tokenizer_path), END_ID)
    leading_columns = [
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return chunks.selectExpr(*leading_columns, "window", "step_id", "copy", "ids")


def _is_in_holdout_fold(n_folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 other vectors by inner product for every 20th vector, quantized to steps of 1/64."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), 64)
    return find_top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the positions of each document's tokens in training sequences of 512, 1,024 and 2,048 tokens."""
    return pack_production_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter of the documents are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_holdout_fold(4, 2)
    identifier = fit_language_identifier(documents.filter(~held_out))
    predictions = documents.select(
        "doc_id", held_out, identifier.identify("text").alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.language AS lang_pred", "guess.score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 approximate nearest neighbours by cosine similarity for every 50th vector, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex(embeddings).search(embeddings.filter("vec_id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return plan_production_mix(read_table(spark, data_dir, "documents")).drop("row_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. The labels of a fifth of the documents are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_holdout_fold(5, 0)
    model = fit_quality_model(
        documents, read_trusted_ids(spark, data_dir).filter(~held_out)
    )
    scored = documents.select("doc_id", held_out, model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model, holding out a seventh from training."""
    held_out = _is_in_holdout_fold(7, 2)
    corpus = count_ngrams(
        read_table(spark, data_dir, "documents"), is_training=~held_out
    )
    train_tokens = F.lit(corpus.totals.n_tokens).cast("long").alias("train_tokens")
    scores = score_texts(corpus, fit_weights(corpus))
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every page as plain text, removing boilerplate and reader comments."""
    pages = read_table(spark, data_dir, "pages")
    model = fit_content_model(generate_synthetic_pages(pages))
    texts = pages.select("page_id", "url", model.main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (five-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).groups()


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read back the record metadata."""
    path = resolve_output_folder(spark, out_dir)
    write_archive(read_table(spark, data_dir, "pages"), path)
    records = read_archive(spark, path, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# DuckDB equivalents of the queries that can be fully expressed in SQL.
TOP_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), products AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM products
QUALIFY rank <= 20
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(
           range(32),
           lambda i: substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, 5 * i + 1, 5))::INT + 1, 1)
       ), '') AS payload_digest,
       if(page_id = holder, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM payloads
"""
