"""Test the operators with production parameters on the sample tables, and the corpus pipeline end to end."""

import html
import random
import re
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from greffe.llm import queries
from greffe.sources.table import Table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def duck(sample):
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
    return connection


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.top_products, queries.TOP_PRODUCTS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["top_products", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample, duck, query, statement):
    assert_same_rows(
        query(spark, sample).toArrow(), duck.sql(statement).to_arrow_table()
    )


@pytest.mark.parametrize(
    ("query", "truth", "is_right"),
    [
        (queries.document_languages, "documents", "lang = lang_pred"),
        (queries.quality_scores, "labels", "quality = predicted"),
    ],
)
def test_held_out_accuracy_meets_threshold(spark, sample, duck, query, truth, is_right):
    duck.register("result", query(spark, sample).toArrow())
    accuracy = duck.sql(
        f"SELECT avg(({is_right})::INT) FROM result JOIN {truth} USING (doc_id) WHERE held_out"
    )
    assert accuracy.fetchall()[0][0] >= 0.97


def test_main_texts_match_sample_page_articles(spark, sample, duck):
    expected = []
    for page_id, url, markup in duck.sql("FROM pages ORDER BY page_id").fetchall():
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.main_texts(spark, sample)) == expected


def write_corpus(spark, data_dir, rows, positive_ids):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in positive_ids], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_reuses_outputs_on_rerun(spark, tmp_path):
    rng = random.Random(0)
    languages = rng.choices(["en", "fr"], k=200)
    clean_rows = [
        (n, generate_text(rng, rng.randint(60, 200), lang), lang, "abc"[n % 3])
        for n, lang in enumerate(languages)
    ]
    # Synthetic low-quality and duplicate documents for the pipeline to filter out.
    low_quality_rows = [
        (300 + n, text.upper().replace(" ", "!! "), lang, source)
        for n, text, lang, source in clean_rows[:40]
    ]
    duplicate_rows = [
        (400 + n, f"{text} again" if n % 2 else text, lang, None)
        for n, text, lang, _ in clean_rows[:20]
    ]
    edge_cases = [(500 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        clean_rows[50],
        (None, generate_text(rng, 90), None, None),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + duplicate_rows + edge_cases,
        range(0, 200, 2),
    )
    packed_df = corpus_pipeline.run(spark, data_dir, tmp_path / "out")

    stage_dfs = [
        Table(spark, tmp_path / "out" / name).read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == make_documents_df(spark, []).columns for df in stage_dfs)
    quality_filtered, language_filtered, deduplicated, mixed = (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))
        for df in stage_dfs
    )
    assert not quality_filtered.keys() & {row[0] for row in low_quality_rows}
    assert {
        row[0] for row in clean_rows + duplicate_rows
    } <= language_filtered.keys() and not language_filtered.keys() & {
        500,
        501,
        502,
        503,
        505,
    }
    assert (
        deduplicated.keys() - {504, 506} == set(range(200))
        and max(deduplicated.values()) == 1
    )
    assert mixed.keys() < deduplicated.keys() and set(mixed.values()) == {1, 2}
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(
                packed_df.filter("start = 0"), "doc_id"
            )
        )
        == mixed
    )

    files_before_rerun = sorted(tmp_path.rglob("*"))
    assert (
        corpus_pipeline.run(spark, data_dir, tmp_path / "out").count()
        == packed_df.count()
    )
    assert sorted(tmp_path.rglob("*")) == files_before_rerun


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None, None, None), (1, None, None, None)]],
    ids=["empty", "all null"],
)
def test_pipeline_handles_tables_without_text(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [])).collect()
        == []
    )


def test_language_stage_drops_texts_without_letters(spark):
    corpus_df = make_documents_df(
        spark, [(n, text, "en") for n, text in enumerate(EDGE_CASE_TEXTS)]
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, corpus_df, ""), "doc_id"
    ) == [(4,), (6,)]
