"""Test the standard queries on the sample tables and the pipeline on synthetic cases."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, when

import corpus_pipeline
from feedmill.llm import queries
from feedmill.llm.__main__ import QUERIES, main
from feedmill.llm.queries import read_corpus_table
from tests.awkward import make_df
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.rule_verdicts, queries.RULE_VERDICTS_SQL),
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_sql(spark, medium, query, sql):
    expected = run_sql(sql, medium, documents=read_corpus_table(spark, medium))
    assert_same_rows(query(spark, medium), expected)


@pytest.fixture(scope="module")
def garbled(spark, tmp_path_factory):
    """Write synthetic tables with invalid UTF-8 in every text and return their directory."""
    tables_dir = tmp_path_factory.mktemp("garbled")
    text = concat(lit(b"cut\xc3 off\xff ").cast("string"), "text").alias("text")
    docs = documents(spark, [(n, prose(n // 2)) for n in range(4)], 1).select(
        "doc_id", text
    )
    docs.write.parquet(f"{tables_dir}/documents.parquet")
    docs.select("doc_id", lit(1).alias("quality")).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    pages = docs.toDF("page_id", "html").withColumn("url", lit(None).cast("string"))
    pages.write.parquet(f"{tables_dir}/pages.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_queries_tolerate_invalid_utf8(spark, garbled, name):
    assert len(QUERIES[name](spark, garbled).collect()) == (
        1 if name == "token-sequences" else 4
    )


def test_cli_saves_query_result(spark, small, tmp_path):
    main(["page-texts", "--tables", small, "--save", f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), queries.page_texts(spark, small)
    )


def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path):
    labels = read_corpus_table(spark, medium, "labels")
    scores = queries.quality_scores(spark, medium)
    held_out_rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out_rows)
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.97

    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, medium).write.parquet(f"{tmp_path}/documents.parquet")
    rescored = rows_of(queries.quality_scores(spark, str(tmp_path)))
    assert [row[2] for row in rescored] == pytest.approx(
        [row[2] for row in rows_of(scores)], abs=1e-6
    )


def test_language_models_rank_held_out_low_quality_docs_last(spark, medium):
    labels = read_corpus_table(spark, medium, "labels").where(queries.is_held_out())
    scored = (
        queries.language_model_scores(spark, medium).join(labels, "doc_id").toPandas()
    )
    good_scores, bad_scores = (
        scored.score[scored.quality == label].to_numpy() for label in (1, 0)
    )
    assert np.mean(good_scores[:, None] < bad_scores) > 0.95


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, small, plain_ids
):
    texts = read_corpus_table(spark, small).select("doc_id", "text").collect()
    ids = {doc_id: np.array([*plain_ids(text), 0], "<u4") for doc_id, text in texts}
    pieces = queries.packed_pieces(spark, small).collect()
    n_tokens = sum(map(len, ids.values()))
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    assert sum(row.length for row in pieces) == n_tokens
    assert len({row.sequence_id for row in pieces}) <= n_tokens // 2048 + 2
    assert (
        queries.token_sequences(spark, small).agg(F.sum("n_tokens")).first()[0]
        == n_tokens
    )


def test_page_texts_extracts_article_blocks(spark, small):
    pages = read_corpus_table(spark, small, "pages")
    pages = queries.page_texts(spark, small).join(pages, "page_id")
    for row in pages.collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert (row.text, row.n_chars) == (
            text := "\n".join(filter(None, blocks)),
            len(text),
        )


def test_all_sample_texts_round_trip_through_sentencepiece(spark, small):
    assert rows_of(
        queries.sentence_piece_ids(spark, small).groupBy("round_trip").count()
    ) == [(True, read_corpus_table(spark, small).count())]


def test_exact_duplicates_are_also_near_duplicates(spark, small):
    rows_by_id = {
        row.doc_id: row for row in queries.near_copies(spark, small).collect()
    }
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows_by_id.values()
    )
    for row in queries.exact_copies(spark, small).collect():
        assert (
            rows_by_id[row.doc_id].component_id == rows_by_id[row.keep_id].component_id
        )


def test_pipeline_applies_every_stage(spark, tmp_path, plain_ids):
    texts = {n: junk(n, 60 + n) if n % 4 == 0 else prose(n, 60 + n) for n in range(200)}
    labels = make_df(
        spark, "doc_id long, quality int", [(n, int(n % 4 > 0)) for n in texts]
    )
    unique_text = prose(900, 120)
    texts |= {
        500: texts[1],
        501: texts[2].replace(" ", "  "),
        502: f"{unique_text} {texts[3]}",
    }
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    expected = {n: texts[n] for n in range(2, 200) if n % 4} | {
        500: texts[1],
        502: unique_text,
    }
    lengths = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    assert dict(rows_of(lengths)) == {
        n: len(plain_ids(text)) + 1 for n, text in expected.items()
    }


@pytest.mark.parametrize(
    ("stage", "count"),
    [
        (corpus_pipeline.filter_by_quality, 13),
        (corpus_pipeline.remove_exact_copies, 9),
        (corpus_pipeline.remove_near_copies, 9),
        (corpus_pipeline.remove_passages, 13),
    ],
)
def test_stages_preserve_schema_and_handle_edge_case_and_empty_input(
    spark, tmp_path, stage, count
):
    make_df(spark, "doc_id long, quality int", [(7, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS).withColumns(extra_columns)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = stage(spark, docs, str(tmp_path))
    rows = result.collect()
    assert (result.dtypes, len(rows)) == (docs.dtypes, count)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []


def test_pack_sequences_includes_every_edge_case_row(spark, small):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    first_pieces = (
        corpus_pipeline.pack_sequences(spark, docs, small).where("piece = 0").collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
