"""Every text query and pipeline stage on empty tables and on odd rows, made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from storage_ledger.llm import queries

LONG = " ".join(f"word{i % 977}x{i}" for i in range(60_000))
TEXTS = [None, "", " \n\t", "one", "two words", "same text here, word for word, twice", LONG, LONG,
         "same text here, word for word, twice", "Ünïcödé 文字 \U0001f600 \x00 end"]
PAGES = [(None, None), ("", ""), ("no scheme", "<p>open <b>tags"), ("http://Example.org/es/1", "<p>a</p>"),
         ("http://", "<!-- " + LONG), ("http://example.org/en/1", f"<article><p>{LONG}</p></article>")]
VECTORS = [None, [None, 0.5], [float("nan"), 0.5], [0.25, 0.5], [0.25, 0.5], [-1.0, 0.0]]
#: Names that the operators use for columns of their own.
CLASHES = ["key", "size", "score", "node", "component", "band", "a", "b", "item_id", "shard", "slot", "ids", "words",
           "kept", "rest", "start", "length", "position", "term", "host", "path", "rule", "n_words", "held_out"]

TABLES = {
    "documents": ("doc_id long, text string, lang string, source string, n_chars long",
                  [(i, text, None, None, None) for i, text in enumerate(TEXTS)]),
    "benchmark": ("item_id long, text string", [(None, "one"), (1, None), (2, ""), (2, "two words"), (2, "two words")]),
    "pages": ("page_id long, url string, html string", [(i, *page) for i, page in enumerate(PAGES)]),
    "embeddings": ("vec_id long, embedding array<float>, label int", [(50 * i, v, None) for i, v in enumerate(VECTORS)]),
    "labels": ("doc_id long, quality int, toxic int", [(0, 1, None), (1, None, 0), (2, 0, 0), (3, 1, 0), (4, 0, 1), (99, 1, 1)]),
}
#: The table of which each query returns one row per row, or None.
QUERIES = {
    "benchmark_contamination": "documents", "document_shards": "documents", "near_duplicates": "documents",
    "archived_pages": "pages", "repeated_text": "documents", "page_text": "pages", "nearest_embeddings": None,
    "text_quality": "documents", "text_likelihood": "documents", "packed_documents": None, "url_verdicts": "pages",
}


@pytest.fixture(scope="module", params=["empty", "odd"])
def tables(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(request.param))
    for name, (schema, rows) in TABLES.items():
        df = spark.createDataFrame(rows if request.param == "odd" else [], schema)
        extra = [f"'x' as {c}" for c in CLASHES if c not in df.columns]
        df.selectExpr("*", *extra).write.parquet(f"{folder}/{name}.parquet")
    return folder, request.param


@pytest.mark.parametrize("query", QUERIES)
def test_query_keeps_every_row(spark, tables, query):
    folder, kind = tables
    rows = getattr(queries, query)(spark, folder).collect()
    if kind == "empty":
        assert rows == []
    elif QUERIES[query]:
        assert len(rows) == len(TABLES[QUERIES[query]][1])
    elif query == "packed_documents":
        assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    else:
        assert {r.query_id for r in rows} == {150, 200, 250}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_any_documents(spark, tables, name, stage):
    folder, kind = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = stage(spark, docs, folder)
    if name != "packing":
        assert result.dtypes == docs.dtypes
    rows = result.collect()
    if kind == "empty":
        assert rows == []
    elif name == "near_duplicates":
        assert {r.doc_id for r in rows} == set(range(len(TEXTS))) - {7, 8}
    elif name == "repeated_passages":
        assert len(rows) == len(TEXTS)
        assert [r.text for r in rows if r.doc_id == 7] == [""]
