"""The operators over whole tables, with production parameters.

Each function takes a session and a folder of tables and returns one row for each
document, page, query or piece. They add what a consumer checks results by, such
as digests, to what the operators return.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storage_ledger.llm.decontamination import contamination
from storage_ledger.llm.html_text import extract_pages
from storage_ledger.llm.language_model import score_documents
from storage_ledger.llm.near_duplicates import near_duplicate_groups
from storage_ledger.llm.packing import pack_documents
from storage_ledger.llm.quality import document_quality
from storage_ledger.llm.repeats import repeated_spans
from storage_ledger.llm.sharding import balanced_shards
from storage_ledger.llm.tables import read_table
from storage_ledger.llm.url_rules import UrlRule, judge_urls
from storage_ledger.llm.vector_search import nearest_vectors, whole_numbers
from storage_ledger.llm.warc import archive_round_trip
from storage_ledger.session import new_work_folder

URL_RULES = [
    UrlRule("org/", "allow"),
    UrlRule("example.org/es/", "block"),
    UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"),
    UrlRule("com/de/", "block"),
]


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats the benchmark, and a digest of the items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal bytes."""
    return balanced_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, of which the smallest id is kept."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    return archive_round_trip(read_table(spark, folder, "pages"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once strings of 50 bytes that earlier ones hold are gone."""
    return repeated_spans(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_pages(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors to every fiftieth one, by scaled inner product."""
    vectors = whole_numbers(read_table(spark, folder, "embeddings"))
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return document_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 2048, with a digest of each piece."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl rules allow or block each page."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is, by a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    documents = read_table(spark, folder, "documents")
    scores = score_documents(documents, new_work_folder(spark, "language_model"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
