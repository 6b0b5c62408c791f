"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before kept and returns them with the
same columns; the last returns packed pieces. ``run`` writes each stage's result
to the shared checkpoint folder, so a lost executor or a failed later stage
doesn't repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storage_ledger.llm.decontamination import contamination
from storage_ledger.llm.near_duplicates import near_duplicate_groups
from storage_ledger.llm.packing import pack_documents
from storage_ledger.llm.quality import THRESHOLD, held_out, text_scorer, train
from storage_ledger.llm.queries import tokenizer_file
from storage_ledger.llm.repeats import repeated_spans
from storage_ledger.llm.tables import read_table, stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the ids in ``dropped``, stored first so that the join knows their size."""
    return docs.join(stored(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    score = text_scorer(spark, train(read_table(spark, sf_dir, "documents"), labels))
    return docs.where(score("text") >= THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that one with a smaller id holds too."""
    others = [name for name in docs.columns if name != "text"]
    # Small blocks, as Python workers still hold memory from the stages before.
    cut = repeated_spans(docs, carried=others, block_bytes=4 << 20)
    columns = {
        "text": F.col("text"),
        "n_chars": F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("carried")["n_chars"]),
    }
    return cut.select(
        *[columns.get(name, F.col("carried")[name]).cast(kind).alias(name) for name, kind in docs.dtypes]
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return _without(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of all documents, a row for each piece."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
