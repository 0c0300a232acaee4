"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a table written in
between, and applies its decisions: texts are cleaned, documents dropped. All but
the last return the columns of ``documents``. A null text counts as empty; the first
stage drops documents without text, and the others would keep them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.jobs import vocabulary
from tallyforge.llm.line_rules import line_verdicts
from tallyforge.llm.near_copies import group_near_copies
from tallyforge.llm.packing import pack_documents
from tallyforge.llm.passages import remove_repeated_passages
from tallyforge.llm.secret_scan import redacted_text
from tallyforge.session import fresh_path
from tallyforge.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Shorter repeated passages are quotations and set phrases, which belong to their text.
PASSAGE_WORDS = 50


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_prose(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that aren't prose, and documents that fail or lose too much."""
    judged = docs.select(*COLUMNS, line_verdicts(F.col("text")).alias("verdict"))
    return _documents(judged.where("verdict.kept").withColumn("text", F.col("verdict.clean_text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the least id, of each group alike to 80% or more."""
    copies = group_near_copies(docs, percent=80).where(~F.col("kept")).select("doc_id")
    return _documents(docs.join(copies, "doc_id", "left_anti"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that an earlier document holds; drop documents with nothing left."""
    cleaned = remove_repeated_passages(docs.select(*COLUMNS), PASSAGE_WORDS)
    return _documents(cleaned.where("n_removed = 0 OR n_removed < n_words"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords by a mark."""
    return _documents(docs.withColumn("text", redacted_text(F.col("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 2048."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_prose),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_path(spark, f"corpus-stage-{number + 1}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
