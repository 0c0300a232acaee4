"""The corpus operators applied to the stored tables, each over its whole table.

Every job takes a session and the folder that holds ``documents``, ``pages``,
``labels`` and ``embeddings`` as Parquet, and returns a DataFrame. Vocabulary files are read from the
folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.codebooks import compress_vectors
from tallyforge.llm.line_rules import apply_line_rules
from tallyforge.llm.metric_tree import highest_products
from tallyforge.llm.near_copies import group_near_copies
from tallyforge.llm.packing import pack_documents
from tallyforge.llm.page_text import extract_pages
from tallyforge.llm.passages import remove_repeated_passages
from tallyforge.llm.pieces import encode_documents
from tallyforge.llm.preference import LIMIT, fit_quality_model, quality_score
from tallyforge.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tallyforge.llm.url_rules import UrlRule, judge_urls, rule_table
from tallyforge.llm.whitening import whiten_vectors
from tallyforge.sources.tables import read_table

SITE_RULES = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"),
              UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/")]


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one already holds, and what is left."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled piece ids of each document, and whether they decode to the exact text."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"),
                               vocabulary("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "lossless")


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def _held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of their id; their labels aren't learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))
    model = fit_quality_model(docs, labels)
    return (docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= LIMIT).cast("int")))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return group_near_copies(read_table(spark, tables_dir, "documents"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of the line rules for each document."""
    return apply_line_rules(read_table(spark, tables_dir, "documents")).drop("clean_text")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_pages(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the site rules allow or block each page's URL, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages"), rule_table(spark, SITE_RULES))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of each document: counts of the plain patterns and all places."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    spans = F.col("spans")
    counts = [F.size(_of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(_of_kinds(spans, *PATTERN_KINDS)), 256)
                        .alias("base_sha256"), _joined(spans).alias("spans"))


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every twentieth vector, by id."""
    return highest_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of eight entry numbers for each vector, and how much it loses."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 components of most variance of each vector, uncorrelated and of variance one."""
    return whiten_vectors(read_table(spark, tables_dir, "embeddings"))
