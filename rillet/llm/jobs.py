"""The operators applied to whole tables: each job takes ``(spark, tables_dir)``.

Tokenizer files are looked up in the folder that ``tokenizer_dir`` names, by
default the one in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (bytetokens, line_dedup, nearest, ngram_join, packing, phrases, quality, tokenfiles,
                        vector_groups, warc, webtext)
from rillet.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all documents, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat, or nearly repeat, one of an earlier document.

    ``doc_id``, the remaining ``text``, and the positions of the dropped lines.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, removed_col="removed_lines")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without menus, notices, adverts and comments."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return webtext.extract_pages(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document, or each piece of a long one, stands in training sequences of 4,096 tokens."""
    path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), path)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """A quality model learned from labelled documents outside the held-out third."""
    return quality.fit(docs, labels.filter(~held_out()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_texts(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token-id files of all documents, written, read back and described per document."""
    path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    return tokenfiles.store_tokens(read_table(spark, tables_dir, "documents"), path)


def byte_token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level token ids of every document and the text they decode to, as checksums."""
    path = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    return bytetokens.round_trip(read_table(spark, tables_dir, "documents"), path)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more, and the one of each group that is kept."""
    return vector_groups.near_groups(read_table(spark, tables_dir, "embeddings"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word sequences."""
    return ngram_join.near_documents(read_table(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by ``every``."""
    return nearest.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % every == 0)


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words occur together most exclusively."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages written to WARC archives and read back, equal payloads stored once."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages")).drop("url")
