"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but
the last return the columns of ``documents``, so a stage can be left out or run
alone.  ``run`` writes every stage's result as Parquet under the session's
shared folder and reads it back, so a lost executor never costs earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import jobs, line_dedup, ngram_join, packing, quality
from rillet.llm.common import stored
from rillet.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = jobs.quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_texts(docs, model, score_col="_score").filter("_score >= 0.5").drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document has too; documents that lose all their text go with them."""
    thinned = line_dedup.dedup_lines(docs, removed_col="_removed")
    gone = (F.size("_removed") > 0) & (F.trim("text") == "")
    return thinned.filter(~F.coalesce(gone, F.lit(False))).drop("_removed").withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies, and all documents without an id."""
    first = ngram_join.near_documents(docs, first_col="_first").select("_first").distinct()
    kept = (docs.filter("doc_id is not null").withColumn("_first", ngram_join.document_key())
            .join(first, "_first", "left_semi").dropDuplicates(["_first"]).drop("_first"))
    return kept.unionByName(docs.filter("doc_id is null")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every remaining document in a training sequence."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
