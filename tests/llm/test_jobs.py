"""Jobs over whole tables: what the quality model may learn from, and the pipeline from end to end."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rillet.llm import jobs


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_labels_of_held_out_documents_change_no_score(spark, small, tmp_path):
    shutil.copy(os.path.join(small, "documents.parquet"), tmp_path)
    labels = spark.read.parquet(os.path.join(small, "labels.parquet"))
    turned = F.when(jobs.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")).cast("int")
    labels.withColumn("quality", turned).write.parquet(str(tmp_path / "labels.parquet"))
    scores = [{r.doc_id: r.score for r in jobs.quality_scores(spark, folder).collect()} for folder in (small, str(tmp_path))]
    assert len(scores[0]) == 200 and scores[0] == pytest.approx(scores[1], abs=1e-12)


def test_pipeline_packs_whole_documents_without_overlap(spark, small):
    pieces = corpus_pipeline.run(spark, small).collect()
    ids = {r.doc_id for r in spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id").collect()}
    assert pieces and {p.doc_id for p in pieces} < ids
    ends, starts = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == starts.get(p.doc_id, 0)
        starts[p.doc_id] = p.start + p.length
    assert max(ends.values()) <= 4096
