"""The corpus pipeline, stage by stage, over a small table."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_takes_effect(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("extra", F.lit(1))
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    left = [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / str(number)))
        after = spark.read.parquet(str(tmp_path / str(number)))
        if name == "packing":
            assert after.select("doc_id").distinct().count() == left[-1]
            continue
        assert after.columns == docs.columns
        left.append(after.count())
        if name == "quality classifier":
            kept = after.join(labels, "doc_id").groupBy("quality").count().collect()
            whole = docs.join(labels, "doc_id").groupBy("quality").count().collect()
            kept, whole = dict(map(tuple, kept)), dict(map(tuple, whole))
            assert kept[1] >= 0.97 * whole[1] and kept.get(0, 0) <= 0.5 * whole[0]
        docs = after
    assert left == sorted(left, reverse=True) and left[0] > left[1] > left[2]
