from pyspark.sql import functions as F

import corpus_pipeline
from larder.sources.sinks import materialize


def test_each_stage_works_on_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    odd = docs.limit(3).select(F.col("doc_id") + 10 ** 9, *(F.lit(None).cast(t).alias(c) for c, t in docs.dtypes[1:])).toDF(*docs.columns)
    left, counts = docs.union(odd).withColumn("gone", F.lit("?")), []
    for name, stage in corpus_pipeline.STAGES:
        left = materialize(stage(spark, left, sf0001))
        counts.append(left.select("doc_id").distinct().count())
        if name != "BPE encoding":
            assert left.columns == corpus_pipeline.COLUMNS
    assert docs.count() >= counts[0] >= counts[1] - 3 and counts[1] > counts[2] >= counts[3] == counts[4] > 0
    clean = labels.where("toxic = 0").count()
    assert left.where("n_tokens > 0").count() > 0 and clean > 0
    assert all(stage(spark, docs.limit(0), sf0001).count() == 0 for _, stage in corpus_pipeline.STAGES)
