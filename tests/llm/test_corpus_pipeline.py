"""The corpus pipeline on a table folder."""

import uuid

import corpus_pipeline
from vacancyscope import workspace


def test_pipeline_packs_what_its_stages_keep(spark, tables_dir):
    packed = corpus_pipeline.run(spark, tables_dir)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = packed.select("doc_id").distinct()
    assert 0 < kept.count() < docs.count()
    assert kept.join(docs, "doc_id", "left_anti").isEmpty()


def test_pipeline_runs_again_under_the_same_run_name(spark, tables_dir):
    spark.conf.set(workspace.RUN_CONF, f"again-{uuid.uuid4().hex}")
    try:
        first, second = (corpus_pipeline.run(spark, tables_dir) for _ in range(2))
        assert first.count() == second.count() > 0
    finally:
        spark.conf.unset(workspace.RUN_CONF)
