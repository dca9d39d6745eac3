"""The whole corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_drops_copies_and_keeps_the_order_of_training(spark, docs, texts, tmp_path):
    columns = ["doc_id", "text", "source", "lang", "n_chars"]
    rows = docs.selectExpr("doc_id", "text", "source", "'en' lang", "length(text) n_chars")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, 1, 0) for n in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs_now = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs_now, str(tmp_path))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns[:len(columns)] == columns
        out.write.parquet(f"{tmp_path}/{name.replace(' ', '-')}")
        docs_now = spark.read.parquet(f"{tmp_path}/{name.replace(' ', '-')}")
    mixed = spark.read.parquet(f"{tmp_path}/source-mixing").orderBy("training_position", "doc_id").collect()
    final = docs_now.orderBy("training_position", "doc_id").collect()
    assert [r.doc_id for r in final] == [r.doc_id for r in mixed]
    assert len({r.text or "" for r in mixed}) == len({r.doc_id for r in mixed}) < len({t or "" for t in texts})


def test_pipeline_of_no_documents_gives_no_rows(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
