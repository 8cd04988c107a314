"""The corpus pipeline over the stored tables."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_the_run_ends_in_tokens(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).columns == documents.columns, name
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert result.where("n_tokens = 0 OR length(ids) <> 4 * n_tokens").count() == 0
    assert 0 < result.select("doc_id").distinct().count() < documents.count()
