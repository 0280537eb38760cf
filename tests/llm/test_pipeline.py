import corpus_pipeline


def test_a_source_of_empty_texts_goes_through(spark, data_root, scratch):
    given = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{given}/documents.parquet")
    silent = [(-1, "", "en", "silent", 0), (-2, None, "en", "silent", None), (None, None, None, None, None)]
    docs.union(spark.createDataFrame(silent, docs.schema)).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    placed = corpus_pipeline.run(spark, scratch)
    assert placed.columns[: len(docs.columns)] == docs.columns
    assert placed.count() > 0
