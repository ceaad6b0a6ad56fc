import corpus_pipeline


def test_stages_keep_the_columns_of_documents_and_cope_with_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(150)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.dtypes == docs.dtypes, name
        assert 0 < out.count() <= docs.count()
        assert stage(spark, docs.where("false"), odd_dir).count() == 0


def test_run_packs_what_is_left(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    left = out.select("doc_id").distinct().count()
    assert 0 < left < spark.read.parquet(f"{small_dir}/documents.parquet").count()
