"""The corpus pipeline's stages, one after another."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small):
    first = docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), corpus_pipeline.stored(stage(spark, docs, small), f"test-{name}")
        assert docs.schema == first.schema
        assert 0 < docs.count() <= before
    mixed = corpus_pipeline.training_mix(spark, docs, small)
    assert mixed.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0


def test_odd_and_empty_documents_pass(spark, small, odd_documents):
    for docs in (odd_documents, odd_documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stored(stage(spark, docs, small), "test-odd")


def test_repeated_rows_of_a_document_become_one(spark, small):
    rows = [(7, "one two three four five six seven"), (7, "one two three four five six seven"), (8, "one two three four five six seven"), (9, "x"), (None, "y"), (None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, small)
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 0, 7, 9]
