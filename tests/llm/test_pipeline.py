"""The corpus pipeline as a whole, on rows with NULLs, copies and an extra column."""

import pytest

import corpus_pipeline


@pytest.fixture()
def stored(spark, tmp_path):
    def write(docs, labels):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_each_stage_keeps_columns_and_clean_documents(spark, corpus, stored):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(i, 0, 0) for i in range(40, 46)], "doc_id long, quality int, toxic int")
    root = stored(corpus, labels)
    docs, ids = corpus, {r.doc_id for r in corpus.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        assert docs.columns == corpus.columns, name
        now = {r.doc_id for r in docs.collect()}
        assert now <= ids, name
        ids = now
    assert set(range(40)) - ids == {9}  # nearly the same as the document before it
    assert {r.text for r in docs.collect() if r.doc_id == 7} == {""}  # all its lines are those of the document before it
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == ids


def test_whole_pipeline_and_empty_tables(spark, corpus, empty, stored):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert corpus_pipeline.run(spark, stored(empty, labels)).count() == 0
