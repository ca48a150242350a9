"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline
from catlogit.llm.tables import read_table


def test_stages_keep_columns_and_filter(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").cache()
    count = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir).cache()
        assert after.columns == docs.columns
        assert 0.7 * count < after.count() <= count
        docs, count = after, after.count()
    assert docs.where("text LIKE '%[EMAIL]%'").count() > 0


def test_stages_take_odd_documents(spark, small_dir, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, small_dir).count() >= 0


def test_run_packs_what_is_left(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    kept = packed.select("doc_id").distinct().count()
    assert 0 < kept < read_table(spark, small_dir, "documents").count()
