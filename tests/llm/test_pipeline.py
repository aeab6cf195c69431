"""The pipeline as a whole, stage by stage."""

import corpus_pipeline
from quarry.sources.tables import read_table


def test_every_stage_keeps_the_columns(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= count, name
        count = docs.count()
    packed = corpus_pipeline.pack(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == count
