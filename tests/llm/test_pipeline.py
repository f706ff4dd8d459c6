"""The whole pipeline over the table of odd rows."""

import corpus_pipeline
from voltaic.llm.queries import read


def test_every_stage_keeps_the_columns(spark, odd):
    docs = read(spark, odd, "documents").limit(300).cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd).cache()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    assert docs.where("doc_id is not null").count() == docs.select("doc_id").where("doc_id is not null").distinct().count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() == docs.count()
