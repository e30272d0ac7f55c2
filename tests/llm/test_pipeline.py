"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from ledgerlens.runtime import read_table


def test_every_stage_keeps_the_columns_and_has_an_effect(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        after = docs.count()
        assert docs.columns == columns and 0 < after <= before, name
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == before


def test_run(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
