"""The corpus pipeline over the smallest tables: every stage keeps what it should."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_take_effect(spark):
    base = data_dir("sf0.001")
    docs = start = spark.read.parquet(f"{base}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.schema.names == start.schema.names
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] >= sizes[2] >= sizes[3] == sizes[4] > 0
    assert docs.where("text rlike '@mail[0-9]'").count() == 0
    packed = corpus_pipeline.run(spark, base)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
