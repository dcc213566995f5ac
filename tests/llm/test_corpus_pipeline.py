"""The pipeline's stages keep clean documents and drop what they are meant to drop."""

from __future__ import annotations

import corpus_pipeline
from gesso.llm.common import written


def test_stages_hand_documents_on(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, sf_small), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small).toPandas()
    assert set(packed["doc_id"]) == {x.doc_id for x in docs.select("doc_id").collect()}
    assert packed.groupby("sequence_id")["length"].sum().max() <= 4096
