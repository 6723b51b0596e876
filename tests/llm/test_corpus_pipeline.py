"""The pipeline's stages on one small data folder: columns, decisions and order."""

import os

import corpus_pipeline
from tarmac.llm.tables import read_table, stored


def test_stages_keep_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_table(spark, folder, "documents")
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    columns, counts, kept = docs.columns, [docs.count()], None
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test-stage")
        counts.append(docs.count())
        if kept is None:
            kept = {r.doc_id for r in docs.collect()}
        if stage is not corpus_pipeline.token_output:
            assert docs.columns == columns
    assert not any(labels.get(d) == 0 for d in kept)
    assert counts[0] > counts[1] > counts[2] > counts[3] and counts[4] == counts[5]
