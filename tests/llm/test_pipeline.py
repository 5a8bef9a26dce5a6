"""The corpus pipeline from documents to token files."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_shrink_the_corpus(spark):
    for folder in ("sf0.001", "sf0.01"):
        docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
        columns, counts = docs.columns, [docs.count()]
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, data_dir(folder)).cache()
            assert docs.columns == columns, name
            counts.append(docs.count())
        assert counts[0] > counts[1] > counts[2] > counts[3] > 0.5 * counts[0]
        assert docs.select("doc_id").distinct().count() <= counts[3]


def test_pipeline_describes_its_token_files(spark):
    found = corpus_pipeline.run(spark, data_dir("sf0.001")).orderBy("start").collect()
    start = 0
    for r in found:
        assert r["start"] == start
        start += r["n_tokens"]
    assert len(found) > 100
