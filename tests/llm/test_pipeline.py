"""The stages that turn documents into training sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import SCHEMA, prose


def kept(spark, rows):
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    return [(r.doc_id, r.text) for r in found.collect()]


def test_one_document_of_each_group_stays(spark):
    texts = [prose(50 + i, 60) for i in range(5)]
    # Missing and shared ids are no reason to lose a text.
    different = list(zip([None, None, 7, 7, 8], texts))
    copies = [(9, texts[4]), (8, texts[4]), (None, texts[0]), (7, texts[2])]
    found = kept(spark, different + copies)
    assert sorted(t for _, t in found) == sorted(texts)
    assert sorted(t for _, t in kept(spark, different)) == sorted(texts)


def test_no_documents(spark):
    assert kept(spark, []) == []
