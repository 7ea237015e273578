"""Stages of the corpus pipeline on small made-up texts."""

import corpus_pipeline
from wattspark.llm.toxicity import ToxicityModel


def test_documents_predicted_toxic_are_dropped(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    for middle, left in ((0.4, 0), (2.0, 1)):  # scores of 0.40 and 0.12
        monkeypatch.setattr(corpus_pipeline, "fit_toxicity", lambda docs, labels, middle=middle: ToxicityModel(b"", b"", 1.0, middle))
        assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == left
