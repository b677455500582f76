"""Where the toxicity model is trained."""

from pyspark.sql import DataFrame

from tests.conftest import spark
from vitrine.llm import toxicity


def test_the_driver_gets_no_texts_to_train_on(spark, monkeypatch):
    """The texts are made up for the test."""
    docs = spark.range(120).selectExpr("id as doc_id", "concat(if(id % 2 = 0, 'grumbling blatherer number ', 'a calm afternoon by lake '), id * 7919) as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) as toxic")
    rows = docs.join(labels, "doc_id").where(toxicity.in_training_part()).orderBy("doc_id").collect()
    monkeypatch.setattr(DataFrame, "toPandas", lambda self: 1 / 0)
    assert toxicity.train_on(docs, labels) == toxicity.train([r.text for r in rows], [r.toxic for r in rows])
    assert toxicity.train_on(docs.limit(0), labels) == toxicity.train([], [])
