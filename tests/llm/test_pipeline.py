"""The corpus pipeline from documents to token ids, on rows made for the test."""

import corpus_pipeline
from tests.llm.conftest import invented_text
from tests.llm.test_passages import changed
from tests.llm.test_scores import labelled


def test_each_stage_takes_effect(spark, documents, tmp_path):
    rows, labels = labelled(300)
    clean = invented_text(7000, 300, 10**9)
    item = invented_text(7001, 40, 10**9)
    # the values are made up
    rows += [(1000, clean), (1001, clean), (1002, changed(clean, 0.005, 1)), (1003, f"{invented_text(7002, 100, 10**9)} {item}")]
    rows += [(1004, f"{invented_text(7003, 90, 10**9)} a.b@mail.example.com"), (None, invented_text(7004, 90, 10**9)), (1005, None)]
    documents(rows).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    good = {i for i, q in labels if q}
    assert len(good - kept["quality"].keys()) <= 3 and len(kept["quality"].keys() - good) <= 12
    assert kept["near duplicates"].keys() & {1000, 1001, 1002} == {1000}
    assert 1003 in kept["near duplicates"] and 1003 not in kept["benchmark texts"] and None in kept["benchmark texts"]
    assert kept["personal data"].keys() == kept["benchmark texts"].keys() and kept["personal data"][1004].endswith("<email>")

    ids = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in ids} == kept["personal data"].keys() and all(r.restored for r in ids)
