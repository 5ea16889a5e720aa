"""The stages take effect, keep what is sound and hand on all columns."""

import os

import corpus_pipeline
from caixa.llm.jaccard import near_documents
from caixa.llm.quality import quality_report


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    given = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    good = corpus_pipeline.quality_rules(spark, given, folder).checkpoint()
    kept = {r["doc_id"] for r in quality_report(given).where("kept").collect()}
    assert {r["doc_id"] for r in good.collect()} == kept and good.schema == given.schema

    single = corpus_pipeline.near_copies(spark, good, folder).checkpoint()
    assert sorted(single.columns) == sorted(given.columns)
    assert {r["doc_id"] for r in single.collect()} == \
        {r["component_id"] for r in near_documents(good).collect()}

    cut = corpus_pipeline.repeated_passages(spark, single, folder).checkpoint()
    assert cut.count() == single.count() and cut.columns == single.columns
    before = {r["doc_id"]: r["text"] for r in single.collect()}
    windows = {}
    for doc, text in before.items():
        words = text.split()
        for s in range(len(words) - 34):
            windows.setdefault(tuple(words[s:s + 35]), []).append(doc)
    shared = {doc for docs in windows.values() if len(docs) > 1 for doc in docs}
    for r in cut.collect():
        assert r["n_chars"] == len(r["text"])
        assert (r["text"] != before[r["doc_id"]]) == (r["doc_id"] in shared)

    packed = corpus_pipeline.packing(spark, cut, folder)
    assert packed.select("doc_id").distinct().count() == cut.count()


def test_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = corpus_pipeline.run(spark, folder).groupBy("sequence_id").sum("length").collect()
    assert rows and max(r[1] for r in rows) <= 2048
