"""The whole pipeline on a folder that the test writes."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_take_empty_tables_and_clashing_columns(spark, docs, empty, tmp_path):
    spark.createDataFrame([(1, "no such words here")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    names = ["gone", "component", "node", "lang_pred", "kept", "words"]
    for table in (empty, docs.filter("doc_id < 4")):
        for name in names:
            table = table.withColumn(name, table["doc_id"])
        for name, stage in corpus_pipeline.STAGES:
            table = corpus_pipeline.staged(stage(spark, table, str(tmp_path)), "stage")
            assert name == "BPE encoding" or set(names) < set(table.columns)
        assert table.count() in (0, 2)


def test_run_keeps_only_its_result_in_the_work_folder(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "no such words here")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    work = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(work))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 10
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(work)) - before] == ["BPE-encoding"]


def test_stages_drop_only_what_they_are_for(spark, docs, tmp_path):
    table = docs.select("doc_id", "text", "lang", "source")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    leaked = " ".join(docs.filter("doc_id = 11").first().text.split(" ")[:18])
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        table = corpus_pipeline.staged(stage(spark, table, str(tmp_path)), "stage")
        kept[name] = sorted(r.doc_id for r in table.collect())
    assert kept["language identification"] == [0, 1, 2, 3, 3, *range(7, 16)]
    assert kept["exact deduplication"] == [1, 2, 3, *range(8, 16)]
    assert kept["n-gram similarity join"] == [1, 3, *range(8, 16)]
    assert kept["benchmark decontamination"] == kept["BPE encoding"] == [1, 3, 8, 9, 10, 12, 13, 14, 15]
