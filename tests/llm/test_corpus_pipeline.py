import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from madeup import prose

from terrace.llm import near_duplicates


def run_on(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "some passage of a benchmark that no text holds")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline_takes_odd_rows_and_an_empty_table(spark, odd_docs, no_docs, tmp_path):
    assert run_on(spark, no_docs, tmp_path / "empty").count() == 0
    found = run_on(spark, odd_docs.drop("size", "node", "kept"), tmp_path / "odd")
    texts = [r.text for r in odd_docs.collect()]
    assert {"doc_id", "text", "lang", "source", "shard"} <= set(found.columns) and {r.text for r in found.collect()} <= set(texts)


@pytest.mark.parametrize("repeats", [1, 3])
def test_each_class_keeps_its_first_document(spark, odd_docs, repeats):
    docs = odd_docs
    for _ in range(repeats - 1):
        docs = docs.unionByName(odd_docs)
    rows = near_duplicates.with_classes(docs).select("document.doc_id", "document.text", F.hex("root").alias("root")).collect()
    last = float("inf")
    expected = {r.root: min(last if x.doc_id is None else x.doc_id for x in rows if x.root == r.root) for r in rows if r.root}
    kept = near_duplicates.drop_near_duplicates(docs)
    found = [last if r.doc_id is None else r.doc_id for r in kept.where("text is not null").collect()]
    assert sorted(found) == sorted(expected.values()) and kept.columns == docs.columns
    assert kept.where("text is null").count() == docs.where("text is null").count()


def test_shared_passages_count_less_the_more_texts_have_them(spark):
    # Made-up texts: eight share 82% of their runs of words, but only 79% of the weight, as the other runs are in one text each.
    shared = prose(1, 104)
    texts = [f"{shared} {prose(100 + i, 11)}" for i in range(8)] + [prose(1000 + i) for i in range(192)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert corpus_pipeline.deduplicate(spark, docs, "").count() == 200
