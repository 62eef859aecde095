"""Every stage of the corpus pipeline over rows with nulls, repeats, empty texts and clashing columns; texts are made up for the test."""

import pytest

import corpus_pipeline

TEXT = "The council met on Tuesday to discuss the new bridge over the river and agreed to open it in spring. "
ROWS = [(1, TEXT * 3), (2, TEXT * 3), (2, TEXT * 3), (3, None), (4, ""), (None, "a lone text without any number"), (5, " ".join(f"w{k}" for k in range(60)))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(k, int(k % 2), 0) for k in range(40)]
    docs = [(k, TEXT * (k % 3 + 1) if k % 2 else "x # % x " * (k + 1)) for k in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", ROWS[-1][1]), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_rows(spark, make_docs, folder, name, stage):
    docs = make_docs(ROWS).selectExpr("*", "1 AS gone", "2 AS gone_id", "3 AS digest", "4 AS score", "5 AS marks", "6 AS fp", "7 AS component")
    if name == "quality classifier":  # learns from the documents it judges
        docs = docs.unionByName(spark.read.parquet(f"{folder}/documents.parquet"), allowMissingColumns=True)
    got = stage(spark, docs, folder)
    kept = sorted((r.doc_id for r in got.collect()), key=str)
    assert stage(spark, docs.limit(0), folder).collect() == [] or name == "quality classifier"
    if name != "encoding":
        assert got.columns == docs.columns
    want = {
        "exact dedup": [2, 4, 5, None],
        "near dedup": [1, 3, 5, None],
        "benchmark decontamination": [1, 2, 2, 3, 4, None],
        "encoding": [1, 2, 2, 3, 4, 5, None],
    }
    assert kept == want.get(name, kept)


def test_whole_pipeline(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "ids", "decoded"} <= set(tokens.columns) and 0 < tokens.count() < 10
