"""The corpus pipeline: every stage keeps clean documents and drops what it should."""

import corpus_pipeline


def test_stages_on_all_and_on_odd_documents(spark, sf01, odd, tmp_path):
    for folder in (sf01, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, left = docs.columns, [docs.count()]
        for name, stage in corpus_pipeline.STAGES:
            path = str(tmp_path / folder.strip("/").replace("/", "-") / name)
            stage(spark, docs, folder).write.parquet(path)
            docs = spark.read.parquet(path)
            left.append(docs.count())
            if name != "packing":
                assert docs.columns == columns and 0.8 * left[-2] < left[-1] <= left[-2]
        assert left[1] > left[2] > left[3]


def test_run_packs_each_kept_document(spark, sf01):
    pieces = corpus_pipeline.run(spark, sf01)
    ids = pieces.select("doc_id").distinct().count()
    assert pieces.where("start = 0").count() == ids > 800
