"""The pipeline's stages one after another, on the smallest tables."""

import corpus_pipeline
from panelkit.operators.joins import materialized


def test_stages_keep_columns_and_pass_documents_on(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = materialized(stage(spark, docs, folder), "test")
        if name != "packing":
            assert docs.columns == columns
            assert 0.5 * before < docs.count() <= before
    assert docs.count() > 0


def test_one_copy_stays_where_ids_repeat_or_are_missing(spark):
    # Made-up texts.
    text = lambda word: " ".join(f"{word}{i}" for i in range(60))
    rows = [(2, text("a")), (2, text("a")), (1, text("a") + " more"), (None, text("a")), (None, text("b")), (None, text("b")),
            (None, text("c")), (3, text("d")), (3, text("e")), (4, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [rows[2], rows[4], rows[6], rows[7], rows[8], rows[9], rows[10]]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
