"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    kept = {r.doc_id for r in out.collect()}
    assert kept < {r.doc_id for r in docs.select("doc_id").collect()} and len(kept) > docs.count() / 2


def test_each_stage_returns_the_columns_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(60)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    one, two = "a b c d e f g h", "some quite different words stand in this text"
    rows = [(4, one), (4, one), (7, one), (7, two), (None, two), (None, "x y z"), (None, "x y z")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(4, one), (7, two), (None, "x y z")]


def test_columns_of_any_name_are_kept(spark, tmp_path):
    # A made-up key in a made-up text.
    rows = [(1, "the password=hunter2222 is old", 30, "r", "p", "m"), (2, "nothing to see in this one", 26, "R", "P", "M")]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long, row string, place string, Masked string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mask_secrets):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert sorted((r.doc_id, r["row"], r["place"], r["Masked"]) for r in out.collect()) == [(1, "r", "p", "m"), (2, "R", "P", "M")]
