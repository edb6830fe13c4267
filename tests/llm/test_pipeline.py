"""The credential and the benchmark text are made up for the tests."""

import corpus_pipeline

from .rows import PROSE


def test_stages_take_effect(spark, scratch):
    numbers = lambda k: " ".join(f"n{i * k}" for i in range(60))
    texts = {1: numbers(1), 2: numbers(1), 3: "too short", 4: numbers(7) + " " + PROSE,
             5: numbers(11) + " token = abcdefghijklmnop", 6: None}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, PROSE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        docs = out
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    assert "abcdefghijklmnop" not in "".join(r.text for r in docs.collect())
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 5}


def test_rows_with_missing_or_repeated_ids_are_judged_each(spark, scratch):
    numbers = lambda k: " ".join(f"n{i * k}" for i in range(60))
    texts = [(None, "too short"), (None, numbers(1)), (7, numbers(1)), (7, numbers(1)), (7, numbers(11)),
             (None, numbers(7) + " " + PROSE), (None, numbers(13))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, PROSE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted(
        [(7, numbers(1)), (7, numbers(11)), (0, numbers(13))])
