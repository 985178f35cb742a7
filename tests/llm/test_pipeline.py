"""The training-data pipeline on small made-up tables."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text, lang in rows], SCHEMA)


def test_unlabelled_texts_stay(spark):
    docs = table(spark, [(i, f"some words {i}", None) for i in range(20)] + [(30, "12", None), (31, None, None)])
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == set(range(20))


def test_one_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    docs = table(spark, [(5, long, "en"), (5, long, "en"), (7, long + " x", "en"), (8, "other words only here", "en"), (9, None, "en"), (9, None, "en"), (None, "no id", "en")])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 5, 8, 9]
    assert kept[0].asDict().keys() == set(docs.columns)


def test_all_stages(spark, scratch):
    long = " ".join(f"w{i}" for i in range(300))
    docs = table(spark, [(1, long, "en"), (2, long, "en"), (3, "password: hunter22 " + " ".join(f"v{i}" for i in range(300)), "en"), (4, "", "en")])
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 3}
