"""The corpus pipeline over small made-up documents."""

import os

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, spans string, copies int"


def text(start, n=60):
    return " ".join(f"word{k}" for k in range(start, start + n))


def stored(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, text(9000, 20))], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_each_stage_acts_on_what_the_one_before_kept(spark, scratch):
    texts = {
        1: text(0),
        2: text(0),  # a copy
        3: "too short",
        4: f"{text(100)} {text(9000, 20)}",  # holds a benchmark passage
        5: f"{text(200)} write to someone@mail.example.org",
        6: None,
        7: f"{text(0, 59)} changed",  # a near copy
        8: text(300),
    }
    stored(spark, scratch, [(i, t, "en", ("a", "b", None)[i % 3], len(t or ""), "own", 9) for i, t in texts.items()])
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [{1, 2, 4, 5, 7, 8}, {1, 4, 5, 8}, {1, 5, 8}, {1, 5, 8}]
    assert {r.doc_id: r.text for r in docs.collect()}[5] == f"{text(200)} write to [email]"
    mix = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in mix} <= {1, 5, 8} and mix and all(1 <= r.copies <= 3 and r.spans == "own" for r in mix)


def test_no_documents_make_no_mix(spark, scratch):
    stored(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
