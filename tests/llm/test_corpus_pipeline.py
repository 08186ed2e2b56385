"""The corpus pipeline on small documents; texts and credentials are made up for the tests."""

import random

import corpus_pipeline
from ledgerloom.llm.mixing import word_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, copies string, document string"
SECRET = "password = madeupforthistest"


def corpus(spark, rows):
    """Documents with further columns whose names the stages could use themselves."""
    return spark.createDataFrame([(n, text, lang, source, 0, "x", "y", "z") for n, text, lang, source in rows], SCHEMA)


def odd_rows():
    random.seed(11)
    sentence = lambda count: " ".join("".join(random.choices("abcdefghij", k=5)) for _ in range(count))
    rows = [(n, sentence(30), ["en", None][n % 2], ["a", "b", None][n % 3]) for n in range(60)]
    copied = sentence(50)
    rows += [(n, copied, "en", "a") for n in range(60, 65)]
    rows += [(65, None, "en", "a"), (66, "", None, None), (67, "12 !", "en", "b"), (68, f"{sentence(20)} {SECRET}", "en", "b")]
    rows += [(None, sentence(25), "en", "b"), (70, sentence(3000), "en", "a"), (71, "same row", "en", "a"), (71, "same row", "en", "a")]
    return rows


def test_stages_on_odd_documents(spark):
    docs = corpus(spark, odd_rows())
    stage = dict(corpus_pipeline.STAGES)
    ids = lambda table: sorted((row.doc_id for row in table.select("doc_id").collect()), key=str)

    known = stage["language"](spark, docs, "")
    assert known.columns == docs.columns and {row.lang for row in known.collect()} == {"en"}
    assert ids(known) == sorted([*range(65), 68, None, 70, 71, 71], key=str)

    single = stage["near_duplicates"](spark, known, "")
    assert single.columns == docs.columns and ids(single) == sorted([*range(61), 68, None, 70, 71], key=str)

    clean = stage["secrets"](spark, docs, "")
    texts = {row.doc_id: row.text for row in clean.collect()}
    assert clean.columns == docs.columns and len(ids(clean)) == docs.count()
    assert texts[68].endswith("[SECRET]") and texts[65] is None and texts[0] == odd_rows()[0][1]

    mixed = stage["mix"](spark, docs, "")
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id", "text").count().where("count > 3 * if(doc_id = 71, 2, 1)").count() == 0
    assert mixed.where(word_count(mixed.text) == 0).where("text is null or text = ''").count() == 0


def test_copies_go_whatever_their_ids(spark):
    rows = [(5, "one text", "en", "a"), (5, "one text", "en", "a"), (3, "one text", "en", "b"), (None, "one text", "en", "a")]
    rows += [(None, "two texts", "en", "a"), (None, "two texts", "en", "a"), (5, "another", "en", "a"), (None, None, "en", "a")]
    single = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, corpus(spark, rows), "")
    kept = sorted(((row.doc_id, row.text) for row in single.collect()), key=str)
    assert kept == [(3, "one text"), (5, "another"), (None, "two texts"), (None, None)]


def test_whole_pipeline(spark, scratch):
    corpus(spark, odd_rows()).write.parquet(f"{scratch}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert rows and all(len(row.ids) > 0 and SECRET not in row.decoded for row in rows)


def test_pipeline_without_documents(spark, scratch):
    corpus(spark, odd_rows()).where("false").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
