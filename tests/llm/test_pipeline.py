"""The corpus pipeline on made-up documents with repeated ids, repeated rows and nulls."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, leads int"


def sentence(draw, n):
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def test_each_stage_keeps_clean_rows_and_drops_the_rest(spark, tmp_path):
    draw = random.Random(4)
    clean, other, copied, passage, unnamed = (sentence(draw, 40) for _ in range(5))
    rows = [(1, clean), (2, None), (2, other), (3, "12 34"), (4, copied), (5, copied), (5, copied + " end"),
            (6, f"{sentence(draw, 9)} {passage}"), (None, unnamed), (None, unnamed), (7, clean), (7, "mail ann@example.org now")]
    rows += [(8, "repeated row of seven words here"), (8, "repeated row of seven words here")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", 1) for i, t in rows], SCHEMA)
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append(sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str))
    languages, distinct, decontaminated, masked = kept
    by_text = lambda found: sorted(found, key=str)
    assert languages == by_text(r for r in rows if r not in [(2, None), (3, "12 34")])
    assert distinct == by_text([(1, clean), (2, other), (4, copied), rows[7], (None, unnamed), rows[11], rows[12]])
    assert decontaminated == by_text(r for r in distinct if r != rows[7])
    assert masked == by_text((i, t.replace("ann@example.org", "[EMAIL]")) for i, t in decontaminated)


def test_documents_without_any_language_label_stay(spark, tmp_path):
    rows = [(1, "some plain words"), (2, None), (3, "12 34"), (4, "other words")]
    docs = spark.createDataFrame([(i, t, None, "web", 1, "x", 1) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.identified_languages(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
