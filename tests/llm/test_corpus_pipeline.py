"""Stages of the corpus pipeline on small tables. All texts and ids here are made up for the tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, len(t or "")) for i, t, lang in rows], SCHEMA)


def test_one_copy_of_a_text_with_many_copies_stays_whole(spark):
    song = "the first verse of a song\nand its refrain\nthe second verse\nand its refrain"
    docs = table(spark, [*((i, song, "en") for i in range(12)), (20, "a text of its own\nand its refrain", "en")])
    left = corpus_pipeline.shared_lines(spark, docs, "")
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.near_copies(spark, left, "").collect()}
    assert found[0] == (song, len(song))
    assert found[20] == ("a text of its own", 17)
    assert [t for t, _ in found.values()].count(song) == 1


def test_one_row_of_each_group_stays_without_or_with_repeated_ids(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in ("oak", "elm", "ash", "fir"))
    docs = table(spark, [(None, a, "en"), (None, b, "en"), (None, b, "en"), (7, c, "en"), (7, c, "en"), (7, d, "en"), (None, d, "en"), (9, d, "en")])
    found = [(r["doc_id"], r["text"]) for r in corpus_pipeline.near_copies(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(None, a), (None, b), (7, c), (7, d)], key=str)


def test_columns_of_any_name_pass_all_stages(spark, tmp_path):
    names = ["score", "_id", "_row", "lang_pred", "n_lines", "key", "fingerprint", "component_id", "document", "is_hit"]
    unlike = [" ".join(f"{w}{i}" for i in range(30)) for w in ("oak", "elm", "ash")]
    docs = table(spark, [(i, t, "en") for i, t in enumerate(unlike)]).selectExpr("*", *(f"'{n}' AS {n}" for n in names))
    spark.createDataFrame([(1, "a passage of ten words that no document here holds")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        assert sorted(map(tuple, left.collect())) == sorted(map(tuple, docs.collect()))


def test_empty_tables_pass_all_stages(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_with_letters_stay_when_no_language_can_be_learned(spark):
    docs = table(spark, [(1, "the cat sat", None), (2, "кот", None), (3, "日本語", None), (4, "12 -- !", None), (5, "", None), (6, None, None)])
    assert sorted(r["doc_id"] for r in corpus_pipeline.languages(spark, docs, "").collect()) == [1, 2, 3]
