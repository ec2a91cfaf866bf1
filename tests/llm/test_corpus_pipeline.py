"""Stages of the corpus pipeline on rows with missing, repeated and shared ids."""

import corpus_pipeline

PROSE = " ".join(f"w{i}" for i in range(80))
OTHER = " ".join(f"v{i}" for i in range(80))
SCHEMA = "doc_id long, text string"


def test_one_row_of_each_group_of_copies_stays(spark):
    docs = spark.createDataFrame([(None, PROSE), (None, PROSE + " end"), (7, PROSE), (7, PROSE), (7, OTHER), (3, OTHER), (None, "alone"),
                                  (None, "")], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, PROSE), (3, OTHER), (None, "alone"), (None, "")], key=str)


def test_only_rows_with_benchmark_passages_go(spark, scratch_dir):
    spark.createDataFrame([(1, PROSE)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(None, "x " + PROSE), (None, OTHER), (5, PROSE), (5, OTHER), (5, OTHER)], SCHEMA)
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch_dir).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, OTHER), (5, OTHER), (5, OTHER)], key=str)


def test_languages_without_and_with_labels(spark):
    schema = "doc_id long, text string, lang string, score string, row int"
    rows = [(1, PROSE, None, "a", 1), (2, "12 34", None, "b", 2), (3, None, None, "c", 3), (4, OTHER, None, "d", 4)]
    kept = corpus_pipeline.keep_identified_languages(spark, spark.createDataFrame(rows, schema), "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]
    # A language made of many copies of one text is learned from that text once.
    english = [(i, "the cat sat on the mat and looked at the moon", "en", "", 0) for i in range(10, 700)]
    spanish = [(i, f"la casa blanca del pueblo estaba junto al camino {i}", "es", "", 0) for i in range(700, 720)]
    found = corpus_pipeline.keep_identified_languages(spark, spark.createDataFrame(
        [*english, *spanish, (1, "el perro estaba en la casa del camino", None, "x", 5), (2, "?", None, "", 0)], schema), "")
    assert found.count() == 711 and tuple(found.filter("doc_id = 1").first())[2:] == ("es", "x", 5)


def test_columns_of_any_name_stay(spark, scratch_dir):
    spark.createDataFrame([(1, PROSE)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    schema = "doc_id long, text string, row string, row_key int, spans int"
    docs = spark.createDataFrame([(1, PROSE, "a", 1, 2), (2, OTHER, "b", 3, 4), (3, OTHER, "c", 5, 6)], schema)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated, corpus_pipeline.redact_personal_data):
        docs = stage(spark, docs, scratch_dir)
    assert docs.columns == ["doc_id", "text", "row", "row_key", "spans"]
    assert [tuple(r) for r in docs.collect()] == [(2, OTHER, "b", 3, 4)]
