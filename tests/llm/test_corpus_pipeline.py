"""Stages of the corpus pipeline on rows made up for the tests."""

import corpus_pipeline


def test_copies_that_share_four_fifths_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    near = [*words[:94], *(f"n{i}" for i in range(10))]  # 90 of 110 shingles in common
    far = [*words[:90], *(f"f{i}" for i in range(14))]  # 86 of 114
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words, near, far])], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, frame.filter("doc_id < 2"), "").collect()} == {0}
    assert corpus_pipeline.keep_one_of_each(spark, frame.filter("doc_id != 1"), "").count() == 2


def test_repeated_rows_are_dropped(spark):
    frame = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "other words"), (3, None), (3, None)],
                                  "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, frame, "").collect()) == [1, 2, 3]
