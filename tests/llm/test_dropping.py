"""One row of each group of near duplicates stays, whatever the ids are."""

from pumpsignal.llm import jaccard_join


def test_drop_similar_with_repeated_and_null_ids(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, one), (5, f"{one} end"), (5, "an unrelated text that shares its number with a near copy"),
            (7, two), (7, f"{two} end"), (None, three), (None, f"{three} end"), (None, f"{four} end"), (9, four), (9, four),
            (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = jaccard_join.drop_similar(docs)
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert got == sorted([rows[0], rows[2], rows[3], rows[5], rows[8], rows[10], rows[11]], key=str)
