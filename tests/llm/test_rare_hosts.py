"""Unwanted addresses are blocked however large the table around them is."""

from pyspark.sql import functions as F

from pumpsignal.llm import url_rules


def test_rare_words_among_many_pages(spark):
    rare = [f"http://casino{'-x' * i}.com/a" for i in range(2)]
    # Pages of free-spins hosts in French are unwanted in 18 of 19 cases; neither word is by itself.
    both = [f"http://www.spins.org/fr/{i}" for i in range(18)] + ["http://www.spins.com/fr/1"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(rare + both)], "page_id long, url string").union(
        spark.range(100, 40_000).select("id", F.concat(F.when(F.col("id") % 2 == 0, "http://spins.de/en/")
                                                       .otherwise("http://news.de/fr/"), "id")))
    got = url_rules.judge_urls(pages, [("org/fr/", "block")], ["casino"]).where("verdict = 'block'")
    assert {r.page_id for r in got.collect()} == set(range(21))
