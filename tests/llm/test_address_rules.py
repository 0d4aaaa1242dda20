"""Mined address rules against a search over all word combinations, long addresses, and columns with clashing names."""

import itertools
import random

from pyspark.sql import functions as F

from pumpsignal.llm import decontaminate, exact_dedup, url_rules


def test_verdicts_match_a_search_over_all_combinations(spark):
    draw = random.Random(11)
    words = ["casino", "spins", "news", "shop", "fr", "de", "win"]
    urls = [f"http://{draw.choice(words)}.{draw.choice(['org', 'com'])}/{draw.choice(words)}/{draw.choice(words)}" for _ in range(600)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("org/win/", "block"), ("casino.org/fr/", "allow")]
    sets, label, listed = [], [], []
    for url in urls:
        host, path = url[7:].split("/", 1)
        sets.append({f"host:{w}" for w in host.split(".")} | {f"path:{w}" for w in path.split("/")})
        by_list = "block" if host.endswith(".org") and path.startswith("win/") else \
            "allow" if host == "casino.org" and path.startswith("fr/") else None
        listed.append(by_list)
        label.append(None if by_list == "allow" and "casino" in host else by_list == "block" or "casino" in host)
    taught = [(s, y) for s, y in zip(sets, label) if y is not None]
    good = []
    for size in range(1, 6):
        for combination in itertools.combinations(sorted(set().union(*sets)), size):
            hits = [y for s, y in taught if s.issuperset(combination)]
            if hits and sum(hits) >= 0.9 * len(hits) and (sum(hits) >= 9 or size == 1):
                good.append(set(combination))
    want = {i: by_list or ("block" if any(s >= g for g in good) else "allow") for i, (s, by_list) in enumerate(zip(sets, listed))}
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, rules, ["casino"]).collect()}
    assert got == want and len(set(got.values())) == 2


def test_long_addresses_with_the_same_words(spark):
    path = "/".join(a + b for a in "abcde" for b in "vwxyz")
    urls = [f"http://{host}.com/{path}/{i}" for i in range(30) for host in ("casino", "news")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(pages, [], ["casino"]).collect()
    assert all((r["verdict"] == "block") == (r["host"] == "casino.com") for r in got) and len(got) == 60


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "A b c"), (3, "x y")], "doc_id long, text string")
    for name in ("_word", "_bits", "_maybe", "maybe", "filter_word", "filter_bits"):
        docs = docs.withColumn(name, F.lit(7))
    bench = spark.createDataFrame([("q", "x y")], "item_id string, text string")
    kept = decontaminate.drop_contaminated(exact_dedup.drop_exact_repeats(docs), bench)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [2]


def test_a_benchmark_item_of_many_words(spark):
    item = [f"w{i}" for i in range(100_000)]
    docs = spark.createDataFrame([(1, " ".join(item[50_000:50_040])), (2, " ".join(item[7:19])), (3, " ".join(item[:20_000]))],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([("long", " ".join(item))], "item_id string, text string")
    assert {r["doc_id"]: r["n_hit"] for r in decontaminate.benchmark_hits(docs, bench).collect()} == {1: 40, 2: 0, 3: 20_000}
