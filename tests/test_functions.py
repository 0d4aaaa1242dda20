"""Hand-derived cases for the column functions, on rows built in the test."""

import math

import pytest
from pyspark.sql import functions as F

from pumpsignal.functions import ids, scores, text


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("raw,expected", [
    ("Buy ZECUSDT https://x.io/a NOW", "buy zec usdt now"),
    ("P E PE", "pepe"),
    ("P E P E", "pep e"),
    ("teeth", "te eth"),
    ("ＰＥＰＥ \U0001F680", "pepe rocket"),
    ("  Çok   güzel MAVRO  ", "cok guzel mavro"),
])
def test_normalize_text_examples(spark, raw, expected):
    assert one(spark, text.normalize_text, raw) == expected


def test_normalize_text_laws(spark):
    # made-up message texts for the test
    rows = ["Привет $ZORBX #QUIPP!!", "www.a.io/x  http://b", "😂😂 lol", "\t\n", "Ünïcödé ＴＥＸＴ 💎🙌"]
    df = spark.createDataFrame([(r,) for r in rows], "t string").select(text.normalize_text(F.col("t")).alias("n"))
    for (n,) in df.collect():
        assert n == n.strip() and "  " not in n and n == n.lower()
        assert "http" not in n and "www." not in n


def test_upper_case_scheme_survives_url_removal(spark):
    # links are matched case-sensitively before the text is lower-cased
    assert one(spark, text.normalize_text, "see HTTPS://B now") == "see https://b now"


def test_emoji_to_words_order(spark):
    assert one(spark, text.emoji_to_words, "\U0001F48E\U0001F64C") == " diamond  hands "
    assert one(spark, text.emoji_to_words, "to the \U0001F315") == "to the  moon "


def test_fold_to_ascii(spark):
    assert one(spark, text.fold_to_ascii, "Ａｂ　á ñ ü x") == "Ab a n u x"


def test_strip_urls_case_sensitive(spark):
    assert one(spark, text.strip_urls, "a https://x.io/p b HTTPS://y www.z.com/q") == "a   b HTTPS://y  "


def test_split_pairs_and_tickers(spark):
    assert one(spark, text.split_pairs, "ZECUSDT TEETH BTC ABCDUSDTX") == "ZEC USDT TE ETH BTC ABCDUSDTX"
    assert one(spark, text.merge_spaced_tickers, "P_E.PE Z O R B X") == "PEPE ZOR B X"


def test_squash_whitespace(spark):
    assert one(spark, text.squash_whitespace, "  A  b\n\nC ") == "a b c"
    assert one(spark, text.squash_whitespace, " \t ") == ""


@pytest.mark.parametrize("cid,channel,mid,valid", [
    ("my_chan_42", "my_chan", 42, True), ("plain", None, None, False), ("a_b", None, None, False),
    ("x_-7", "x", -7, True), ("x_99999999999999999999", None, None, False), ("_5", "", 5, True),
])
def test_split_request_id(spark, cid, channel, mid, valid):
    df = spark.createDataFrame([(cid,)], "c string")
    c, m, v = ids.split_request_id(F.col("c"))
    r = df.select(c.alias("c"), m.alias("m"), v.alias("v")).collect()[0]
    assert (r["c"], r["m"], r["v"]) == (channel, mid, valid)


def test_softmax_top_class_entropy(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0, 0.0],), ([3.0, 0.0, 0.0, 0.0],), ([1.0, 5.0, 5.0, 2.0],)],
                               "l array<double>")
    probs = scores.softmax(F.col("l"))
    rows = df.select(*[p.alias(f"p{i}") for i, p in enumerate(probs)], scores.top_class(probs).alias("top"),
                     scores.entropy(probs).alias("h")).collect()
    assert [round(rows[0][f"p{i}"], 6) for i in range(4)] == [0.25] * 4
    assert rows[0]["top"] == "hype_signal" and round(rows[0]["h"], 6) == 1.386294
    assert round(rows[1]["p0"], 6) == 0.475367 and round(rows[1]["p1"], 6) == 0.174878
    assert rows[2]["top"] == "coin_reveal"


def test_softmax_shift_invariant(spark):
    df = spark.createDataFrame([([0.3, -1.2, 4.0, 2.2], [100.3, 98.8, 104.0, 102.2])], "a array<double>, b array<double>")
    pa, pb = scores.softmax(F.col("a")), scores.softmax(F.col("b"))
    r = df.select(*[x.alias(f"a{i}") for i, x in enumerate(pa)], *[x.alias(f"b{i}") for i, x in enumerate(pb)]).collect()[0]
    assert all(math.isclose(r[f"a{i}"], r[f"b{i}"], rel_tol=1e-12) for i in range(4))
    assert math.isclose(sum(r[f"a{i}"] for i in range(4)), 1.0)


def test_incomplete_logits(spark):
    df = spark.createDataFrame([([1.0, None, 2.0, 3.0],), ([1.0, 2.0, 3.0],), (None,), ([1.0, 2.0, 3.0, 4.0],)],
                               "l array<double>")
    assert [r[0] for r in df.select(scores.logits_complete(F.col("l"))).collect()] == [False, False, False, True]


def test_pressure_and_sigmoid(spark):
    df = spark.createDataFrame([(0.5, 0.25, 6 / 60, 0.0, 1.0)], "h double, r double, v double, z0 double, z1 double")
    r = df.select(scores.social_pressure(F.col("h"), F.col("r"), F.col("v")).alias("sp"),
                  scores.sigmoid(scores.pump_logit(F.col("z0"), F.col("z0"), F.col("z0"))).alias("s0"),
                  scores.sigmoid(scores.pump_logit(F.col("z1"), F.col("z1"), F.col("z1"))).alias("s1"),
                  scores.sigmoid(F.lit(-1e6)).alias("sat")).collect()[0]
    assert round(r["sp"], 6) == 0.1 and r["s0"] == 0.5 and round(r["s1"], 6) == 0.982014 and r["sat"] == 0.0


def test_strip_text_removes_what_python_counts_as_white_space(spark):
    blank = [chr(c) for c in range(1, 0x10000) if chr(c).isspace()]
    raw = [f"{c}\n a{c}b {c}" for c in [*blank, "\u200b", "\ufeff", "\u180e", "\x1b"]] + ["", " ", "".join(blank)]
    rows = spark.createDataFrame([(t,) for t in raw], "raw string").select("raw", text.strip_text(F.col("raw")).alias("stripped")).collect()
    assert [r.stripped for r in rows] == [r.raw.strip() for r in rows]
