"""Find benchmark passages in documents with a prefix-filtered set join.

Every run of 13 words of a benchmark item is a window.  A document can hold a window
only if it holds all its words, so one word of it, the rarest in the corpus, is a
sufficient join prefix.  Neighbouring windows mostly share that word, which leaves a
few anchors an item.  Document words join the anchors, a matching neighbour word is
asked for in the join itself, and the few pairs left are compared word by word over the
12 words on either side: an equal run around the anchor of 13 words or more (or of the
whole of a shorter item) is a hit.

Items are taken in blocks of at most ``block_words`` words, so that what is sent to
every executor is bounded however large the benchmark is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpsignal.llm.bloom import without_keys
from pumpsignal.llm.common import free_name, lower_ascii, written

WINDOW = 13
BLOCK_WORDS = 1_000_000
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(text), _NOT_WORD), "")


def _anchors(items: DataFrame, doc_words: DataFrame, window: int) -> DataFrame:
    """Rarest word of each window: word, item_id, item (the words around it), at (its place there), need (run length).

    Every window is found from its own anchor, so ``window - 1`` words on either side are enough, and
    what an item sends grows with its length.
    """
    near = window - 1
    vocabulary = items.select(F.explode("item").alias("word")).distinct()
    counts = doc_words.select(F.explode("words").alias("word")).join(F.broadcast(vocabulary), "word") \
        .groupBy("word").count()
    at = F.least("place", F.lit(near))
    places = items.select("item_id", "item", "text", F.posexplode("item").alias("place", "word")) \
        .select("item_id", "text", F.size("item").alias("size"), "place", "word", at.alias("at"),
                F.slice("item", F.col("place") - at + 1, at + near + 1).alias("item")) \
        .join(counts, "word", "left").fillna(0, ["count"])
    first = F.greatest(F.col("place") - near, F.lit(0))
    last = F.least(F.col("place"), F.greatest(F.col("size") - window, F.lit(0)))
    return places.where(first <= last).withColumn("start", F.explode(F.sequence(first, last))) \
        .groupBy("item_id", "text", "size", "start").agg(F.min(F.struct("count", "word", "place", "at", "item")).alias("rarest")) \
        .select("rarest.word", "item_id", "rarest.item", "rarest.at",
                F.least("size", F.lit(window)).alias("need")).distinct()


def _equal_run(left: Column, right: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    same = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.array_position(F.array_append(same, F.lit(False)), F.lit(False)) - 1


def _hits(doc_words: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """Equal runs (first, last; positions from 0) per document row, and one row without a run for each document."""
    # The empty word closes every document, so each also meets the one anchor that has it.
    mark = anchors.sparkSession.range(1).select(
        F.lit("").alias("word"), F.lit(None).cast(anchors.schema["item_id"].dataType).alias("item_id"),
        F.array().cast("array<string>").alias("item"), F.lit(0).alias("at"), F.lit(0).alias("need"))
    anchors = anchors.union(mark).withColumns({"before": F.get("item", F.col("at") - 1),
                                               "after": F.get("item", F.col("at") + 1)})
    placed = doc_words.select("*", F.posexplode(F.array_append("words", F.lit(""))).alias("pos", "doc_word"))
    near = (F.col("need") <= 1) | (F.get("words", F.col("pos") - 1) == F.col("before")) \
        | (F.get("words", F.col("pos") + 1) == F.col("after"))
    # Only the words around a match go on: a long document full of matches would otherwise be copied for each.
    here = F.least("pos", F.lit(window - 1))
    found = placed.join(F.broadcast(anchors), (F.col("doc_word") == F.col("word")) & near) \
        .select("row", "doc_id", "n_words", "pos", "item_id", "item", "at", "need", here.alias("here"),
                F.slice("words", F.col("pos") - here + 1, here + window).alias("around"))
    back = F.least("here", "at")
    left = _equal_run(F.reverse(F.slice("around", F.col("here") - back + 1, back)),
                      F.reverse(F.slice("item", F.col("at") - back + 1, back)))
    right = _equal_run(F.slice("around", F.col("here") + 2, F.size("item")),
                       F.slice("item", F.col("at") + 2, F.size("item")))
    # No filter here: Spark would move it into the join, which then could not be compiled and would copy all
    # words of a document for each of them.
    hit = (F.col("need") > 0) & (F.col("left") + F.col("right") + 1 >= F.col("need"))
    return found.withColumns({"left": left, "right": right}) \
        .select("row", "doc_id", "n_words", F.when(hit, F.col("item_id")).alias("item_id"),
                F.when(hit, F.struct((F.col("pos") - F.col("left")).alias("first"),
                                     (F.col("pos") + F.col("right")).alias("last"))).alias("run"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, n_words, n_hit (words inside benchmark windows), item_ids (strings).

    NULL and empty texts have no words; an item without words matches nothing.
    Repeated items count once.  ``row`` numbers the rows of ``docs`` without order.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words")) \
        .withColumn("n_words", F.size("words").cast("long"))
    items = written(benchmark.select("item_id", words_of(F.col("text")).alias("item"))
                    .where(F.size("item") > 0).distinct().withColumn("text", F.xxhash64("item")), "benchmark-items")
    total = items.agg(F.sum(F.size("item"))).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    runs = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        runs.append(_hits(words, written(_anchors(part, words, window), "benchmark-anchors"), window))
    merged = F.aggregate(
        F.array_sort("runs"),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(-1).cast("long").alias("last")),
        lambda a, x: F.struct(
            (a["total"] + F.greatest(x["last"] - F.greatest(x["first"] - 1, a["last"]), F.lit(0))).alias("total"),
            F.greatest(a["last"], x["last"]).alias("last")),
        lambda a: a["total"])
    return reduce(DataFrame.union, runs).groupBy("row", "doc_id", "n_words") \
        .agg(F.collect_set("run").alias("runs"), F.collect_set(F.col("item_id").cast("string")).alias("item_ids")) \
        .select("row", "doc_id", "n_words", merged.alias("n_hit"), F.array_sort("item_ids").alias("item_ids"))


def is_contaminated(one_in: int = 20) -> Column:
    """True where at least one word in ``one_in`` (n_hit of n_words) lies in a benchmark window."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that :func:`is_contaminated` finds; all columns are kept.

    Documents are told apart by their text, so NULL and repeated doc_ids do no harm.
    """
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    hits = benchmark_hits(keyed.select(F.col(key).alias("doc_id"), "text"), benchmark, window)
    found = written(hits.where(is_contaminated()).select(F.col("doc_id").alias(key)).distinct(), "contaminated")
    return without_keys(keyed, key, found).drop(key)
