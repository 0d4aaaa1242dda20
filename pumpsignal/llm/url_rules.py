"""Judge web addresses by listed rules, and by rules mined from labelled addresses.

A listed rule is a host and the start of a path; it holds for the host and all its
subdomains, and the longest that fits decides.  Where none fits, mined rules do: FP-growth
finds combinations of words that recur in blocked addresses, and those count that are
nearly always blocked among all addresses.  They are matched through an inverted index
from word to rule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpsignal.llm.common import lower_ascii, written


def host_of(url: Column) -> Column:
    """Host in lower case; empty for NULL or an address without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """Path, up to the query or fragment; empty for NULL or an address without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Longest (rule, verdict) that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def address_words(host: Column, path: Column) -> Column:
    """Distinct words of host and path, marked with the part they come from; numbers say nothing and are left out."""
    def words(text: Column, mark: str) -> Column:
        return F.transform(F.regexp_extract_all(F.lower(text), F.lit("([a-z]{2,})"), 1), lambda w: F.concat(F.lit(mark), w))
    return F.array_sort(F.array_distinct(F.concat(words(host, "host:"), words(path, "path:"))))


def mine_rules(labelled: DataFrame, min_confidence: float = 0.9) -> DataFrame:
    """Rules (rule_id, words, confidence): combinations of words whose addresses are labelled as blocked.

    ``labelled`` has words, blocked (NULL for unlabelled addresses, which count against a rule) and
    judged (whether rules are to judge the address).  Words that no judged address has make no rule.
    The support is a number of rows, whatever the size of the table: a rule in too few blocked addresses
    to outweigh a single other one cannot reach the confidence, unless it fits blocked ones only.

    Each blocked address gives FP-growth two baskets: the words that are nearly always blocked by
    themselves, and the others.  A combination across both would add nothing to the single word.  Of
    words that always occur together one is enough, which keeps long addresses from doubling the
    combinations with each word.
    """
    least = math.ceil(min_confidence / (1 - min_confidence) - 1e-9) if min_confidence < 1 else 1
    sets = written(labelled.groupBy("words").agg(F.count(F.lit(1)).alias("rows"), F.count_if("blocked").alias("bad"),
                                                 F.count_if("judged").alias("judged")), "address-word-sets")
    same_addresses = ["rows", "bad", "sets", "addresses"]
    words = written(sets.select(F.explode("words").alias("word"), "rows", "bad", "judged", F.xxhash64("words").alias("address"))
                    .groupBy("word").agg(F.sum("rows").alias("rows"), F.sum("bad").alias("bad"), F.sum("judged").alias("judged"),
                                         F.count(F.lit(1)).alias("sets"), F.bit_xor("address").alias("addresses"))
                    .where("bad > 0 and judged > 0").groupBy(*same_addresses).agg(F.min("word").alias("word"))
                    .withColumn("sure", F.col("bad") >= min_confidence * F.col("rows")), "blocked-words")
    baskets = sets.where("bad > 0").select("words", "bad", F.explode("words").alias("word")) \
        .join(words.where(F.col("bad") >= least).select("word", "sure"), "word") \
        .groupBy("words", "bad", "sure").agg(F.collect_set("word").alias("items")).where("sure or size(items) > 1")
    items = written(baskets.select("items", F.explode(F.sequence(F.lit(1).cast("long"), "bad")).alias("copy")).select("items"),
                    "blocked-items")
    # Words of fewer rows than the support are counted: they fit blocked addresses only.
    found = words.where(F.col("sure") & (F.col("bad") < least)).select(F.array("word").alias("words"), "rows", "bad")
    if n := items.count():
        frequent = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(items).freqItemsets
        # Each combination meets only the addresses that have its rarest word.
        placed = frequent.select("items", "freq", F.explode("items").alias("word")).join(words, "word") \
            .groupBy("items", "freq").agg(F.min(F.struct("rows", "word")).alias("rarest"), F.bool_or("sure").alias("sure")) \
            .where("not sure or size(items) = 1")
        placed = written(placed.select("items", "freq", F.col("rarest.word").alias("word")), "frequent-words")
        found = found.union(
            sets.select("words", "rows", F.explode("words").alias("word")).join(placed, "word")
            .where(F.size(F.array_except("items", "words")) == 0)
            .groupBy("items", "freq").agg(F.sum("rows").alias("rows")).select("items", "rows", "freq").where(
                F.col("freq") >= min_confidence * F.col("rows")))
    return found.select(F.xxhash64(F.array_sort("words")).alias("rule_id"), "words", (F.col("bad") / F.col("rows")).alias("confidence"))


def fitting_sets(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Those rows of ``sets`` (distinct arrays ``words``) that hold all words of at least one rule."""
    index = rules.select("rule_id", F.size("words").alias("need"), F.explode("words").alias("word"))
    return sets.select("words", F.explode("words").alias("word")).join(index, "word") \
        .groupBy("words", "rule_id", "need").count().where("count = need").select("words").distinct()


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], unwanted_words: Sequence[str] = (),
               min_confidence: float = 0.9) -> DataFrame:
    """One row per page (page_id, url): page_id, host, path, rule, verdict.

    Listed rules decide first, and mined rules where none fits.  Addresses that a listed rule blocks and
    those with an ``unwanted_words`` entry as a word of the host are the blocked ones to learn from.  Where
    a listed rule allows such a host, the two labels disagree and the address teaches nothing.  Without any
    fitting rule the verdict is ``allow``, also for NULL and malformed addresses.
    """
    seen = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")) \
        .withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("words", address_words(F.col("host"), F.col("path")))
    unwanted = F.arrays_overlap("words", F.array(*[F.lit(f"host:{w}") for w in unwanted_words]).cast("array<string>"))
    seen = written(seen, "judged-addresses")
    labelled = seen.withColumn("unwanted", unwanted).where("not (unwanted and listed.verdict <=> 'allow')") \
        .select("words", F.coalesce(F.col("listed.verdict") == "block", F.when(F.col("unwanted"), True)).alias("blocked"),
                F.col("listed").isNull().alias("judged"))
    mined = written(mine_rules(labelled, min_confidence), "mined-url-rules")
    open_sets = seen.where("listed is null").select("words").distinct()
    # Written, so that the join deals out both sides anew and can split the pages of a common host.
    blocked = written(fitting_sets(open_sets, mined), "blocked-word-sets") \
        .select(F.col("words").alias("_words"), F.lit("block").alias("_mined"))
    return seen.join(blocked, F.col("words") == F.col("_words"), "left") \
        .select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                F.coalesce("listed.verdict", "_mined", F.lit("allow")).alias("verdict"))
