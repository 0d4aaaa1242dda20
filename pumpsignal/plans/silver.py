"""Bronze messages, image files and OCR fragments to the silver message table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsignal import schemas
from pumpsignal.functions.ids import path_message_key
from pumpsignal.functions.text import normalize_text, strip_text, text_tokens
from pumpsignal.operators.keyed import insert_if_absent

ENGINE_ORDER = {"engine1": 0, "engine2": 1}


def merge_ocr_fragments(fragments: DataFrame) -> DataFrame:
    """One text per image: engine1's fragments then engine2's, each by position, joined by ' | '.

    Blank fragments (NULL, empty or white space) are dropped; the rest are
    upper-cased but not trimmed; repeats are kept.  Other engines sort after
    the two known ones by name.  Fragments per image are few, so the ordered
    list is built by one aggregate.
    """
    rank = F.coalesce(F.element_at(F.create_map(*[x for k, v in ENGINE_ORDER.items()
                                                  for x in (F.lit(k), F.lit(v))]), F.col("engine")),
                      F.lit(len(ENGINE_ORDER)))
    kept = fragments.filter(F.col("text").isNotNull() & (strip_text(F.col("text")) != ""))
    parts = kept.groupBy("image_path").agg(
        F.array_sort(F.collect_list(F.struct(rank.alias("r"), F.col("engine").alias("e"),
                                             F.col("pos").alias("p"), F.upper("text").alias("t"))))
        .alias("_parts"))
    return parts.select("image_path", F.array_join(F.col("_parts.t"), " | ").alias("ocr_text"))


def scan_images(images: DataFrame, log: DataFrame) -> DataFrame:
    """Image files with the message key taken from the file name and whether a message refers to them."""
    channel, message_id = path_message_key(F.col("path"))
    referenced = log.select(F.col("image_path").alias("path")).where("path IS NOT NULL").distinct() \
        .withColumn("referenced", F.lit(True))
    return images.select("path", channel.alias("channel"), message_id.alias("message_id"), "length",
                         "content") \
        .join(referenced, "path", "left") \
        .withColumn("referenced", F.coalesce("referenced", F.lit(False)))


def detect_coins(df: DataFrame, text_col: str, symbols: DataFrame, out: str = "detected_coins",
                 key: list[str] | None = None) -> DataFrame:
    """Add the sorted distinct known symbols that are tokens of normalize_text(text).

    ``key`` names the columns that tell the rows of ``df`` apart (the text itself if left out).
    Only keys and tokens meet the symbols, and only the matches are grouped, so no text is copied.
    """
    key = key or [text_col]
    known = symbols.select("symbol").where("symbol IS NOT NULL").distinct()
    tokens = F.array_distinct(text_tokens(normalize_text(F.col(text_col))))
    hits = df.select(*[F.col(k).alias(f"_key_{k}") for k in key], F.explode(tokens).alias("symbol")) \
        .join(known, "symbol").groupBy(*[f"_key_{k}" for k in key]) \
        .agg(F.array_sort(F.collect_list("symbol")).alias(out))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key])
    return df.join(hits, same, "left") \
        .select(*df.columns, F.coalesce(F.col(out), F.array().cast("array<string>")).alias(out))


def build_silver(bronze: DataFrame, images: DataFrame, fragments: DataFrame,
                 symbols: DataFrame) -> DataFrame:
    """clean_text, ocr_text, merged_text, detected_coins and has_image per bronze message.

    Most messages have no image.  Each of them gets a path of its own that no file can have, so
    that the joins spread them over all tasks instead of sending every NULL to one.
    """
    ocr = merge_ocr_fragments(fragments).withColumnRenamed("image_path", "_ocr_path")
    files = images.select(F.col("path").alias("_file_path")).distinct()
    no_path = F.concat(F.lit("\0"), F.xxhash64("channel", "message_id").cast("string"))
    df = bronze.withColumn("_path", F.coalesce("image_path", no_path)) \
        .join(ocr, F.col("_path") == F.col("_ocr_path"), "left") \
        .join(files, F.col("_path") == F.col("_file_path"), "left")
    clean = F.coalesce(strip_text(F.col("raw_text")), F.lit(""))
    ocr_text = F.coalesce(F.col("ocr_text"), F.lit(""))
    df = df.select("channel", "message_id", "message_ts", clean.alias("clean_text"),
                   ocr_text.alias("ocr_text"), F.col("_file_path").isNotNull().alias("has_image"))
    merged = F.when(F.col("ocr_text") != "",
                    F.concat(F.col("clean_text"), F.lit("\n\n[IMAGE_TEXT]\n"), F.col("ocr_text"))) \
        .otherwise(F.col("clean_text"))
    df = df.withColumn("merged_text", merged)
    df = detect_coins(df, "merged_text", symbols, key=["channel", "message_id"])
    return df.select(*schemas.SILVER.fieldNames())


def write_silver(spark, path: str, silver: DataFrame) -> DataFrame:
    """Insert only keys the silver table lacks; stored rows never change."""
    return insert_if_absent(spark, path, silver, ["channel", "message_id"], schemas.SILVER,
                            time_col="message_ts")


def new_messages(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze keys that silver does not hold yet (keys compare exactly)."""
    return bronze.join(silver.select("channel", "message_id"), ["channel", "message_id"], "left_anti") \
        .select("channel", "message_id", "message_ts", "raw_text")


def explode_coins(silver: DataFrame) -> DataFrame:
    """One row per coin mention with its position; empty or NULL lists give none."""
    return silver.select("channel", "message_id", F.posexplode("detected_coins").alias("pos", "coin"),
                         F.date_trunc("hour", "message_ts").alias("hour_ts")) \
        .select("channel", "message_id", F.col("pos").cast("int"), "coin", "hour_ts")


def coin_universe(silver: DataFrame, candles: DataFrame) -> DataFrame:
    """Distinct upper-cased mentioned coins, messages naming each, and whether candles exist."""
    mentions = silver.select("channel", "message_id",
                             F.explode(F.array_distinct(F.transform("detected_coins", F.upper))).alias("coin"))
    counts = mentions.groupBy("coin").agg(F.count(F.lit(1)).alias("messages"))
    bases = candles.select(F.upper(F.substring_index("pair", "/", 1)).alias("coin")).distinct() \
        .withColumn("has_candles", F.lit(True))
    return counts.join(bases, "coin", "left") \
        .select("coin", "messages", F.coalesce("has_candles", F.lit(False)).alias("has_candles"))
