"""The chat message log: typed bronze table, rejects, bag appends and JSON-lines output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpsignal import schemas
from pumpsignal.functions.text import is_one_json, strip_text


def parse_time(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; a time without offset is UTC; NULL when it does not parse or has no date."""
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(text))


def _landed_lines(spark, path: str) -> DataFrame:
    """Non-blank lines of landed files as ``row`` (the declared columns), ``damaged`` and ``file``."""
    schema = f"{schemas.CHAT_MESSAGES.toDDL()}, _damage STRING"
    lines = spark.read.text(path).where(strip_text(F.col("value")) != "")
    row = F.from_json("value", schema, {"columnNameOfCorruptRecord": "_damage"})
    return lines.select(row.alias("row"), F.input_file_name().alias("file"), is_one_json("value").alias("_whole")) \
        .select("row", "file", (F.col("row._damage").isNotNull() | ~F.col("_whole")).alias("damaged"))


def read_message_jsonl(spark, path: str, strict: bool = True) -> DataFrame:
    """Landed message files of JSON lines with the declared schema; blank lines are skipped.

    A damaged line (cut off, not JSON, more than one object, or a value of the wrong type) fails the
    strict reading; the lenient one leaves out that line alone.
    """
    lines = _landed_lines(spark, path)
    good = ~F.col("damaged")
    if strict:
        good = F.when(F.col("damaged"), F.raise_error(F.concat(F.lit("damaged line in "), F.col("file"))).cast("boolean")) \
            .otherwise(F.lit(True))
    return lines.where(good).select(*[f"row.{c}" for c in schemas.CHAT_MESSAGES.fieldNames()])


def skipped_lines(spark, path: str) -> DataFrame:
    """Lines that the lenient reading leaves out, counted by file; files without any are not listed."""
    return _landed_lines(spark, path).where("damaged").groupBy("file").agg(F.count(F.lit(1)).alias("skipped"))


def typed_messages(log: DataFrame) -> DataFrame:
    """Parse the two times of every log row; rows keep their other columns as landed."""
    return log.withColumn("message_ts", parse_time(F.col("date"))) \
        .withColumn("fetch_ts", parse_time(F.col("fetch_timestamp")))


def message_rejects(log: DataFrame) -> DataFrame:
    """Log rows whose date or fetch_timestamp does not parse, with the reason."""
    typed = typed_messages(log)
    reason = F.when(F.col("message_ts").isNull(), F.lit("unparsable date")) \
        .otherwise(F.lit("unparsable fetch_timestamp"))
    return typed.filter(F.col("message_ts").isNull() | F.col("fetch_ts").isNull()) \
        .select(*log.columns, reason.alias("reason"))


PAYLOAD = ["date", "fetch_timestamp", "message_ts", "fetch_ts", "text", "image_path", "from_id",
           "reply_to_msg_id", "views", "forwards"]


def latest_copies(log: DataFrame, first: bool = False) -> DataFrame:
    """One row per (channel, message_id): the latest fetch, or the earliest with ``first``.

    Ties go to the greatest views, then the greatest text, then the greatest of
    the remaining columns in table order (NULL lowest), so the pick never
    depends on file order.  A max
    over a struct is an ordinary aggregate, so copies are combined map-side
    before the shuffle and a hot channel costs no more than its row count.
    """
    typed = typed_messages(log).filter(F.col("message_ts").isNotNull() & F.col("fetch_ts").isNotNull())
    fetch = F.unix_micros(F.col("fetch_ts"))
    keyed = F.struct((-fetch if first else fetch).alias("_f"), F.col("views").alias("_v"),
                     F.col("text").alias("_t"), *[F.col(c) for c in PAYLOAD])
    best = typed.groupBy("channel", "message_id").agg(F.max(keyed).alias("_best"))
    return best.select("channel", "message_id", *[F.col(f"_best.{c}").alias(c) for c in PAYLOAD])


def bronze(log: DataFrame, first: bool = False) -> DataFrame:
    """Typed bronze messages: one row per key, the latest copy (or the first), times parsed."""
    best = latest_copies(log, first=first)
    return best.select("channel", "message_id", "message_ts", "fetch_ts",
                       F.col("text").alias("raw_text"), "image_path", "from_id", "reply_to_msg_id",
                       "views", "forwards")


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 JSON lines that keep NULL fields."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)
