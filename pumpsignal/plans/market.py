"""Candles to hourly bars, returns, market features and the hourly market gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsignal import schemas
from pumpsignal.constants import EXCHANGE_PRIORITY
from pumpsignal.functions.scores import hl_range, log_return, simple_return
from pumpsignal.operators.keyed import create_if_absent, high_water_marks, read_table, upsert

BAR_KEY = ["coin", "exchange", "hour_ts"]


def _series():
    return Window.partitionBy("coin", "exchange").orderBy("hour_ts")


def _group():
    return Window.partitionBy("coin", "exchange")


def _pair_parts() -> list:
    """Upper-cased coin and quote of a pair such as BTC/USDT; without a slash all is coin."""
    slash = F.instr("pair", "/")
    coin = F.when(slash > 0, F.expr("substring(pair, 1, instr(pair, '/') - 1)")).otherwise(F.col("pair"))
    quote = F.when(slash > 0, F.expr("substring(pair, instr(pair, '/') + 1)"))
    return [F.upper(coin).alias("coin"), F.upper(quote).alias("quote")]


def listings(raw: DataFrame) -> DataFrame:
    """Which coins each exchange has candles for, and against which quote."""
    return raw.select("pair", "exchange").distinct().select(*_pair_parts(), "exchange")


def ingest_candles(raw: DataFrame) -> DataFrame:
    """Typed candles tagged with coin, quote and exchange; page overlaps collapse to one row.

    For each price and the volume the row keeps the largest non-NULL value
    among its copies.  Copies are combined map-side before the shuffle.
    """
    agg = raw.groupBy("pair", "exchange", "ts_ms").agg(
        *[F.max(c).alias(c) for c in ["open", "high", "low", "close", "volume"]])
    return agg.select(*_pair_parts(), "exchange",
                      F.timestamp_millis("ts_ms").alias("ts"), "open", "high", "low", "close", "volume")


def write_candles(candles: DataFrame, path: str) -> None:
    """Candle table partitioned by coin and exchange, so per-coin reads prune files.

    Each task gets neighbouring series, or a stretch of time of a large one.  Files then
    number about the tasks plus the series, and Spark sizes the tasks by the data.
    """
    candles.repartitionByRange("coin", "exchange", "ts").write.mode("overwrite").partitionBy("coin", "exchange").parquet(path)


def candle_lookback(candles: DataFrame, now: str, days: int = 60) -> DataFrame:
    """Candles with now - lookback <= ts <= now (both inclusive).

    On landed candles the bounds are compared with ``ts_ms`` itself; they fold
    to constants, so the range reaches the Parquet scan as pushed filters and
    row groups outside it are skipped.  Typed candles are compared on ``ts``.
    """
    end = F.to_timestamp(F.lit(now))
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    if "ts_ms" in candles.columns:
        return candles.filter((F.col("ts_ms") >= F.unix_millis(start)) & (F.col("ts_ms") <= F.unix_millis(end)))
    return candles.filter((F.col("ts") >= start) & (F.col("ts") <= end))


def select_exchange(candles: DataFrame, coins: DataFrame, listed: DataFrame,
                    priority: list[str] = EXCHANGE_PRIORITY) -> DataFrame:
    """USDT candles of each mentioned coin from the first exchange by priority that has any.

    The exchange is chosen from the short table ``listed`` (see ``listings``), not from the candles.
    """
    rank = F.create_map(*[x for i, e in enumerate(priority) for x in (F.lit(e), F.lit(i))])
    usdt = listed.filter((F.col("quote") == "USDT") & F.col("exchange").isin(priority)) \
        .join(coins.select("coin").distinct(), "coin", "left_semi")
    chosen = usdt.groupBy("coin").agg(F.min(F.element_at(rank, F.col("exchange"))).alias("_p")) \
        .select("coin", F.element_at(F.array(*[F.lit(e) for e in priority]), F.col("_p") + 1).alias("exchange"))
    return candles.filter(F.col("quote") == "USDT").join(chosen, ["coin", "exchange"], "left_semi") \
        .select("coin", "exchange", "ts", "open", "high", "low", "close", "volume")


def hourly_bars(candles: DataFrame) -> DataFrame:
    """First open, highest high, lowest low, last close and summed volume per coin-exchange-hour."""
    clean = candles.filter(F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull()
                           & F.col("close").isNotNull() & F.col("volume").isNotNull())
    return clean.groupBy("coin", "exchange", F.date_trunc("hour", "ts").alias("hour_ts")).agg(
        F.min_by("open", "ts").alias("open_first"), F.max("high").alias("high_max"),
        F.min("low").alias("low_min"), F.max_by("close", "ts").alias("close_last"),
        F.sum("volume").alias("volume_sum"))


def archive_bars(archived: DataFrame) -> DataFrame:
    """Hourly bars of archived USDT candles from the known exchanges, repeated rows counted once; coin names keep their case."""
    rows = archived.where(F.col("pair").endswith("/USDT") & F.col("exchange").isin(EXCHANGE_PRIORITY)).distinct()
    return hourly_bars(rows.select(F.expr("left(pair, length(pair) - 5)").alias("coin"), "exchange",
                                   F.timestamp_millis("ts_ms").alias("ts"), "open", "high", "low", "close", "volume"))


def archive_of_choice(bars: DataFrame, archive: DataFrame, priority: list[str] = EXCHANGE_PRIORITY) -> DataFrame:
    """The archive bars that belong to the history of each coin: those of one exchange.

    A coin with minute-built ``bars`` stays on their exchange; any other takes the first by priority that has bars.
    """
    rank = F.array_position(F.array(*map(F.lit, priority)), F.col("exchange"))
    chosen = archive.groupBy("coin").agg(F.min_by("exchange", rank).alias("_first")) \
        .join(bars.select("coin", F.col("exchange").alias("_traded")).distinct(), "coin", "left") \
        .select("coin", F.coalesce("_traded", "_first").alias("exchange"))
    return archive.join(chosen, ["coin", "exchange"], "left_semi")


def with_archive(bars: DataFrame, archive: DataFrame) -> DataFrame:
    """Minute-built bars (source 'minute') and the archive bars of coin-hours that they lack ('archive')."""
    gaps = archive_of_choice(bars, archive).join(bars.select("coin", "hour_ts"), ["coin", "hour_ts"], "left_anti")
    return bars.withColumn("source", F.lit("minute")).unionByName(gaps.withColumn("source", F.lit("archive")))


def refetch_list(bars: DataFrame, archive: DataFrame, universe: DataFrame, newest_ms: int | None, days: int = 60) -> DataFrame:
    """Stretches of hours in which a mentioned coin was traded by the ``archive``, but has no minute-built bar.

    The last ``days`` up to ``newest_ms`` (epoch milliseconds) count.  A stretch ends at the next minute-built
    bar; hours without trades do not end it.
    """
    newest = F.timestamp_millis(F.lit(newest_ms).cast("bigint"))
    missing = archive_of_choice(bars, archive).join(universe.select("coin"), "coin", "left_semi") \
        .where((F.col("volume_sum") > 0) & F.col("hour_ts").between(newest - F.make_dt_interval(days=F.lit(days)), newest)) \
        .join(bars.select("coin", "hour_ts"), ["coin", "hour_ts"], "left_anti").select("coin", "hour_ts", "exchange", "volume_sum")
    both = missing.unionByName(bars.select("coin", "hour_ts"), allowMissingColumns=True)
    passed = F.count_if(F.col("exchange").isNull()).over(Window.partitionBy("coin").orderBy("hour_ts"))
    return both.withColumn("_passed", passed).where("exchange is not null").groupBy("coin", "exchange", "_passed") \
        .agg(F.min("hour_ts").alias("from_hour"), F.max("hour_ts").alias("to_hour"), F.count(F.lit(1)).alias("missing_hours"),
             F.sum("volume_sum").alias("missed_volume")).drop("_passed")


def bar_returns(bars: DataFrame) -> DataFrame:
    """Simple and log return against the previous bar of the coin-exchange (rows, not hours)."""
    prev = F.lag("close_last").over(_series())
    return bars.select(*BAR_KEY, simple_return(F.col("close_last"), prev).alias("return"),
                       log_return(F.col("close_last"), prev).alias("log_return"))


def market_features(bars: DataFrame) -> DataFrame:
    """log_return, hl_range, volume_z and market_stress per bar; incomplete rows dropped.

    volume_z uses the mean and sample deviation of the whole coin-exchange
    series, computed before any row is dropped; both windows share one sort.
    """
    prev = F.lag("close_last").over(_series())
    vz = (F.col("volume_sum") - F.avg("volume_sum").over(_group())) / \
        (F.stddev_samp("volume_sum").over(_group()) + F.lit(1e-6))
    df = bars.select(*BAR_KEY, log_return(F.col("close_last"), prev).alias("log_return"),
                     hl_range(F.col("high_max"), F.col("low_min"), F.col("close_last")).alias("hl_range"),
                     vz.alias("volume_z"))
    df = df.withColumn("market_stress", F.abs("hl_range") + F.abs("volume_z"))
    return df.na.drop(subset=["log_return", "hl_range", "volume_z", "market_stress"]) \
        .select(*schemas.MARKET_FEATURES_HOURLY.fieldNames())


def latest_rows(df: DataFrame, k: int = 5) -> DataFrame:
    """The k newest rows (hour_ts descending, then coin and exchange)."""
    return df.orderBy(F.col("hour_ts").desc(), "coin", "exchange").limit(k)


def write_market_features(spark, path: str, rows: DataFrame) -> DataFrame:
    create_if_absent(spark, path, schemas.MARKET_FEATURES_HOURLY)
    return upsert(spark, path, rows, BAR_KEY, schemas.MARKET_FEATURES_HOURLY)


def refresh_market_features(spark, path: str, bars: DataFrame) -> DataFrame:
    """Extend the feature table after each coin-exchange's latest stored hour.

    Features are computed over the key's whole bar history, then only bars
    after the marker are kept; stored rows are not touched.
    """
    stored = create_if_absent(spark, path, schemas.MARKET_FEATURES_HOURLY)
    marks = high_water_marks(stored, ["coin", "exchange"])
    fresh = market_features(bars).join(marks, ["coin", "exchange"], "left") \
        .filter(F.col("last_hour").isNull() | (F.col("hour_ts") > F.col("last_hour"))).drop("last_hour")
    upsert(spark, path, fresh, BAR_KEY, schemas.MARKET_FEATURES_HOURLY)
    return read_table(spark, path, schemas.MARKET_FEATURES_HOURLY)


def market_base(bars: DataFrame, buckets: DataFrame) -> DataFrame:
    """Bars with zero-filled first returns, range, liquidity bucket and log volume (no score yet)."""
    prev = F.lag("close_last").over(_series())
    first = F.row_number().over(_series()) == 1
    df = bars.withColumn("return", F.when(first, F.lit(0.0)).otherwise(simple_return(F.col("close_last"), prev))) \
        .withColumn("log_return", F.when(first, F.lit(0.0)).otherwise(log_return(F.col("close_last"), prev))) \
        .withColumn("hl_range", hl_range(F.col("high_max"), F.col("low_min"), F.col("close_last"))) \
        .withColumn("log_volume", F.log1p("volume_sum"))
    return df.join(buckets.select("coin", "liquidity_bucket"), "coin", "left")


def write_market_gold(spark, path: str, rows: DataFrame) -> DataFrame:
    create_if_absent(spark, path, schemas.MARKET_GOLD_HOURLY)
    return upsert(spark, path, rows, BAR_KEY, schemas.MARKET_GOLD_HOURLY)


def write_market_history(spark, path: str, rows: DataFrame) -> DataFrame:
    """Market gold rows with their source; a minute-built row that arrives later replaces the archive's."""
    create_if_absent(spark, path, schemas.MARKET_HISTORY)
    return upsert(spark, path, rows, ["coin", "hour_ts"], schemas.MARKET_HISTORY)
