"""What came of it: which pumps do prices show, were known ones warned of in time, and what followed coin calls?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpsignal.functions.scores import pump_logit
from pumpsignal.operators.ordering import exact_quantiles

WARNING_HOURS = 6
# A signal warns above this quantile of its own history.
WARNING_QUANTILES = {"pump_risk": 0.95, "anomaly": 0.99}


def _hours_off(hour: Column, hours: Column) -> Column:
    return hour + F.make_dt_interval(hours=hours)


def pump_starts(events: DataFrame) -> DataFrame:
    """Distinct (coin, start_hour) of the known pumps; entries without coin or time are left out."""
    return events.where("coin is not null and started_at is not null") \
        .select(F.upper("coin").alias("coin"), F.date_trunc("hour", "started_at").alias("start_hour")).distinct()


def warning_signals(panel: DataFrame, robust: DataFrame) -> DataFrame:
    """Pump logit and anomaly score per coin-hour, and whether each lies above the coin's warning line."""
    risk = robust.select("coin", "hour_ts", F.lit("pump_risk").alias("signal"),
                         pump_logit(F.col("z_lstm"), F.col("z_if"), F.col("z_social")).alias("value"))
    values = risk.unionByName(panel.select("coin", "hour_ts", F.lit("anomaly").alias("signal"), F.col("if_score").alias("value")))
    lines = values.groupBy("coin", "signal").agg(F.percentile("value", list(WARNING_QUANTILES.values())).alias("_lines"))
    own = F.array_position(F.array(*map(F.lit, WARNING_QUANTILES)), F.col("signal")).cast("int")
    return values.join(lines, ["coin", "signal"]) \
        .select("coin", "hour_ts", "signal", "value",
                F.coalesce(F.col("value") - F.element_at("_lines", own) > 1e-6, F.lit(False)).alias("warns"))


def hours_before(pumps: DataFrame) -> DataFrame:
    """The hours in which a warning of each pump counts, with their distance to its start."""
    return pumps.select("coin", "start_hour", F.explode(F.sequence(F.lit(1), F.lit(WARNING_HOURS))).alias("lead")) \
        .withColumn("hour_ts", _hours_off(F.col("start_hour"), -F.col("lead")))


def warning_leads(signals: DataFrame, pumps: DataFrame) -> DataFrame:
    """Per pump and signal, the distance of the earliest warning in the six hours before it, or why there is none."""
    wanted = hours_before(pumps).select("*", F.explode(F.array(*map(F.lit, WARNING_QUANTILES))).alias("signal"))
    found = wanted.join(signals, ["coin", "hour_ts", "signal"], "left").groupBy("coin", "start_hour", "signal") \
        .agg(F.max(F.when(F.col("warns"), F.col("lead"))).alias("lead_hours"), F.count("value").alias("_values"))
    outcome = F.when(F.col("lead_hours").isNotNull(), "warned").when(F.col("_values") > 0, "missed").otherwise("not covered")
    return found.select("coin", "start_hour", "signal", outcome.alias("outcome"), "lead_hours")


def warning_summary(leads: DataFrame, signals: DataFrame, pumps: DataFrame) -> DataFrame:
    """Per signal: pumps by outcome, the median lead, and the share of warning hours that no pump follows in time."""
    pumped = hours_before(pumps).select("coin", "hour_ts", F.lit(1).alias("_pumped")).distinct()
    idle = signals.where("warns").join(pumped, ["coin", "hour_ts"], "left").groupBy("signal") \
        .agg(F.avg(F.col("_pumped").isNull().cast("double")).alias("idle_warning_share"))
    counts = [F.count_if(F.col("outcome") == o).alias(o.replace(" ", "_")) for o in ("warned", "missed", "not covered")]
    return leads.groupBy("signal").agg(*counts, F.median("lead_hours").alias("median_lead")).join(idle, "signal", "left")


def call_outcomes(labelled_silver: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per coin that a coin-reveal message names, with the price moves around its hour H.

    ``base`` is the close before H.  All hours are clock hours, so a missing bar gives NULL
    and never the next bar's price.  The hours wanted meet the bars by coin and hour, which
    spreads a much-called coin over all tasks.
    """
    calls = labelled_silver.where("bert_label = 'coin_reveal'") \
        .select("channel", "message_id", F.explode("detected_coins").alias("coin"), "message_ts",
                F.date_trunc("hour", "message_ts").alias("_hour")).checkpoint()
    wanted = calls.select("coin", "_hour").distinct() \
        .select("*", F.explode(F.array(*[F.lit(h) for h in (-7, -1, *range(6))])).alias("_off"))
    prices = bars.select("coin", F.col("hour_ts").alias("_at"), "close_last", "high_max")
    found = wanted.withColumn("_at", _hours_off(F.col("_hour"), F.col("_off"))).join(prices, ["coin", "_at"])

    def close(off: int) -> Column:
        return F.max(F.when(F.col("_off") == off, F.col("close_last")))

    base = F.col("base")
    priced = found.groupBy("coin", "_hour").agg(
        close(-1).alias("base"), close(-7).alias("_before"), *[close(h - 1).alias(f"_close_{h}h") for h in (1, 3, 6)],
        F.max(F.when(F.col("_off") >= 0, F.col("high_max"))).alias("_peak"))
    moves = priced.select("coin", "_hour", "base", (F.try_divide(base, F.col("_before")) - 1).alias("run_up"),
                          *[(F.try_divide(F.col(f"_close_{h}h"), base) - 1).alias(f"change_{h}h") for h in (1, 3, 6)],
                          (F.try_divide(F.col("_peak"), base) - 1).alias("peak_6h"))
    return calls.join(moves, ["coin", "_hour"], "left") \
        .select("channel", "message_id", "coin", "message_ts", *moves.columns[2:])


def call_summary(outcomes: DataFrame) -> DataFrame:
    """Per channel: calls with a price, and the medians of the move before them and of the peak after them."""
    out = outcomes.groupBy("channel").agg(F.count("base").alias("priced_calls"))
    for column in ("run_up", "peak_6h"):
        median = exact_quantiles(outcomes, ["channel"], column, {f"median_{column}": 0.5}, ["message_id", "coin"])
        out = out.join(median, "channel", "left")
    return out


def price_pumps(bars: DataFrame) -> DataFrame:
    """Pumps that price and volume show by themselves: coin, start_hour, end_hour, base, rise.

    A bar spikes when its high and its volume stand out from the coin's bars of the 12 clock hours
    before it, so later bars never change the answer.  Spikes up to six hours apart are one pump.
    """
    hour = F.unix_seconds("hour_ts")
    before = Window.partitionBy("coin").orderBy(hour).rangeBetween(-12 * 3600, -1)
    spikes = bars.select("coin", "hour_ts", "high_max", "volume_sum", F.count(F.lit(1)).over(before).alias("_bars"),
                         F.avg("close_last").over(before).alias("_close"), F.avg("volume_sum").over(before).alias("_volume")) \
        .where((F.col("_bars") >= 6) & (F.col("high_max") > 1.1 * F.col("_close")) & (F.col("volume_sum") > 2 * F.col("_volume")))
    order = Window.partitionBy("coin").orderBy("hour_ts")
    first = F.coalesce(hour - F.lag(hour).over(order) > 6 * 3600, F.lit(True))
    return spikes.withColumn("_first", first.cast("int")).withColumn("_pump", F.sum("_first").over(order)).groupBy("coin", "_pump") \
        .agg(F.min("hour_ts").alias("start_hour"), F.max("hour_ts").alias("end_hour"), F.min_by("_close", "hour_ts").alias("base"),
             F.max("high_max").alias("_peak")) \
        .select("coin", "start_hour", "end_hour", "base", (F.try_divide("_peak", "base") - 1).alias("rise"))


def _listed_as(listed: DataFrame, found: DataFrame) -> Column:
    """A listed pump is the found one if it starts within the six hours before it or while it lasts."""
    return (listed["coin"] == found["coin"]) & (listed["listed_hour"] >= _hours_off(found["start_hour"], F.lit(-6))) \
        & (listed["listed_hour"] <= found["end_hour"])


def add_known(found: DataFrame, pumps: DataFrame) -> DataFrame:
    """``found`` price pumps with ``known``: whether the list of pumps has them."""
    listed = pumps.select("coin", F.col("start_hour").alias("listed_hour"))
    known = found.join(listed, _listed_as(listed, found), "left_semi").select("coin", "start_hour", F.lit(True).alias("known"))
    return found.join(known, ["coin", "start_hour"], "left").select(*found.columns, F.coalesce("known", F.lit(False)).alias("known"))


def doubtful_pumps(found: DataFrame, pumps: DataFrame) -> DataFrame:
    """Listed pumps (coin, listed_hour) that no price pump matches."""
    listed = pumps.select("coin", F.col("start_hour").alias("listed_hour"))
    return listed.join(found, _listed_as(listed, found), "left_anti")
