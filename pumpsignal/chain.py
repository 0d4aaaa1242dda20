"""The pipeline's tables as one lazily built chain of DataFrames over a data folder.

Each property is a plan, not a result: nothing runs until a job writes or
returns it, and Catalyst prunes what a job does not use.  Options restrict the
inputs to what had been fetched or had happened before a cutoff, which is how
a stored table for an incremental refresh is produced.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsignal.functions.scores import stand_in_anomaly
from pumpsignal.plans import anomaly, fused, labels, market, risk, sequences, silver, social
from pumpsignal.sources import messages
from pumpsignal.sources.tables import Inputs


class Chain:
    def __init__(self, spark: SparkSession, base: str, fetched_before: str | None = None,
                 hours_before: str | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, base)
        self.fetched_before = fetched_before
        self.hours_before = hours_before

    def _before_hours(self, df: DataFrame) -> DataFrame:
        if self.hours_before is None:
            return df
        return df.filter(F.col("hour_ts") < F.to_timestamp(F.lit(self.hours_before)))

    # ------------------------------------------------------------ messages
    @cached_property
    def log(self) -> DataFrame:
        log = self.inputs.chat_messages
        if self.fetched_before is not None:
            log = log.filter(messages.parse_time(F.col("fetch_timestamp"))
                             < F.to_timestamp(F.lit(self.fetched_before)))
        return log

    @cached_property
    def bronze(self) -> DataFrame:
        return messages.bronze(self.log)

    @cached_property
    def silver(self) -> DataFrame:
        return silver.build_silver(self.bronze, self.inputs.image_files, self.inputs.ocr_fragments,
                                   self.inputs.coin_symbols)

    @cached_property
    def mentions(self) -> DataFrame:
        """The coins that each message names, written once: the candles to load and the social signals both depend on them."""
        return self.silver.select("channel", "message_id", "message_ts", "detected_coins").checkpoint()

    @cached_property
    def scored(self) -> DataFrame:
        return labels.score_messages(self.inputs.message_logits)

    @cached_property
    def parsed_labels(self) -> DataFrame:
        return labels.parse_label_responses(self.inputs.label_lines)[0]

    @cached_property
    def merged_labels(self) -> DataFrame:
        return labels.merge_label_results(self.parsed_labels, self.log)

    @cached_property
    def labelled_silver(self) -> DataFrame:
        return labels.attach_labels(self.silver, self.merged_labels, self.scored)

    @cached_property
    def social(self) -> DataFrame:
        return self._before_hours(social.social_hourly(labels.attach_labels(self.mentions, self.merged_labels, self.scored)))

    # ------------------------------------------------------------ market
    @cached_property
    def candles(self) -> DataFrame:
        return market.ingest_candles(self.inputs.candles)

    @cached_property
    def universe(self) -> DataFrame:
        """Mentioned coins, one row each."""
        return silver.coin_universe(self.mentions, self.inputs.candles)

    @cached_property
    def selected(self) -> DataFrame:
        return market.select_exchange(self.candles, self.universe, market.listings(self.inputs.candles))

    @cached_property
    def minute_bars(self) -> DataFrame:
        """Hourly bars made from minute candles."""
        return self._before_hours(market.hourly_bars(self.selected))

    @cached_property
    def bars(self) -> DataFrame:
        """The market history, written once: buckets, features, scores and the panel all read it."""
        return self.minute_bars.checkpoint()

    @cached_property
    def buckets(self) -> DataFrame:
        return anomaly.liquidity_buckets(self.bars)

    @cached_property
    def market_base(self) -> DataFrame:
        return market.market_base(self.bars, self.buckets)

    @cached_property
    def market_stand_in(self) -> DataFrame:
        """Market gold rows with the stand-in anomaly score in place of the forest's."""
        return self.market_base.withColumn("if_score", stand_in_anomaly(F.col("hl_range"), F.col("log_return")))

    @cached_property
    def scaler(self) -> DataFrame:
        return anomaly.scaler_params(self.market_base)

    @cached_property
    def scaled(self) -> DataFrame:
        return anomaly.scale_by_bucket(self.market_base, self.scaler)

    @cached_property
    def forest(self) -> DataFrame:
        return anomaly.fit_forest(self.scaled).checkpoint()

    @cached_property
    def market_gold(self) -> DataFrame:
        scores = anomaly.score_anomalies(self.scaled, self.forest)
        return self.market_base.join(scores, ["coin", "exchange", "hour_ts"], "left")

    # ------------------------------------------------------------ fused panel and risk
    @cached_property
    def fused(self) -> DataFrame:
        return fused.fused_panel(self.market_stand_in, self.social)

    @cached_property
    def panel(self) -> DataFrame:
        """The fused panel, written once for jobs that read it several times."""
        return self.fused.checkpoint()

    @cached_property
    def risk(self) -> DataFrame:
        """Scored from the market rows: the panel has the same rows and anomaly scores."""
        return risk.stand_in_risk(self.market_stand_in)

    @cached_property
    def hype(self) -> DataFrame:
        return fused.recent_hype(self.fused)

    @cached_property
    def boosted(self) -> DataFrame:
        return risk.hype_boost(self.risk, self.hype)

    @cached_property
    def robust(self) -> DataFrame:
        """The joined rows are written once, as they are read several times."""
        boosted = risk.hype_boost(risk.stand_in_risk(self.panel), fused.recent_hype(self.panel))
        return risk.robust_scores(risk.fusion_rows(self.panel, self.bars, boosted).checkpoint())

    @cached_property
    def pump(self) -> DataFrame:
        return risk.pump_risk(self.robust)

    # ------------------------------------------------------------ forecasting data
    @cached_property
    def sequences(self) -> DataFrame:
        return sequences.training_sequences(self.fused)

    @cached_property
    def targets(self) -> DataFrame:
        return sequences.horizon_targets(self.market_stand_in)

    @cached_property
    def split(self) -> DataFrame:
        return sequences.train_val_split(self.targets)


class HistoryChain(Chain):
    """The same tables over a longer market history: archived hourly candles fill the hours without minute candles."""

    @cached_property
    def bars(self) -> DataFrame:
        minute = self.minute_bars.checkpoint()
        return market.with_archive(minute, market.archive_bars(self.inputs.hour_candles)).checkpoint()
