"""Runnable jobs: each takes a SparkSession and a data folder and returns its table.

Jobs that maintain a table write it under the session's work folder (the
folder named by ``spark.checkpoint.dir``) and return what was written.  Jobs
with a cutoff build the stored state from what was known before the cutoff
and then apply the incremental step to all of the data.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsignal import schemas
from pumpsignal.chain import Chain, HistoryChain
from pumpsignal.constants import HEADS
from pumpsignal.functions import text as T
from pumpsignal.operators.keyed import create_if_absent, insert_if_absent, read_table, rewrite_rows, upsert
from pumpsignal.plans import (anomaly, classifier, coordination, drift, evaluate, forecast, fused, labels, market, outcomes,
                              reports, risk, sequences, silver, social, threads, tuning)
from pumpsignal.session import configure, lasting_folder, path_exists, run_folder
from pumpsignal.sources import csvio, messages

# Default parameters of the jobs that take a cutoff or a date range.
CUTOFF = "2024-06-01 00:00:00"
TIMELINE_START = "2024-05-15 00:00:00"
TIMELINE_END = "2024-06-15 23:00:00"
LOOKBACK_NOW = "2024-06-20 00:00:00"


def _chain(spark: SparkSession, base: str, **kw) -> Chain:
    return Chain(spark, base, **kw)


# ------------------------------------------------------------------ text functions

def _texts(spark, base) -> DataFrame:
    return _chain(spark, base).inputs.chat_messages.select("text").where("text IS NOT NULL").distinct()


def normalize_text(spark, base):
    return _texts(spark, base).select("text", T.normalize_text(F.col("text")).alias("normalized"))


def emoji_to_words(spark, base):
    return _texts(spark, base).select("text", T.emoji_to_words(F.col("text")).alias("replaced"))


def fold_to_ascii(spark, base):
    return _texts(spark, base).select("text", T.fold_to_ascii(F.col("text")).alias("folded"))


def strip_urls(spark, base):
    return _texts(spark, base).select("text", T.strip_urls(F.col("text")).alias("stripped"))


def merge_spaced_tickers(spark, base):
    return _texts(spark, base).select("text", T.merge_spaced_tickers(F.upper("text")).alias("merged"))


def split_pairs(spark, base):
    return _texts(spark, base).select("text", T.split_pairs(F.upper("text")).alias("split"))


def squash_whitespace(spark, base):
    return _texts(spark, base).select("text", T.squash_whitespace(F.col("text")).alias("squashed"))


def detect_coins(spark, base):
    c = _chain(spark, base)
    return silver.detect_coins(_texts(spark, base), "text", c.inputs.coin_symbols, out="coins")


# ------------------------------------------------------------------ messages and silver

def load_message_bronze(spark, base):
    """Typed bronze table (latest copy per key) and a rejects table for unparsable times."""
    c = _chain(spark, base)
    folder = run_folder(spark, "bronze")
    messages.message_rejects(c.log).write.parquet(f"{folder}/rejects")
    c.bronze.write.parquet(f"{folder}/telegram_bronze")
    return read_table(spark, f"{folder}/telegram_bronze", schemas.BRONZE)


def build_telegram_silver(spark, base):
    """Silver rows inserted for absent keys only."""
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'silver')}/telegram_silver"
    return silver.write_silver(spark, path, c.silver)


def merge_ocr_fragments(spark, base):
    return silver.merge_ocr_fragments(_chain(spark, base).inputs.ocr_fragments)


def scan_images(spark, base):
    c = _chain(spark, base)
    return silver.scan_images(c.inputs.image_files, c.inputs.chat_messages)


def new_messages(spark, base, cutoff: str = CUTOFF):
    """Bronze keys missing from a silver table built from messages fetched before the cutoff."""
    before = _chain(spark, base, fetched_before=cutoff)
    path = f"{run_folder(spark, 'silver')}/telegram_silver"
    stored = silver.write_silver(spark, path, before.silver)
    return silver.new_messages(_chain(spark, base).bronze, stored)


def append_message_log(spark, base, cutoff: str = CUTOFF):
    """The log before the cutoff, then the later batch appended as a bag without rewriting it."""
    log = _chain(spark, base).inputs.chat_messages
    early = F.coalesce(messages.parse_time(F.col("fetch_timestamp")) < F.to_timestamp(F.lit(cutoff)), F.lit(False))
    path = f"{run_folder(spark, 'log')}/chat_messages"
    log.filter(early).write.parquet(path)
    log.filter(~early).write.mode("append").parquet(path)
    return spark.read.schema(schemas.CHAT_MESSAGES).parquet(path)


def explode_coins(spark, base):
    return silver.explode_coins(_chain(spark, base).silver)


def thread_coins(spark, base):
    """Coins that replies inherit from their thread; the hourly social table with these mentions is written beside them."""
    c = _chain(spark, base)
    folder = run_folder(spark, "threads")
    replies = c.bronze.select("channel", "message_id", "reply_to_msg_id")
    messages_ = c.silver.select("channel", "message_id", "message_ts", "detected_coins").join(replies, ["channel", "message_id"])
    threads.inherited_coins(messages_.checkpoint()).write.parquet(f"{folder}/inherited")
    inherited = spark.read.parquet(f"{folder}/inherited")
    social.write_social_gold(spark, f"{folder}/social_gold_hourly",
                             social.social_hourly(threads.with_inherited(c.labelled_silver, inherited)))
    return inherited


def coin_universe(spark, base):
    return _chain(spark, base).universe


# ------------------------------------------------------------------ labels and scores

def score_messages(spark, base):
    """Class probabilities, top class and entropy as JSON lines keeping NULL fields; messages without go to a list."""
    c = _chain(spark, base)
    folder = run_folder(spark, "scores")
    messages.write_jsonl(c.scored, f"{folder}/message_scores")
    messages.write_jsonl(labels.unscored_messages(c.bronze, c.inputs.message_logits), f"{folder}/unscored_messages")
    return c.scored


def unscored_messages(spark, base):
    """The work list of the next scoring run."""
    c = _chain(spark, base)
    return labels.unscored_messages(c.bronze, c.inputs.message_logits)


def label_agreement(spark, base):
    c = _chain(spark, base)
    return labels.label_agreement(c.merged_labels, c.scored)


def score_summary(spark, base):
    return labels.score_summary(_chain(spark, base).scored)


def parse_label_responses(spark, base):
    c = _chain(spark, base)
    parsed, rejects = labels.parse_label_responses(c.inputs.label_lines)
    rejects.write.parquet(f"{run_folder(spark, 'labels')}/label_rejects")
    return parsed


def split_request_id(spark, base):
    return labels.split_request_ids(_chain(spark, base).inputs.label_lines)


def merge_label_results(spark, base):
    """Labels appended to the labelled table; keys already there are skipped on a rerun."""
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'labels')}/labelled"
    schema = labels_schema()
    insert_if_absent(spark, path, c.merged_labels, ["channel", "message_id"], schema, time_col=None)
    return read_table(spark, path, schema)


def labels_schema():
    from pyspark.sql import types as Ty
    return schemas.struct(("channel", Ty.StringType()), ("message_id", Ty.LongType()), ("label", Ty.StringType()),
                          ("reason", Ty.StringType()), ("text", Ty.StringType()), ("date", Ty.StringType()),
                          ("image_path", Ty.StringType()), ("matched", Ty.BooleanType()))


def remap_legacy_labels(spark, base):
    """Stored raw labels rewritten in place with the legacy label folded into hype_signal."""
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'labels')}/stored_labels"
    labels.stored_raw_labels(c.inputs.label_lines).write.parquet(path)
    remapped = labels.remap_legacy_labels(spark.read.parquet(path)).checkpoint()
    remapped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("custom_id", "label", "reason", "changed")


def label_request_batch(spark, base, model: str = labels.DEFAULT_MODEL, prompt: str = labels.DEFAULT_PROMPT):
    """Requests for unlabelled sampled messages, written as JSON lines with a progress summary."""
    c = _chain(spark, base)
    sample = labels.label_sample(c.inputs.chat_messages)
    labelled = c.merged_labels.select("channel", "message_id").checkpoint()
    requests = labels.label_requests(sample, labelled, model, prompt).checkpoint()
    folder = run_folder(spark, "label-requests")
    messages.write_jsonl(requests.select("custom_id", "method", "url", F.parse_json("body_json").alias("body")),
                         f"{folder}/requests")
    labels.label_progress(sample, labelled).write.parquet(f"{folder}/progress")
    return requests


def label_progress(spark, base):
    c = _chain(spark, base)
    return labels.label_progress(labels.label_sample(c.inputs.chat_messages), c.merged_labels)


def add_label_columns(spark, base):
    """Silver table altered in place to hold the five label columns; repeating it changes nothing."""
    c = _chain(spark, base)
    folder = run_folder(spark, "silver-labels")
    table = f"silver_{folder.rsplit('-', 1)[-1]}"
    c.silver.write.option("path", f"{folder}/telegram_silver").saveAsTable(table)
    for _ in range(2):
        present = set(spark.table(table).columns)
        missing = [f"{n} {t.simpleString()}" for n, t in schemas.LABEL_COLUMNS if n not in present]
        if missing:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")
    return spark.table(table).select("channel", "message_id", *[n for n, _ in schemas.LABEL_COLUMNS])


def attach_labels_silver(spark, base):
    """Silver rewritten by key with label columns filled from parsed labels and scores."""
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'silver')}/telegram_silver"
    silver.write_silver(spark, path, c.silver)
    stored = labels.add_label_columns(spark.read.parquet(path).drop("day"))
    filled = labels.attach_labels(stored, c.merged_labels, c.scored)
    rewrite_rows(path, filled, ["channel", "message_id"], "message_ts")
    return spark.read.parquet(path).select("channel", "message_id", "message_ts", "merged_text", "detected_coins",
                                           "has_image", "gpt_label", "gpt_reason", "bert_probs", "bert_entropy",
                                           "bert_label")


def _saved_classifier(spark, rows) -> str:
    """Fit on the labelled rows outside the held-out fifth, save the model and return its path."""
    path = f"{run_folder(spark, 'classifier')}/model"
    classifier.fit_classifier(rows.filter("message_id % 5 != 0")).write().save(path)
    return path


def _classifier_in_use(spark, base) -> PipelineModel:
    """The saved classifier of a data folder; it is only fitted if its labels or messages are new."""
    folder = lasting_folder(configure(spark), "classifier", [f"{base}/{name}.parquet" for name in ("chat_messages", "label_lines")])
    if not path_exists(spark, f"{folder}/saved/_SUCCESS"):
        rows = classifier.training_rows(_chain(spark, base).merged_labels).checkpoint()
        classifier.fit_classifier(rows.filter("message_id % 5 != 0")).write().overwrite().save(f"{folder}/model")
        spark.range(1).write.mode("overwrite").parquet(f"{folder}/saved")
    return PipelineModel.load(f"{folder}/model")


def fit_message_classifier(spark, base):
    """Held-out predictions of the classifier learnt from the labels; the model is saved."""
    rows = classifier.training_rows(_chain(spark, base).merged_labels).checkpoint()
    held = F.col("message_id") % 5 == 0
    model = PipelineModel.load(_saved_classifier(spark, rows))
    out = classifier.predict_logits(model, rows.filter(held))
    return out.select("channel", "message_id", "label", "predicted", "logits")


def classifier_holdout_accuracy(spark, base):
    return classifier.holdout_accuracy(fit_message_classifier(spark, base), _chain(spark, base).scored)


def score_message_text(spark, base, model_path: str | None = None):
    """Scores of every message from its text by a saved classifier, written like those of score_messages.

    Without ``model_path`` it is the data folder's own, which later calls find saved.
    """
    c = _chain(spark, base)
    model = PipelineModel.load(model_path) if model_path else _classifier_in_use(spark, base)
    scored = labels.score_messages(classifier.score_texts(model, c.bronze))
    messages.write_jsonl(scored, f"{run_folder(spark, 'scores')}/message_scores")
    return scored


def explain_messages(spark, base):
    return classifier.explain_messages(_classifier_in_use(spark, base), _chain(spark, base).silver)


def _social_hours(spark, base) -> DataFrame:
    named = _chain(spark, base).silver.where(F.size("detected_coins") > 0).checkpoint()
    return classifier.explain_hours(classifier.token_weights(_classifier_in_use(spark, base), named), named)


def explain_social_hours(spark, base):
    """The words behind each coin-hour's chat signal, also upserted as JSON into the explanation table."""
    folder = run_folder(spark, "explain")
    _social_hours(spark, base).write.parquet(f"{folder}/social_hours")
    hours = spark.read.parquet(f"{folder}/social_hours")
    rows = reports.text_json(hours)
    for name in ("if_explain", "lstm_explain", "fusion_explain"):
        rows = rows.withColumn(name, F.lit(None).cast("string"))
    risk.write_keyed(spark, f"{folder}/explain_gold", rows, schemas.EXPLAIN_GOLD)
    return hours


# ------------------------------------------------------------------ social signals

def social_gold_hourly(spark, base):
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'social')}/social_gold_hourly"
    return social.write_social_gold(spark, path, c.social)


def refresh_social_hourly(spark, base, cutoff: str = CUTOFF):
    before = _chain(spark, base, fetched_before=cutoff)
    path = f"{run_folder(spark, 'social')}/social_gold_hourly"
    social.write_social_gold(spark, path, before.social)
    return social.refresh_social(spark, path, _chain(spark, base).labelled_silver)


def export_social_csv(spark, base):
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'export')}/social_hourly_csv"
    csvio.export_social_csv(c.social, path)
    return csvio.read_export_lines(spark, path)


def read_hourly_csv(spark, base):
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'export')}/social_hourly_csv"
    csvio.export_social_csv(c.social, path)
    return csvio.read_hourly_csv(spark, path)


# ------------------------------------------------------------------ market

def ingest_candles(spark, base):
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'candles')}/candles"
    market.write_candles(c.candles, path)
    return spark.read.parquet(path).select(*schemas.CANDLE_TABLE.fieldNames())


def candle_lookback(spark, base, now: str = LOOKBACK_NOW, days: int = 60):
    c = _chain(spark, base)
    recent = market.candle_lookback(c.inputs.candles, now, days)
    return market.ingest_candles(recent).select("coin", "quote", "exchange", "ts", "close", "volume")


def select_exchange(spark, base):
    return _chain(spark, base).selected


def hourly_bars(spark, base):
    return _chain(spark, base).minute_bars


def candle_refetch_list(spark, base):
    c = _chain(spark, base)
    newest = c.inputs.candles.agg(F.max("ts_ms")).first()[0]
    return market.refetch_list(c.minute_bars.checkpoint(), market.archive_bars(c.inputs.hour_candles), c.universe, newest)


def bar_returns(spark, base):
    return market.bar_returns(_chain(spark, base).minute_bars)


def market_features_hourly(spark, base):
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'market')}/market_features_hourly"
    table = market.write_market_features(spark, path, market.market_features(c.minute_bars))
    market.latest_rows(table).show(5, truncate=False)
    return table


def latest_market_rows(spark, base):
    return market.latest_rows(market.market_features(_chain(spark, base).minute_bars))


def refresh_market_features(spark, base, cutoff: str = CUTOFF):
    stored = _chain(spark, base, hours_before=cutoff)
    path = f"{run_folder(spark, 'market')}/market_features_hourly"
    market.write_market_features(spark, path, market.market_features(stored.minute_bars))
    return market.refresh_market_features(spark, path, _chain(spark, base).minute_bars)


def liquidity_buckets(spark, base):
    return _chain(spark, base).buckets


def scale_by_bucket(spark, base):
    c = _chain(spark, base)
    c.scaler.write.parquet(f"{run_folder(spark, 'scaler')}/scaler")
    return c.scaled


def fit_anomaly_forest(spark, base):
    c = _chain(spark, base)
    folder = run_folder(spark, "forest")
    c.forest.write.parquet(f"{folder}/nodes")
    c.scaler.write.parquet(f"{folder}/scaler")
    return spark.read.parquet(f"{folder}/nodes")


def score_anomalies(spark, base):
    c = _chain(spark, base)
    return anomaly.score_anomalies(c.scaled, c.forest)


def explain_anomalies(spark, base):
    c = _chain(spark, base)
    return anomaly.explain_anomalies(c.scaled, c.forest)


def market_gold_hourly(spark, base):
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'market')}/market_gold_hourly"
    return market.write_market_gold(spark, path, c.market_gold)


def backfill_market_gold(spark, base):
    """Market gold over the archived months too; buckets, forest and scores are fitted over the whole history."""
    c = HistoryChain(spark, base)
    folder = run_folder(spark, "market-history")
    c.forest.write.parquet(f"{folder}/forest/nodes")
    c.scaler.write.parquet(f"{folder}/forest/scaler")
    return market.write_market_history(spark, f"{folder}/market_gold_history", c.market_gold)


# ------------------------------------------------------------------ outcomes

def pump_warning_lead(spark, base):
    """How early each known pump was warned of; a summary per signal is written beside it."""
    c = HistoryChain(spark, base)
    pumps = outcomes.pump_starts(c.inputs.pump_events)
    signals = outcomes.warning_signals(c.panel, c.robust).checkpoint()
    folder = run_folder(spark, "warnings")
    outcomes.warning_leads(signals, pumps).write.parquet(f"{folder}/leads")
    leads = spark.read.parquet(f"{folder}/leads")
    outcomes.warning_summary(leads, signals, pumps).write.parquet(f"{folder}/summary")
    return leads


def call_outcomes(spark, base):
    """Price moves around every coin call; a summary per channel is written beside them."""
    c = HistoryChain(spark, base)
    folder = run_folder(spark, "calls")
    outcomes.call_outcomes(c.labelled_silver, c.bars).write.parquet(f"{folder}/outcomes")
    calls = spark.read.parquet(f"{folder}/outcomes")
    outcomes.call_summary(calls).write.parquet(f"{folder}/channels")
    return calls


def coordinated_calls(spark, base):
    return coordination.coordinated_calls(coordination.burst_posts(_chain(spark, base).silver))


def channel_rings(spark, base):
    return coordination.channel_rings(coordination.burst_posts(_chain(spark, base).silver))


def price_pumps(spark, base):
    """Pumps found from price and volume alone; listed pumps that prices do not show are written beside them."""
    c = HistoryChain(spark, base)
    known = outcomes.pump_starts(c.inputs.pump_events)
    folder = run_folder(spark, "price-pumps")
    outcomes.price_pumps(c.bars).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    outcomes.doubtful_pumps(found, known).write.parquet(f"{folder}/doubtful")
    return outcomes.add_known(found, known)


def tune_fusion_weights(spark, base):
    """Hand-set and fitted weights of the pump probability with their losses; saved for ``risk.pump_risk``."""
    c = HistoryChain(spark, base)
    path = f"{run_folder(spark, 'fusion')}/weights"
    tuning.tune_weights(tuning.pump_targets(c.robust, outcomes.pump_starts(c.inputs.pump_events))).write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ fused panel

def feature_drift(spark, base):
    return drift.feature_drift(HistoryChain(spark, base).panel)


def join_market_social(spark, base):
    c = _chain(spark, base)
    return fused.join_market_social(c.minute_bars, c.social).select(
        "coin", "exchange", "hour_ts", "close_last", "hype_score", "coin_reveal_score", "entropy_mean",
        "msg_velocity", "total_msg_count", "has_social")


def quiet_hours(spark, base):
    c = _chain(spark, base)
    return fused.quiet_hours(fused.join_market_social(c.minute_bars, c.social))


def fused_gold(spark, base):
    c = _chain(spark, base)
    return fused.write_fused(spark, f"{run_folder(spark, 'fused')}/fused_gold", c.fused)


def refresh_fused(spark, base, cutoff: str = CUTOFF):
    before = _chain(spark, base, fetched_before=cutoff, hours_before=cutoff)
    full = _chain(spark, base)
    path = f"{run_folder(spark, 'fused')}/fused_gold"
    stored_market = full.market_stand_in.filter(F.col("hour_ts") < F.to_timestamp(F.lit(cutoff)))
    fused.write_fused(spark, path, fused.fused_panel(stored_market, before.social))
    return fused.refresh_fused(spark, path, full.market_stand_in, full.social)


def patch_late_social(spark, base, cutoff: str = CUTOFF):
    before = _chain(spark, base, fetched_before=cutoff)
    full = _chain(spark, base)
    path = f"{run_folder(spark, 'fused')}/fused_gold"
    stored = fused.write_fused(spark, path, fused.fused_panel(full.market_stand_in, before.social))
    patched = fused.patch_late_social(stored, full.social).checkpoint()
    matched = patched.filter("patched").select(*schemas.FUSED_GOLD.fieldNames())
    upsert(spark, path, matched, ["coin", "hour_ts"], schemas.FUSED_GOLD)
    return patched.select("hour_ts", "coin", "hype_score", "coin_reveal_score", "entropy_mean", "msg_velocity",
                          "social_pressure", "patched")


def recent_hype(spark, base):
    return _chain(spark, base).hype


# ------------------------------------------------------------------ sequences

def future_max(spark, base):
    return sequences.future_max(_chain(spark, base).fused)


def expanding_zscore(spark, base):
    return sequences.expanding_zscore(_chain(spark, base).fused)


def training_sequences(spark, base):
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'sequences')}/training_sequences"
    c.sequences.select("coin", "hour_ts", "x", "y").write.parquet(path)
    return spark.read.schema(schemas.SEQUENCES).parquet(path)


def horizon_targets(spark, base):
    return _chain(spark, base).targets


def dataset_audit(spark, base):
    return sequences.dataset_audit(_chain(spark, base).sequences)


def train_val_split(spark, base):
    return _chain(spark, base).split


def latest_sequence(spark, base):
    return sequences.latest_sequence(_chain(spark, base).fused)


def backtest_sequences(spark, base):
    c = _chain(spark, base)
    return sequences.backtest_sequences(c.fused, c.social)


def _fitted_heads(c: Chain):
    return forecast.fit_quantile_heads(c.spark, forecast.training_frame(c.sequences, c.targets, c.split))


def fit_quantile_heads(spark, base):
    weights, history = _fitted_heads(_chain(spark, base))
    folder = run_folder(spark, "heads")
    weights.write.parquet(f"{folder}/weights")
    history.write.parquet(f"{folder}/history")
    return spark.read.parquet(f"{folder}/weights")


def walk_forward_forecast(spark, base):
    """Forecast losses month by month on hours after the training data; the weights of each month are saved."""
    c = HistoryChain(spark, base)
    targets = sequences.horizon_targets(c.panel)
    scores, weights = forecast.walk_forward(spark, c.panel, sequences.training_sequences(c.panel), targets)
    weights.write.parquet(f"{run_folder(spark, 'walk-forward')}/weights")
    return scores


# ------------------------------------------------------------------ risk

def score_risk_history(spark, base):
    c = _chain(spark, base)
    return risk.store_risk(spark, f"{run_folder(spark, 'risk')}/risk_gold", c.risk)


def score_risk_fitted(spark, base):
    c = _chain(spark, base)
    weights, _ = _fitted_heads(c)
    scored = forecast.score_windows(sequences.history_windows(c.fused), weights)
    return risk.store_risk(spark, f"{run_folder(spark, 'risk')}/risk_gold", scored)


def score_risk_latest(spark, base, cutoff: str = CUTOFF):
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'risk')}/risk_gold"
    before = F.col("hour_ts") < F.to_timestamp(F.lit(cutoff))
    stored = risk.store_risk(spark, path, c.risk.filter(before))
    newest = sequences.latest_sequence(c.fused).select("coin", "hour_ts")
    latest = c.risk.join(newest, ["coin", "hour_ts"], "left_semi")
    fresh = risk.unscored(latest, stored).checkpoint()
    risk.store_risk(spark, path, fresh)
    return fresh.select(*schemas.RISK_GOLD.fieldNames())


def unscored_windows(spark, base, cutoff: str = CUTOFF):
    c = _chain(spark, base)
    path = f"{run_folder(spark, 'risk')}/risk_gold"
    stored = risk.store_risk(spark, path, c.risk.filter(F.col("hour_ts") < F.to_timestamp(F.lit(cutoff))))
    return risk.unscored(c.risk.select("coin", "hour_ts"), stored)


def hype_boost(spark, base):
    return _chain(spark, base).boosted


def linear_fusion(spark, base):
    c = _chain(spark, base)
    rows = risk.linear_fusion(c.boosted, c.fused)
    return risk.write_keyed(spark, f"{run_folder(spark, 'fusion')}/fusion_gold", rows, schemas.FUSION_GOLD)


def robust_z(spark, base):
    return _chain(spark, base).robust


def pump_risk(spark, base):
    c = _chain(spark, base)
    return risk.write_keyed(spark, f"{run_folder(spark, 'pump')}/pump_risk_gold", c.pump, schemas.PUMP_RISK_GOLD)


def fusion_contributions(spark, base):
    return risk.fusion_contributions(_chain(spark, base).pump)


# ------------------------------------------------------------------ explanations and reports

def _explained_risk(c: Chain) -> DataFrame:
    weights, _ = _fitted_heads(c)
    return forecast.explain_risk(sequences.latest_sequence(c.fused), weights)


def explain_risk(spark, base):
    return _explained_risk(_chain(spark, base))


def _importance(c: Chain) -> DataFrame:
    return forecast.feature_importance(_explained_risk(c))


def feature_importance(spark, base):
    imp = _importance(_chain(spark, base)).checkpoint()
    path = f"{run_folder(spark, 'explain')}/lstm_explain_gold"
    rows = forecast.importance_json(imp)
    create_if_absent(spark, path, schemas.LSTM_EXPLAIN_GOLD)
    upsert(spark, path, rows, ["coin", "hour_ts"], schemas.LSTM_EXPLAIN_GOLD)
    return imp


def latest_explanation(spark, base):
    return forecast.latest_explanation(_importance(_chain(spark, base)).checkpoint())


def store_explanations(spark, base):
    c = _chain(spark, base)
    anomaly_weights = anomaly.explain_anomalies(c.scaled, c.forest)
    rows = reports.explanation_rows(reports.text_json(_social_hours(spark, base)), anomaly_weights, _importance(c),
                                    risk.fusion_contributions(c.pump))
    folder = run_folder(spark, "explain")
    return reports.store_explanations(spark, f"{folder}/explain_gold", f"{folder}/lstm_explain_gold", rows)


def _scored(c: Chain) -> DataFrame:
    return evaluate.scored_windows(c.targets, c.risk, c.split)


def pinball_loss(spark, base):
    return evaluate.pinball_loss(_scored(_chain(spark, base)))


def quantile_coverage(spark, base):
    return evaluate.quantile_coverage(_scored(_chain(spark, base)))


def extreme_recall(spark, base):
    return evaluate.extreme_recall(_scored(_chain(spark, base)))


def rank_consistency(spark, base):
    return evaluate.rank_consistency(_scored(_chain(spark, base)))


def forecast_bands(spark, base):
    return evaluate.forecast_bands(_scored(_chain(spark, base)))


def _timeline(c: Chain) -> DataFrame:
    windows = sequences.backtest_sequences(c.fused, c.social)
    return evaluate.backtest_timeline(c.fused, c.risk, windows)


def backtest_timeline(spark, base, start: str = TIMELINE_START, end: str = TIMELINE_END):
    return evaluate.filter_time_range(_timeline(_chain(spark, base)), start, end)


def alert_thresholds(spark, base):
    return evaluate.alert_thresholds(_timeline(_chain(spark, base)))


def anomaly_alerts(spark, base):
    """Alert episodes, stored by coin and first hour, so that a rerun over a stored table adds none twice."""
    timeline = _timeline(_chain(spark, base)).checkpoint()
    alerts = evaluate.anomaly_alerts(timeline, evaluate.alert_thresholds(timeline))
    folder = lasting_folder(configure(spark), "alerts", [f"{base}/{name}.parquet" for name in schemas.INPUTS])
    return insert_if_absent(spark, f"{folder}/anomaly_alerts", alerts, ["coin", "hour_ts"],
                            schemas.ANOMALY_ALERTS, "hour_ts")


def risk_series(spark, base):
    """Boosted risk of the coins listed in the symbol table."""
    c = _chain(spark, base)
    return reports.risk_series(c.boosted, c.inputs.coin_symbols.select(F.col("symbol").alias("coin")))


def risk_asof_anomaly(spark, base):
    c = _chain(spark, base)
    return reports.risk_asof_anomaly(c.boosted, c.fused)


def high_water_marks(spark, base):
    c = _chain(spark, base)
    return reports.high_water_marks(c.social, c.minute_bars).select("layer", "coin", "exchange", "last_hour")


def gold_table_inventory(spark, base):
    """Create the gold tables if absent, fill each from those before it, and list their columns with missing values."""
    c = _chain(spark, base)
    folder = run_folder(spark, "gold")
    for name, schema in schemas.GOLD_TABLES.items():
        create_if_absent(spark, f"{folder}/{name}", schema)

    def fill(name: str, rows: DataFrame) -> DataFrame:
        key = market.BAR_KEY if name == "market_gold_hourly" else ["coin", "hour_ts"]
        return upsert(spark, f"{folder}/{name}", rows, key, schemas.GOLD_TABLES[name])

    social_rows = fill("social_gold_hourly", c.social)
    fill("market_gold_hourly", c.market_gold)
    panel = fill("fused_gold", fused.fused_panel(c.market_stand_in, social_rows))
    boosted = risk.hype_boost(fill("risk_gold", risk.stand_in_risk(panel)), fused.recent_hype(panel))
    fill("fusion_gold", risk.linear_fusion(boosted, panel))
    fill("pump_risk_gold", risk.pump_risk(risk.robust_scores(risk.fusion_rows(panel, c.bars, boosted).checkpoint())))
    return reports.table_inventory({name: read_table(spark, f"{folder}/{name}", schema)
                                    for name, schema in schemas.GOLD_TABLES.items()})


def layer_counts(spark, base):
    c = _chain(spark, base)
    return reports.layer_counts({"bronze": c.bronze, "silver": c.silver, "social_gold_hourly": c.social,
                                 "candles": c.candles, "market_hourly": c.bars,
                                 "market_features": market.market_features(c.bars), "fused": c.fused})


def end_to_end_refresh(spark, base):
    """The whole chain; a call after a stop goes on where it stopped, as long as the inputs are the same."""
    from pumpsignal.plans.pipeline import run_pipeline
    return run_pipeline(spark, base, lasting_folder(configure(spark), "refresh", [f"{base}/{name}.parquet" for name in schemas.INPUTS]))
