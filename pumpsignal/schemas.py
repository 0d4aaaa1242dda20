"""Declared schemas of the input and gold tables; nothing is inferred."""

from pyspark.sql import types as T

_S, _L, _D, _TS, _I, _B = (T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(),
                           T.IntegerType(), T.BooleanType())


def struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CHAT_MESSAGES = struct(("channel", _S), ("message_id", _L), ("date", _S), ("fetch_timestamp", _S),
                       ("from_id", _L), ("text", _S), ("reply_to_msg_id", _L), ("views", _L),
                       ("forwards", _L), ("image_path", _S))
CANDLES = struct(("pair", _S), ("exchange", _S), ("ts_ms", _L), ("open", _D), ("high", _D),
                 ("low", _D), ("close", _D), ("volume", _D))
MESSAGE_LOGITS = struct(("channel", _S), ("message_id", _L), ("logits", T.ArrayType(_D)),
                        ("scored_at", _TS))
LABEL_LINES = struct(("line_id", _L), ("batch_id", _S), ("line", _S))
IMAGE_FILES = struct(("path", _S), ("modification_time", _TS), ("length", _L),
                     ("content", T.BinaryType()))
OCR_FRAGMENTS = struct(("image_path", _S), ("engine", _S), ("pos", _I), ("text", _S))
COIN_SYMBOLS = struct(("symbol", _S), ("name", _S), ("listed_at", _TS))

PUMP_EVENTS = struct(("event_id", _L), ("coin", _S), ("started_at", _TS), ("source", _S))

INPUTS = {
    "chat_messages": CHAT_MESSAGES,
    "candles": CANDLES,
    "message_logits": MESSAGE_LOGITS,
    "label_lines": LABEL_LINES,
    "image_files": IMAGE_FILES,
    "ocr_fragments": OCR_FRAGMENTS,
    "coin_symbols": COIN_SYMBOLS,
}
# Archived hourly candles and known pumps, which only the jobs over the long history read.
HISTORY_INPUTS = {"hour_candles": CANDLES, "pump_events": PUMP_EVENTS}

BRONZE = struct(("channel", _S), ("message_id", _L), ("message_ts", _TS), ("fetch_ts", _TS),
                ("raw_text", _S), ("image_path", _S), ("from_id", _L), ("reply_to_msg_id", _L),
                ("views", _L), ("forwards", _L))
SILVER = struct(("channel", _S), ("message_id", _L), ("message_ts", _TS), ("clean_text", _S),
                ("ocr_text", _S), ("merged_text", _S), ("detected_coins", T.ArrayType(_S)),
                ("has_image", _B))
LABEL_COLUMNS = [("gpt_label", _S), ("gpt_reason", _S), ("bert_probs", _S), ("bert_entropy", _D),
                 ("bert_label", _S)]
SOCIAL_GOLD_HOURLY = struct(("hour_ts", _TS), ("coin", _S), ("hype_score", _D),
                            ("coin_reveal_score", _D), ("outcome_score", _D), ("noise_score", _D),
                            ("entropy_mean", _D), ("total_msg_count", _L), ("msg_velocity", _D))
CANDLE_TABLE = struct(("coin", _S), ("quote", _S), ("exchange", _S), ("ts", _TS), ("open", _D),
                      ("high", _D), ("low", _D), ("close", _D), ("volume", _D))
MARKET_FEATURES_HOURLY = struct(("coin", _S), ("exchange", _S), ("hour_ts", _TS), ("log_return", _D),
                                ("hl_range", _D), ("volume_z", _D), ("market_stress", _D))
MARKET_GOLD_HOURLY = struct(("hour_ts", _TS), ("coin", _S), ("exchange", _S), ("open_first", _D),
                            ("high_max", _D), ("low_min", _D), ("close_last", _D), ("volume_sum", _D),
                            ("return", _D), ("log_return", _D), ("hl_range", _D),
                            ("liquidity_bucket", _S), ("log_volume", _D), ("if_score", _D))
MARKET_HISTORY = T.StructType(MARKET_GOLD_HOURLY.fields + [T.StructField("source", _S)])
FUSED_GOLD = struct(("hour_ts", _TS), ("coin", _S), ("hype_score", _D), ("coin_reveal_score", _D),
                    ("entropy_mean", _D), ("msg_velocity", _D), ("social_pressure", _D),
                    ("return", _D), ("log_return", _D), ("hl_range", _D), ("market_stress", _D),
                    ("if_score", _D), ("if_score_lag1", _D), ("if_score_lag3", _D))
RISK_GOLD = struct(("hour_ts", _TS), ("coin", _S), ("q50_1h", _D), ("q50_3h", _D), ("q50_6h", _D),
                   ("q90_1h", _D), ("q90_3h", _D), ("q90_6h", _D), ("created_at", _TS))
FUSION_GOLD = struct(("hour_ts", _TS), ("coin", _S), ("q90_3h", _D), ("if_score", _D),
                     ("social_pressure", _D), ("fusion_risk", _D))
PUMP_RISK_GOLD = struct(("hour_ts", _TS), ("coin", _S), ("pump_probability", _D), ("z_lstm", _D),
                        ("z_if", _D), ("z_social", _D))
EXPLAIN_GOLD = struct(("hour_ts", _TS), ("coin", _S), ("bert_explain", _S), ("if_explain", _S),
                      ("lstm_explain", _S), ("fusion_explain", _S))
LSTM_EXPLAIN_GOLD = struct(("hour_ts", _TS), ("coin", _S), ("feature_importance", _S))
SEQUENCES = struct(("coin", _S), ("hour_ts", _TS), ("x", T.ArrayType(T.ArrayType(T.FloatType()))),
                   ("y", T.FloatType()))
ANOMALY_ALERTS = struct(("coin", _S), ("hour_ts", _TS), ("end_ts", _TS), ("alert_rows", _L), ("trigger", _S),
                        ("peak_risk", _D), ("peak_if_score", _D))
# The gold tables by name, in the order in which each can be filled from those before it.
GOLD_TABLES = {
    "social_gold_hourly": SOCIAL_GOLD_HOURLY,
    "market_gold_hourly": MARKET_GOLD_HOURLY,
    "fused_gold": FUSED_GOLD,
    "risk_gold": RISK_GOLD,
    "fusion_gold": FUSION_GOLD,
    "pump_risk_gold": PUMP_RISK_GOLD,
}
