"""Fixed lists and weights that define the meaning of the tables."""

# Message classes, in the order of the classifier's four outputs.
CLASSES = ["hype_signal", "coin_reveal", "outcome_reflection", "noise"]

# The twelve model features of the fused panel, in window order.
FEATURES = [
    "hype_score", "coin_reveal_score", "entropy_mean", "msg_velocity", "social_pressure",
    "return", "log_return", "hl_range", "market_stress", "if_score", "if_score_lag1",
    "if_score_lag3",
]

# The six forecast heads: median and 90% quantile at 1, 3 and 6 hours.
HEADS = ["q50_1h", "q50_3h", "q50_6h", "q90_1h", "q90_3h", "q90_6h"]
HEAD_QUANTILE = {"q50_1h": 0.5, "q50_3h": 0.5, "q50_6h": 0.5,
                 "q90_1h": 0.9, "q90_3h": 0.9, "q90_6h": 0.9}
HEAD_HORIZON = {h: h.split("_")[1] for h in HEADS}

# Weights of the heads in the total pinball loss, in HEADS order.
LOSS_WEIGHTS = [0.5, 1.0, 1.5, 1.0, 1.5, 2.0]

# Recent-hype boost factor per head, in HEADS order.
BOOST_WEIGHTS = [0.6, 0.7, 0.8, 0.8, 0.9, 1.0]

# Linear fusion weights: 90% 3-hour risk, anomaly score, social pressure.
FUSION_WEIGHTS = {"q90_3h": 0.5, "if_score": 0.3, "social_pressure": 0.2}

# Logistic pump weights for the robust z-scores of risk, anomaly and social pressure.
PUMP_WEIGHTS = {"z_lstm": 1.8, "z_if": 1.2, "z_social": 1.0}

# Softmax temperature of the message classifier.
SOFTMAX_TEMPERATURE = 3.0

# Exchanges tried for a coin's USDT candles, first to last.
EXCHANGE_PRIORITY = ["binance", "bybit", "kucoin"]

# Quote currencies recognised when a trading pair is written glued to its base.
PAIR_QUOTES = ["USDT", "USD", "BTC", "ETH", "BNB"]

# Crypto emoji and the words that replace them, applied in this order.
CRYPTO_EMOJI = [
    ("🚀", "rocket"),      # rocket
    ("💎", "diamond"),     # gem stone
    ("🙌", "hands"),       # raising hands
    ("🐸", "frog"),        # frog
    ("🐕", "dog"),         # dog
    ("🐶", "dog"),         # dog face
    ("📈", "chart up"),    # chart increasing
    ("🔥", "fire"),        # fire
    ("🤑", "money"),       # money-mouth face
    ("🟢", "green"),       # green circle
    ("🔴", "red"),         # red circle
    ("🌙", "moon"),        # crescent moon
    ("🌕", "moon"),        # full moon
    ("📉", "chart down"),  # chart decreasing
]

# Label-request settings of the chat labelling batch.
LABEL_REQUEST = {"method": "POST", "url": "/v1/chat/completions", "temperature": 0.0,
                 "max_tokens": 200, "response_type": "json_object"}
LABEL_SAMPLE_FRACTION = 0.4
LEGACY_LABEL = "call_to_action"
REASON_MAX_CHARS = 150

# Isolation forest settings (Liu, Ting and Zhou, 2008).
FOREST_TREES = 100
FOREST_SAMPLE = 256
ANOMALY_FEATURES = ["return", "log_return", "hl_range", "log_volume"]
LIQUIDITY_BUCKETS = ["low", "mid", "high"]

WINDOW_LENGTH = 24
