"""Reference SQL (DuckDB dialect) stating what jobs return, over the input tables as views.

Each constant is one self-contained query named for what it computes; the
shared common-table expressions below build the message, market and fused
layers the same way the jobs define them.  Tests run a job and its SQL on the
same tables and compare the results.
"""

from __future__ import annotations

from pumpsignal.constants import CRYPTO_EMOJI
from pumpsignal.functions.text import _EMOJI_RANGES, _FOLD_FROM, _FOLD_TO

CUTOFF = "2024-06-01 00:00:00"
LOOKBACK_NOW = "2024-06-20 00:00:00"
TIMELINE_START = "2024-05-15 00:00:00"
TIMELINE_END = "2024-06-15 23:00:00"

# Python's str.isspace() characters, as an RE2 class body.
WS = (r"\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
      r"\x{202f}\x{205f}\x{3000}")


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _ts(col: str) -> str:
    """ISO-8601 text to a naive UTC timestamp; times without offset are UTC."""
    return (f"CASE WHEN regexp_matches({col}, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') "
            f"THEN timezone('UTC', try_cast({col} AS TIMESTAMPTZ)) ELSE try_cast({col} AS TIMESTAMP) END")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def _normalized(col: str) -> str:
    """normalize_text as far as coin detection needs it: other emoji become a neutral token."""
    s = col
    for emoji, word in CRYPTO_EMOJI:
        s = f"replace({s}, {_q(emoji)}, {_q(' ' + word + ' ')})"
    ranges = "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in _EMOJI_RANGES)
    s = f"regexp_replace({s}, '[{ranges}]\\x{{FE0F}}?', ' x ', 'g')"
    s = f"regexp_replace(translate({s}, {_q(_FOLD_FROM)}, {_q(_FOLD_TO)}), '[^\\x{{00}}-\\x{{7F}}]', '', 'g')"
    s = f"upper(regexp_replace({s}, '(https?://|www\\.)[^{WS}]+', ' ', 'g'))"
    s = f"regexp_replace({s}, '\\b([A-Z])[{WS}_.]{{1,3}}([A-Z])[{WS}_.]{{1,3}}([A-Z]+)\\b', '\\1\\2\\3', 'g')"
    s = f"regexp_replace({s}, '\\b([A-Z]{{2,10}})(USDT|USD|BTC|ETH|BNB)\\b', '\\1 \\2', 'g')"
    return f"trim(regexp_replace(lower({s}), '[{WS}]+', ' ', 'g'))"


def _coins(col: str) -> str:
    return (f"list_sort(list_distinct(list_intersect(string_split(upper({_normalized(col)}), ' '), "
            f"(SELECT coalesce(list(DISTINCT symbol), []) FROM coin_symbols WHERE symbol IS NOT NULL))))")


def _bronze(name: str = "bronze", where: str = "TRUE") -> str:
    return f"""{name}_typed AS (
  SELECT *, {_ts('date')} AS message_ts, {_ts('fetch_timestamp')} AS fetch_ts FROM chat_messages WHERE {where}),
{name} AS (
  SELECT channel, message_id, message_ts, fetch_ts, text AS raw_text, image_path, from_id, reply_to_msg_id,
         views, forwards, date, fetch_timestamp, text
  FROM (SELECT *, row_number() OVER (PARTITION BY channel, message_id
                                     ORDER BY fetch_ts DESC, views DESC NULLS LAST, text DESC NULLS LAST,
                                              date DESC NULLS LAST, fetch_timestamp DESC NULLS LAST,
                                              image_path DESC NULLS LAST, from_id DESC NULLS LAST,
                                              reply_to_msg_id DESC NULLS LAST, forwards DESC NULLS LAST) AS rn
        FROM {name}_typed WHERE message_ts IS NOT NULL AND fetch_ts IS NOT NULL) WHERE rn = 1)"""


OCR_CTE = f"""ocr AS (
  SELECT image_path, string_agg(upper(text), ' | ' ORDER BY CASE engine WHEN 'engine1' THEN 0
         WHEN 'engine2' THEN 1 ELSE 2 END, engine, pos) AS ocr_text
  FROM ocr_fragments WHERE text IS NOT NULL AND {_strip('text')} <> '' GROUP BY image_path)"""


def _silver(name: str = "silver", bronze: str = "bronze") -> str:
    return f"""{name}_base AS (
  SELECT b.channel, b.message_id, b.message_ts, coalesce({_strip('b.raw_text')}, '') AS clean_text,
         coalesce(o.ocr_text, '') AS ocr_text, f.path IS NOT NULL AS has_image
  FROM {bronze} b LEFT JOIN ocr o ON b.image_path = o.image_path
  LEFT JOIN (SELECT DISTINCT path FROM image_files) f ON b.image_path = f.path),
{name} AS (
  SELECT channel, message_id, message_ts, clean_text, ocr_text, merged_text, {_coins('merged_text')} AS detected_coins,
         has_image
  FROM (SELECT *, CASE WHEN ocr_text <> '' THEN clean_text || chr(10) || chr(10) || '[IMAGE_TEXT]' || chr(10)
                  || ocr_text ELSE clean_text END AS merged_text FROM {name}_base))"""


SCORED_CTE = """scored_l AS (
  SELECT channel, message_id, logits[1] / 3.0 AS s0, logits[2] / 3.0 AS s1, logits[3] / 3.0 AS s2,
         logits[4] / 3.0 AS s3
  FROM message_logits WHERE logits IS NOT NULL AND len(logits) = 4 AND list_count(logits) = 4),
scored_e AS (
  SELECT channel, message_id, exp(s0 - greatest(s0, s1, s2, s3)) AS e0, exp(s1 - greatest(s0, s1, s2, s3)) AS e1,
         exp(s2 - greatest(s0, s1, s2, s3)) AS e2, exp(s3 - greatest(s0, s1, s2, s3)) AS e3 FROM scored_l),
scored_p AS (
  SELECT channel, message_id, e0 / (e0 + e1 + e2 + e3) AS p_hype_signal, e1 / (e0 + e1 + e2 + e3) AS p_coin_reveal,
         e2 / (e0 + e1 + e2 + e3) AS p_outcome_reflection, e3 / (e0 + e1 + e2 + e3) AS p_noise FROM scored_e),
scored AS (
  SELECT *, CASE WHEN p_hype_signal >= p_coin_reveal AND p_hype_signal >= p_outcome_reflection
                      AND p_hype_signal >= p_noise THEN 'hype_signal'
                 WHEN p_coin_reveal >= p_outcome_reflection AND p_coin_reveal >= p_noise THEN 'coin_reveal'
                 WHEN p_outcome_reflection >= p_noise THEN 'outcome_reflection' ELSE 'noise' END AS bert_label,
         -(p_hype_signal * ln(p_hype_signal + 1e-9) + p_coin_reveal * ln(p_coin_reveal + 1e-9)
           + p_outcome_reflection * ln(p_outcome_reflection + 1e-9) + p_noise * ln(p_noise + 1e-9)) AS bert_entropy
  FROM scored_p)"""


def _social(name: str = "social", silver: str = "silver") -> str:
    return f"""{name}_m AS (
  SELECT date_trunc('hour', s.message_ts) AS hour_ts, unnest(s.detected_coins) AS coin, p.p_hype_signal,
         p.p_coin_reveal, p.p_outcome_reflection, p.p_noise, p.bert_entropy, s.message_ts
  FROM {silver} s JOIN scored p USING (channel, message_id)),
{name} AS (
  SELECT hour_ts, coin, avg(p_hype_signal) AS hype_score, avg(p_coin_reveal) AS coin_reveal_score,
         avg(p_outcome_reflection) AS outcome_score, avg(p_noise) AS noise_score, avg(bert_entropy) AS entropy_mean,
         count(*)::BIGINT AS total_msg_count, count(*) / 60.0::DOUBLE AS msg_velocity
  FROM {name}_m GROUP BY hour_ts, coin)"""


CANDLES_CTE = """candles_t AS (
  SELECT upper(CASE WHEN strpos(pair, '/') > 0 THEN substr(pair, 1, strpos(pair, '/') - 1) ELSE pair END) AS coin,
         upper(CASE WHEN strpos(pair, '/') > 0 THEN substr(pair, strpos(pair, '/') + 1) END) AS quote,
         exchange, epoch_ms(ts_ms) AS ts, max(open) AS open, max(high) AS high, max(low) AS low,
         max(close) AS close, max(volume) AS volume
  FROM candles GROUP BY pair, exchange, ts_ms)"""

UNIVERSE_CTE = """universe AS (
  SELECT m.coin, count(*)::BIGINT AS messages, m.coin IN (SELECT upper(CASE WHEN strpos(pair, '/') > 0
         THEN substr(pair, 1, strpos(pair, '/') - 1) ELSE pair END) FROM candles) AS has_candles
  FROM (SELECT DISTINCT channel, message_id, upper(unnest(detected_coins)) AS coin FROM silver) m GROUP BY m.coin)"""

BARS_CTE = """usdt AS (
  SELECT *, CASE exchange WHEN 'binance' THEN 0 WHEN 'bybit' THEN 1 ELSE 2 END AS prio FROM candles_t
  WHERE quote = 'USDT' AND exchange IN ('binance', 'bybit', 'kucoin') AND coin IN (SELECT coin FROM universe)),
selected AS (
  SELECT u.coin, u.exchange, u.ts, u.open, u.high, u.low, u.close, u.volume FROM usdt u
  JOIN (SELECT coin, min(prio) AS prio FROM usdt GROUP BY coin) c ON u.coin = c.coin AND u.prio = c.prio),
bars AS (
  SELECT coin, exchange, date_trunc('hour', ts) AS hour_ts, arg_min(open, ts) AS open_first, max(high) AS high_max,
         min(low) AS low_min, arg_max(close, ts) AS close_last, sum(volume) AS volume_sum
  FROM selected WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
       AND volume IS NOT NULL
  GROUP BY coin, exchange, date_trunc('hour', ts))"""

RETURNS_CTE = """bars_prev AS (
  SELECT *, lag(close_last) OVER (PARTITION BY coin, exchange ORDER BY hour_ts) AS prev_close,
         row_number() OVER (PARTITION BY coin, exchange ORDER BY hour_ts) AS bar_no,
         (volume_sum - avg(volume_sum) OVER (PARTITION BY coin, exchange))
           / (stddev_samp(volume_sum) OVER (PARTITION BY coin, exchange) + 1e-6) AS volume_z
  FROM bars),
bars_r AS (
  SELECT *, CASE WHEN prev_close <> 0 THEN close_last / prev_close - 1 END AS ret,
         CASE WHEN prev_close <> 0 AND close_last / prev_close > 0 THEN ln(close_last / prev_close) END AS log_ret,
         CASE WHEN close_last <> 0 THEN (high_max - low_min) / close_last END AS hl_range
  FROM bars_prev),
market AS (
  SELECT hour_ts, coin, exchange, open_first, high_max, low_min, close_last, volume_sum,
         CASE WHEN bar_no = 1 THEN 0.0 ELSE ret END AS "return",
         CASE WHEN bar_no = 1 THEN 0.0 ELSE log_ret END AS log_return, hl_range,
         (abs(hl_range) + abs(CASE WHEN bar_no = 1 THEN 0.0 ELSE log_ret END))
           / (abs(hl_range) + abs(CASE WHEN bar_no = 1 THEN 0.0 ELSE log_ret END) + 0.05) AS if_score
  FROM bars_r)"""


def _fused(name: str = "fused", market: str = "market", social: str = "social") -> str:
    return f"""{name}_j AS (
  SELECT m.hour_ts, m.coin, coalesce(s.hype_score, 0.0) AS hype_score,
         coalesce(s.coin_reveal_score, 0.0) AS coin_reveal_score, coalesce(s.entropy_mean, 0.0) AS entropy_mean,
         coalesce(s.msg_velocity, 0.0) AS msg_velocity, m."return", m.log_return, m.hl_range, m.if_score
  FROM {market} m LEFT JOIN {social} s ON m.coin = s.coin AND m.hour_ts = s.hour_ts),
{name} AS (
  SELECT hour_ts, coin, hype_score, coin_reveal_score, entropy_mean, msg_velocity,
         (hype_score + 2 * coin_reveal_score) * msg_velocity AS social_pressure, "return", log_return, hl_range,
         abs(hl_range) + abs(log_return) AS market_stress, if_score,
         coalesce(lag(if_score, 1) OVER (PARTITION BY coin ORDER BY hour_ts), 0.0) AS if_score_lag1,
         coalesce(lag(if_score, 3) OVER (PARTITION BY coin ORDER BY hour_ts), 0.0) AS if_score_lag3
  FROM {name}_j)"""


RISK_CTE = """risk_w AS (
  SELECT hour_ts, coin, row_number() OVER w AS rn,
         avg(if_score) OVER (w ROWS BETWEEN CURRENT ROW AND CURRENT ROW) AS q50_1h,
         avg(if_score) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS q50_3h,
         avg(if_score) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS q50_6h,
         max(if_score) OVER (w ROWS BETWEEN CURRENT ROW AND CURRENT ROW) + 0.1 AS q90_1h,
         max(if_score) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) + 0.1 AS q90_3h,
         max(if_score) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) + 0.1 AS q90_6h
  FROM fused WINDOW w AS (PARTITION BY coin ORDER BY hour_ts)),
risk AS (SELECT hour_ts, coin, q50_1h, q50_3h, q50_6h, q90_1h, q90_3h, q90_6h FROM risk_w WHERE rn >= 24),
hype AS (
  SELECT coin, hour_ts, max(hype_score) OVER (PARTITION BY coin ORDER BY hour_ts
                                              ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS max_hype_last_3h
  FROM fused),
boosted AS (
  SELECT r.hour_ts, r.coin,
         CASE WHEN h.coin IS NULL THEN q50_1h ELSE q50_1h * (1 + 0.6 * max_hype_last_3h) END AS q50_1h,
         CASE WHEN h.coin IS NULL THEN q50_3h ELSE q50_3h * (1 + 0.7 * max_hype_last_3h) END AS q50_3h,
         CASE WHEN h.coin IS NULL THEN q50_6h ELSE q50_6h * (1 + 0.8 * max_hype_last_3h) END AS q50_6h,
         CASE WHEN h.coin IS NULL THEN q90_1h ELSE q90_1h * (1 + 0.8 * max_hype_last_3h) END AS q90_1h,
         CASE WHEN h.coin IS NULL THEN q90_3h ELSE q90_3h * (1 + 0.9 * max_hype_last_3h) END AS q90_3h,
         CASE WHEN h.coin IS NULL THEN q90_6h ELSE q90_6h * (1 + 1.0 * max_hype_last_3h) END AS q90_6h
  FROM risk r LEFT JOIN hype h ON r.coin = h.coin AND r.hour_ts = h.hour_ts),
zrows AS (
  SELECT f.coin, f.hour_ts, b.q90_3h, f.if_score, f.social_pressure FROM fused f
  JOIN market m ON f.coin = m.coin AND f.hour_ts = m.hour_ts
  JOIN boosted b ON f.coin = b.coin AND f.hour_ts = b.hour_ts),
zmed AS (
  SELECT coin, median(q90_3h) AS m1, median(if_score) AS m2, median(social_pressure) AS m3 FROM zrows GROUP BY coin),
zmad AS (
  SELECT z.coin, median(abs(q90_3h - m1)) AS d1, median(abs(if_score - m2)) AS d2,
         median(abs(social_pressure - m3)) AS d3
  FROM zrows z JOIN zmed USING (coin) GROUP BY z.coin),
robust AS (
  SELECT z.coin, z.hour_ts, (q90_3h - m1) / (1.4826 * (d1 + 1e-6)) AS z_lstm,
         (if_score - m2) / (1.4826 * (d2 + 1e-6)) AS z_if, (social_pressure - m3) / (1.4826 * (d3 + 1e-6)) AS z_social
  FROM zrows z JOIN zmed USING (coin) JOIN zmad USING (coin)),
pump AS (
  SELECT hour_ts, coin, 1.0 / (1.0 + exp(-(1.8 * z_lstm + 1.2 * z_if + 1.0 * z_social))) AS pump_probability,
         z_lstm, z_if, z_social FROM robust)"""

SEQ_CTE = """panel AS (
  SELECT *, row_number() OVER (PARTITION BY coin ORDER BY hour_ts) AS r,
         count(*) OVER (PARTITION BY coin) AS n FROM fused),
targets AS (
  SELECT coin, hour_ts,
         (max(if_score) OVER (PARTITION BY coin ORDER BY hour_ts ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING))::FLOAT AS y_1h,
         (max(if_score) OVER (PARTITION BY coin ORDER BY hour_ts ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING))::FLOAT AS y_3h,
         (max(if_score) OVER (PARTITION BY coin ORDER BY hour_ts ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING))::FLOAT AS y_6h,
         r, n
  FROM panel QUALIFY r >= 24 AND r <= n - 5 AND r + 6 <= n),
split AS (
  SELECT coin, hour_ts, row_number() OVER (ORDER BY coin, hour_ts) AS row_no,
         CASE WHEN row_number() OVER (ORDER BY coin, hour_ts) <= floor(0.8 * count(*) OVER ()) THEN 'train'
              ELSE 'val' END AS split
  FROM targets),
scored_w AS (
  SELECT t.coin, t.hour_ts, t.y_1h, t.y_3h, t.y_6h, k.q50_1h, k.q50_3h, k.q50_6h, k.q90_1h, k.q90_3h, k.q90_6h,
         s.split
  FROM targets t JOIN risk k ON t.coin = k.coin AND t.hour_ts = k.hour_ts
  JOIN split s ON t.coin = s.coin AND t.hour_ts = s.hour_ts)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


MESSAGE_CTES = [_bronze(), OCR_CTE, _silver()]
MARKET_CTES = MESSAGE_CTES + [CANDLES_CTE, UNIVERSE_CTE, BARS_CTE]
SOCIAL_CTES = MESSAGE_CTES + [SCORED_CTE, _social()]
FUSED_CTES = MESSAGE_CTES + [SCORED_CTE, _social(), CANDLES_CTE, UNIVERSE_CTE, BARS_CTE, RETURNS_CTE, _fused()]
RISK_CTES = FUSED_CTES + [RISK_CTE]

LOAD_MESSAGE_BRONZE_SQL = _with(_bronze()) + """SELECT channel, message_id, message_ts, fetch_ts, raw_text, image_path,
  from_id, reply_to_msg_id, views, forwards FROM bronze"""

BUILD_TELEGRAM_SILVER_SQL = _with(*MESSAGE_CTES) + "SELECT * FROM silver"

MERGE_OCR_FRAGMENTS_SQL = _with(OCR_CTE) + "SELECT image_path, ocr_text FROM ocr"

SCAN_IMAGES_SQL = """SELECT path,
  CASE WHEN regexp_matches(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.jpg$', ''), '_[+-]?[0-9]+$')
       AND try_cast(regexp_extract(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.jpg$', ''), '^(.*)_([^_]*)$', 2) AS BIGINT) IS NOT NULL
       THEN regexp_extract(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.jpg$', ''), '^(.*)_([^_]*)$', 1) END AS channel,
  CASE WHEN regexp_matches(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.jpg$', ''), '_[+-]?[0-9]+$')
       THEN try_cast(regexp_extract(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.jpg$', ''), '^(.*)_([^_]*)$', 2) AS BIGINT) END AS message_id,
  length, content, path IN (SELECT image_path FROM chat_messages WHERE image_path IS NOT NULL) AS referenced
FROM image_files"""

NEW_MESSAGES_SQL = _with(
    _bronze(), _bronze("bronze_before", f"coalesce({_ts('fetch_timestamp')} < TIMESTAMP '{CUTOFF}', FALSE)")) + \
    """SELECT b.channel, b.message_id, b.message_ts, b.raw_text FROM bronze b
WHERE NOT EXISTS (SELECT 1 FROM bronze_before s WHERE s.channel = b.channel AND s.message_id = b.message_id)"""

APPEND_MESSAGE_LOG_SQL = "SELECT * FROM chat_messages"

SCORE_MESSAGES_SQL = _with(SCORED_CTE) + """SELECT channel, message_id, p_hype_signal, p_coin_reveal,
  p_outcome_reflection, p_noise, bert_label, bert_entropy FROM scored"""

SCORE_SUMMARY_SQL = _with(SCORED_CTE) + """SELECT round(avg(p_hype_signal), 4) AS mean_hype_signal,
  round(avg(p_coin_reveal), 4) AS mean_coin_reveal, round(avg(p_outcome_reflection), 4) AS mean_outcome_reflection,
  round(avg(p_noise), 4) AS mean_noise, count(bert_entropy)::BIGINT AS entropy_count,
  round(avg(bert_entropy), 4) AS entropy_mean, round(stddev_samp(bert_entropy), 4) AS entropy_std,
  round(min(bert_entropy), 4) AS entropy_min, round(quantile_cont(bert_entropy, 0.25), 4) AS entropy_p25,
  round(quantile_cont(bert_entropy, 0.5), 4) AS entropy_p50, round(quantile_cont(bert_entropy, 0.75), 4) AS entropy_p75,
  round(max(bert_entropy), 4) AS entropy_max FROM scored"""

DETECT_COINS_SQL = f"""SELECT text, {_coins('text')} AS coins
FROM (SELECT DISTINCT text FROM chat_messages WHERE text IS NOT NULL)"""

STRIP_URLS_SQL = f"""SELECT text, regexp_replace(text, '(https?://|www\\.)[^{WS}]+', ' ', 'g') AS stripped
FROM (SELECT DISTINCT text FROM chat_messages WHERE text IS NOT NULL)"""

SQUASH_WHITESPACE_SQL = f"""SELECT text, trim(regexp_replace(lower(text), '[{WS}]+', ' ', 'g')) AS squashed
FROM (SELECT DISTINCT text FROM chat_messages WHERE text IS NOT NULL)"""

EXPLODE_COINS_SQL = _with(*MESSAGE_CTES) + """SELECT channel, message_id, (generate_subscripts(detected_coins, 1) - 1)::INT AS pos,
  unnest(detected_coins) AS coin, date_trunc('hour', message_ts) AS hour_ts FROM silver"""

COIN_UNIVERSE_SQL = _with(*MESSAGE_CTES, UNIVERSE_CTE) + "SELECT coin, messages, has_candles FROM universe"

SOCIAL_GOLD_HOURLY_SQL = _with(*SOCIAL_CTES) + "SELECT * FROM social"

INGEST_CANDLES_SQL = _with(CANDLES_CTE) + "SELECT * FROM candles_t"

CANDLE_LOOKBACK_SQL = _with(CANDLES_CTE) + f"""SELECT coin, quote, exchange, ts, close, volume FROM candles_t
WHERE ts BETWEEN TIMESTAMP '{LOOKBACK_NOW}' - INTERVAL 60 DAYS AND TIMESTAMP '{LOOKBACK_NOW}'"""

SELECT_EXCHANGE_SQL = _with(*MARKET_CTES) + "SELECT * FROM selected"

HOURLY_BARS_SQL = _with(*MARKET_CTES) + "SELECT * FROM bars"

BAR_RETURNS_SQL = _with(*MARKET_CTES, RETURNS_CTE) + """SELECT coin, exchange, hour_ts, ret AS "return",
  log_ret AS log_return FROM bars_r"""

_FEATURES = """SELECT coin, exchange, hour_ts, log_ret AS log_return, hl_range, volume_z,
  abs(hl_range) + abs(volume_z) AS market_stress FROM bars_r
  WHERE log_ret IS NOT NULL AND hl_range IS NOT NULL AND volume_z IS NOT NULL"""

MARKET_FEATURES_HOURLY_SQL = _with(*MARKET_CTES, RETURNS_CTE) + _FEATURES

LATEST_MARKET_ROWS_SQL = _with(*MARKET_CTES, RETURNS_CTE) + f"""SELECT * FROM ({_FEATURES})
ORDER BY hour_ts DESC, coin, exchange LIMIT 5"""

LIQUIDITY_BUCKETS_SQL = _with(*MARKET_CTES) + """SELECT coin, median_value,
  (['low', 'mid', 'high'])[ntile(3) OVER (ORDER BY median_value NULLS FIRST, coin)] AS liquidity_bucket
FROM (SELECT coin, median(close_last * volume_sum) AS median_value FROM bars GROUP BY coin)"""

JOIN_MARKET_SOCIAL_SQL = _with(*FUSED_CTES) + """SELECT b.coin, b.exchange, b.hour_ts, b.close_last, s.hype_score,
  s.coin_reveal_score, s.entropy_mean, s.msg_velocity, s.total_msg_count, s.coin IS NOT NULL AS has_social
FROM bars b LEFT JOIN social s ON b.coin = s.coin AND b.hour_ts = s.hour_ts"""

QUIET_HOURS_SQL = _with(*FUSED_CTES) + """SELECT b.coin, b.exchange, b.hour_ts, 0.0 AS hype_score,
  0.0 AS coin_reveal_score, 0.0 AS outcome_score, 0.0 AS noise_score, 0.0 AS entropy_mean, 0.0 AS msg_velocity,
  0::BIGINT AS total_msg_count
FROM bars b LEFT JOIN social s ON b.coin = s.coin AND b.hour_ts = s.hour_ts WHERE s.coin IS NULL"""

FUSED_GOLD_SQL = _with(*FUSED_CTES) + "SELECT * FROM fused"

RECENT_HYPE_SQL = _with(*RISK_CTES) + "SELECT coin, hour_ts, max_hype_last_3h FROM hype"

FUTURE_MAX_SQL = _with(*FUSED_CTES) + """SELECT coin, hour_ts,
  CASE WHEN count(*) OVER w = 4 THEN max(if_score) OVER w ELSE 0.0 END AS future_if_max
FROM fused WINDOW w AS (PARTITION BY coin ORDER BY hour_ts ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)"""

_FEATURE_NAMES = ["hype_score", "coin_reveal_score", "entropy_mean", "msg_velocity", "social_pressure", "return",
                  "log_return", "hl_range", "market_stress", "if_score", "if_score_lag1", "if_score_lag3"]

EXPANDING_ZSCORE_SQL = _with(*FUSED_CTES) + "SELECT coin, hour_ts, " + ", ".join(
    f'("{f}" - avg("{f}") OVER w) / (coalesce(stddev_samp("{f}") OVER w, 1.0) + 1e-6) AS z_{f}'
    for f in _FEATURE_NAMES) + """
FROM fused WINDOW w AS (PARTITION BY coin ORDER BY hour_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

HORIZON_TARGETS_SQL = _with(*RISK_CTES, SEQ_CTE) + "SELECT coin, hour_ts, y_1h, y_3h, y_6h FROM targets"

TRAIN_VAL_SPLIT_SQL = _with(*RISK_CTES, SEQ_CTE) + "SELECT coin, hour_ts, row_no, split FROM split"

HYPE_BOOST_SQL = _with(*RISK_CTES) + "SELECT * FROM boosted"

LINEAR_FUSION_SQL = _with(*RISK_CTES) + """SELECT b.hour_ts, b.coin, b.q90_3h, f.if_score, f.social_pressure,
  0.5 * b.q90_3h + 0.3 * f.if_score + 0.2 * f.social_pressure AS fusion_risk
FROM boosted b JOIN fused f ON b.coin = f.coin AND b.hour_ts = f.hour_ts"""

ROBUST_Z_SQL = _with(*RISK_CTES) + "SELECT coin, hour_ts, z_lstm, z_if, z_social FROM robust"

PUMP_RISK_SQL = _with(*RISK_CTES) + "SELECT * FROM pump"

FUSION_CONTRIBUTIONS_SQL = _with(*RISK_CTES) + """SELECT coin, hour_ts, 1.8 * z_lstm AS lstm_contribution,
  1.2 * z_if AS if_contribution, 1.0 * z_social AS social_contribution FROM pump"""

UNSCORED_WINDOWS_SQL = _with(*RISK_CTES) + f"SELECT coin, hour_ts FROM risk WHERE hour_ts >= TIMESTAMP '{CUTOFF}'"

RISK_SERIES_SQL = _with(*RISK_CTES) + """SELECT coin, row_number() OVER (PARTITION BY coin ORDER BY hour_ts)::BIGINT AS pos,
  hour_ts, q90_3h FROM boosted WHERE coin IN (SELECT symbol FROM coin_symbols)"""

RISK_ASOF_ANOMALY_SQL = _with(*RISK_CTES) + """SELECT b.coin, b.hour_ts, b.q90_3h,
  (SELECT f.if_score FROM fused f WHERE f.coin = b.coin AND f.hour_ts <= b.hour_ts ORDER BY f.hour_ts DESC LIMIT 1)
    AS if_score
FROM boosted b"""

PINBALL_LOSS_SQL = _with(*RISK_CTES, SEQ_CTE) + """, heads AS (
  SELECT split, h.head, h.q, h.w, h.y, h.pred FROM scored_w,
  LATERAL (VALUES ('q50_1h', 0.5, 0.5, y_1h::DOUBLE, q50_1h), ('q50_3h', 0.5, 1.0, y_3h::DOUBLE, q50_3h),
                  ('q50_6h', 0.5, 1.5, y_6h::DOUBLE, q50_6h), ('q90_1h', 0.9, 1.0, y_1h::DOUBLE, q90_1h),
                  ('q90_3h', 0.9, 1.5, y_3h::DOUBLE, q90_3h), ('q90_6h', 0.9, 2.0, y_6h::DOUBLE, q90_6h))
    AS h(head, q, w, y, pred)),
per AS (
  SELECT split, head, any_value(w) AS w, avg(greatest(q * (y - pred), (q - 1) * (y - pred))) AS loss,
         count(*)::BIGINT AS rows
  FROM heads GROUP BY split, head)
SELECT split, head, loss, rows FROM per
UNION ALL SELECT split, 'total', sum(loss * w), max(rows) FROM per GROUP BY split"""

QUANTILE_COVERAGE_SQL = _with(*RISK_CTES, SEQ_CTE) + """SELECT split, h.horizon, h.quantile,
  avg(CASE WHEN h.y <= h.pred THEN 1.0 ELSE 0.0 END) AS coverage
FROM scored_w, LATERAL (VALUES ('1h', 'q50', y_1h::DOUBLE, q50_1h), ('3h', 'q50', y_3h::DOUBLE, q50_3h),
  ('6h', 'q50', y_6h::DOUBLE, q50_6h), ('1h', 'q90', y_1h::DOUBLE, q90_1h), ('3h', 'q90', y_3h::DOUBLE, q90_3h),
  ('6h', 'q90', y_6h::DOUBLE, q90_6h)) AS h(horizon, quantile, y, pred)
GROUP BY split, h.horizon, h.quantile"""

EXTREME_RECALL_SQL = _with(*RISK_CTES, SEQ_CTE) + """, t AS (
  SELECT split, quantile_cont(y_3h::DOUBLE, 0.99) AS threshold FROM scored_w GROUP BY split)
SELECT s.split, t.threshold, count(*)::BIGINT AS extreme_rows,
  avg(CASE WHEN s.q90_3h >= t.threshold THEN 1.0 ELSE 0.0 END) AS recall
FROM scored_w s JOIN t USING (split) WHERE s.y_3h::DOUBLE >= t.threshold GROUP BY s.split, t.threshold"""

RANK_CONSISTENCY_SQL = _with(*RISK_CTES, SEQ_CTE) + """SELECT coin, hour_ts,
  (rank() OVER (ORDER BY y_3h::DOUBLE) + (count(*) OVER (PARTITION BY y_3h::DOUBLE) - 1) / 2.0)
    / count(*) OVER () AS true_rank,
  (rank() OVER (ORDER BY q90_3h) + (count(*) OVER (PARTITION BY q90_3h) - 1) / 2.0) / count(*) OVER () AS pred_rank
FROM scored_w"""

FORECAST_BANDS_SQL = _with(*RISK_CTES, SEQ_CTE) + """, firstk AS (
  SELECT *, row_number() OVER (ORDER BY coin, hour_ts) AS pos FROM scored_w QUALIFY pos <= 300)
SELECT pos::INT AS pos, coin, hour_ts, h.horizon, h.truth, h.q50, h.q90 FROM firstk,
  LATERAL (VALUES ('1h', y_1h::DOUBLE, q50_1h, q90_1h), ('3h', y_3h::DOUBLE, q50_3h, q90_3h),
                  ('6h', y_6h::DOUBLE, q50_6h, q90_6h)) AS h(horizon, truth, q50, q90)"""

_TIMELINE = """, bt_coins AS (SELECT DISTINCT coin FROM social),
bt_panel AS (
  SELECT coin, hour_ts, row_number() OVER (PARTITION BY coin ORDER BY hour_ts) AS r,
         count(*) OVER (PARTITION BY coin) AS n,
         lead(hour_ts, 3) OVER (PARTITION BY coin ORDER BY hour_ts) - INTERVAL 3 HOURS AS ref_ts
  FROM fused WHERE coin IN (SELECT coin FROM bt_coins)),
bt_windows AS (SELECT coin, hour_ts, ref_ts FROM bt_panel WHERE r >= 24 AND r <= n - 4),
timeline AS (
  SELECT f.coin, f.hour_ts, f.if_score, k.q50_3h AS lstm_risk FROM fused f
  LEFT JOIN (SELECT r.* FROM risk r JOIN bt_windows w ON r.coin = w.coin AND r.hour_ts = w.hour_ts) k
    ON f.coin = k.coin AND f.hour_ts = k.hour_ts)
"""

BACKTEST_TIMELINE_SQL = _with(*RISK_CTES) + _TIMELINE + f"""SELECT coin, hour_ts, if_score, lstm_risk FROM timeline
WHERE hour_ts BETWEEN TIMESTAMP '{TIMELINE_START}' AND TIMESTAMP '{TIMELINE_END}'"""

ALERT_THRESHOLDS_SQL = _with(*RISK_CTES) + _TIMELINE + """SELECT coin, quantile_cont(lstm_risk, 0.95) AS risk_threshold,
  quantile_cont(if_score, 0.99) AS if_threshold FROM timeline GROUP BY coin"""

HIGH_WATER_MARKS_SQL = _with(*FUSED_CTES) + """, per AS (
  SELECT 'social' AS layer, coin, NULL::VARCHAR AS exchange, max(hour_ts) AS last_hour FROM social GROUP BY coin
  UNION ALL SELECT 'market', coin, exchange, max(hour_ts) FROM bars GROUP BY coin, exchange)
SELECT * FROM per
UNION ALL SELECT 'overall', NULL, NULL, max(last_hour) FROM per GROUP BY layer"""

LAYER_COUNTS_SQL = _with(*FUSED_CTES) + """
SELECT 'bronze' AS layer, count(*)::BIGINT AS row_count FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'social_gold_hourly', count(*) FROM social
UNION ALL SELECT 'candles', count(*) FROM candles_t
UNION ALL SELECT 'market_hourly', count(*) FROM bars
UNION ALL SELECT 'market_features', count(*) FROM bars_r
  WHERE log_ret IS NOT NULL AND hl_range IS NOT NULL AND volume_z IS NOT NULL
UNION ALL SELECT 'fused', count(*) FROM fused"""

# Job name -> reference SQL.
ORACLES: dict[str, str] = {
    "load_message_bronze": LOAD_MESSAGE_BRONZE_SQL,
    "build_telegram_silver": BUILD_TELEGRAM_SILVER_SQL,
    "merge_ocr_fragments": MERGE_OCR_FRAGMENTS_SQL,
    "scan_images": SCAN_IMAGES_SQL,
    "new_messages": NEW_MESSAGES_SQL,
    "append_message_log": APPEND_MESSAGE_LOG_SQL,
    "score_messages": SCORE_MESSAGES_SQL,
    "score_summary": SCORE_SUMMARY_SQL,
    "detect_coins": DETECT_COINS_SQL,
    "strip_urls": STRIP_URLS_SQL,
    "squash_whitespace": SQUASH_WHITESPACE_SQL,
    "explode_coins": EXPLODE_COINS_SQL,
    "coin_universe": COIN_UNIVERSE_SQL,
    "social_gold_hourly": SOCIAL_GOLD_HOURLY_SQL,
    "ingest_candles": INGEST_CANDLES_SQL,
    "candle_lookback": CANDLE_LOOKBACK_SQL,
    "select_exchange": SELECT_EXCHANGE_SQL,
    "hourly_bars": HOURLY_BARS_SQL,
    "bar_returns": BAR_RETURNS_SQL,
    "market_features_hourly": MARKET_FEATURES_HOURLY_SQL,
    "latest_market_rows": LATEST_MARKET_ROWS_SQL,
    "liquidity_buckets": LIQUIDITY_BUCKETS_SQL,
    "join_market_social": JOIN_MARKET_SOCIAL_SQL,
    "quiet_hours": QUIET_HOURS_SQL,
    "fused_gold": FUSED_GOLD_SQL,
    "recent_hype": RECENT_HYPE_SQL,
    "future_max": FUTURE_MAX_SQL,
    "expanding_zscore": EXPANDING_ZSCORE_SQL,
    "horizon_targets": HORIZON_TARGETS_SQL,
    "train_val_split": TRAIN_VAL_SPLIT_SQL,
    "hype_boost": HYPE_BOOST_SQL,
    "linear_fusion": LINEAR_FUSION_SQL,
    "robust_z": ROBUST_Z_SQL,
    "pump_risk": PUMP_RISK_SQL,
    "fusion_contributions": FUSION_CONTRIBUTIONS_SQL,
    "unscored_windows": UNSCORED_WINDOWS_SQL,
    "risk_series": RISK_SERIES_SQL,
    "risk_asof_anomaly": RISK_ASOF_ANOMALY_SQL,
    "pinball_loss": PINBALL_LOSS_SQL,
    "quantile_coverage": QUANTILE_COVERAGE_SQL,
    "extreme_recall": EXTREME_RECALL_SQL,
    "rank_consistency": RANK_CONSISTENCY_SQL,
    "forecast_bands": FORECAST_BANDS_SQL,
    "backtest_timeline": BACKTEST_TIMELINE_SQL,
    "alert_thresholds": ALERT_THRESHOLDS_SQL,
    "high_water_marks": HIGH_WATER_MARKS_SQL,
    "layer_counts": LAYER_COUNTS_SQL,
}
