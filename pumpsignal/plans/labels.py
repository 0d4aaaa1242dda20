"""Chat-labelling batches and classifier scores for messages.

Batch output lines are doubly encoded JSON.  They are parsed with Spark's
variant type, which keeps the difference between an absent field and an
explicit JSON null that the labelling rules depend on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpsignal.constants import (CLASSES, LABEL_REQUEST, LABEL_SAMPLE_FRACTION, LEGACY_LABEL,
                                  REASON_MAX_CHARS)
from pumpsignal.functions.ids import request_id, split_request_id
from pumpsignal.functions.scores import entropy, logits_complete, softmax, top_class
from pumpsignal.functions.text import is_one_json, strip_text
from pumpsignal.operators.once import with_computed
from pumpsignal.operators.ordering import exact_quantiles, global_row_number
from pumpsignal.sources.messages import latest_copies

DEFAULT_MODEL = "gpt-4o-mini"
DEFAULT_PROMPT = ("Label the crypto chat message as one of hype_signal, coin_reveal, "
                  "outcome_reflection or noise. Reply with a JSON object holding label and reason.")

PROB_COLUMNS = [f"p_{c}" for c in CLASSES]


# ---------------------------------------------------------------- classifier scores

def score_messages(logits: DataFrame) -> DataFrame:
    """Probabilities (softmax at temperature 3), top class and entropy per scored message."""
    ok = logits.filter(logits_complete(F.col("logits")))
    probs = softmax(F.col("logits"))
    return ok.select("channel", "message_id", *[p.alias(n) for p, n in zip(probs, PROB_COLUMNS)]) \
        .withColumn("bert_label", top_class([F.col(c) for c in PROB_COLUMNS])) \
        .withColumn("bert_entropy", entropy([F.col(c) for c in PROB_COLUMNS]))


def unscored_messages(bronze: DataFrame, logits: DataFrame) -> DataFrame:
    """Messages without usable logits: 'missing' if they have none, 'failed' if NULL, short or holding NULLs."""
    usable = logits.groupBy("channel", "message_id") \
        .agg(F.max(F.coalesce(logits_complete(F.col("logits")), F.lit(False))).alias("_usable"))
    return bronze.join(usable, ["channel", "message_id"], "left").where("_usable is null or not _usable") \
        .select("channel", "message_id", "message_ts",
                F.when(F.col("_usable").isNull(), "missing").otherwise("failed").alias("cause"))


def label_agreement(merged: DataFrame, scored: DataFrame) -> DataFrame:
    """Per channel, how often label and classifier agree, and how far each is from its usual class mix.

    The distance is half the sum of the absolute differences of the class shares.
    """
    both = merged.where(F.col("label").isin(CLASSES)) \
        .join(scored.select("channel", "message_id", "bert_label"), ["channel", "message_id"])
    counts = [F.count_if(F.col(by) == c).alias(f"_{by}_{c}") for by in ("label", "bert_label") for c in CLASSES]
    per = both.groupBy("channel").agg(F.count(F.lit(1)).alias("compared"),
                                      F.count_if(F.col("label") == F.col("bert_label")).alias("agreed"), *counts)
    usual = both.agg(F.count(F.lit(1)).alias("_all"), *counts)
    usual = usual.select(*[(F.try_divide(F.col(c), F.col("_all"))).alias(f"_usual{c}") for c in usual.columns[1:]])

    def drift(by: str) -> Column:
        return sum(F.abs(F.col(f"_{by}_{c}") / F.col("compared") - F.col(f"_usual_{by}_{c}")) for c in CLASSES) / 2

    return per.crossJoin(usual).select("channel", "compared", "agreed", (F.col("agreed") / F.col("compared")).alias("agreement"),
                                       drift("label").alias("llm_drift"), drift("bert_label").alias("classifier_drift"))


def probs_json(prefix: str = "p_") -> Column:
    """The four probabilities as a JSON object keyed by class name, in class order."""
    return F.to_json(F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in CLASSES]))


def class_probs(text: Column) -> Column:
    """JSON probabilities back to a struct of four doubles; a missing key is NULL."""
    return F.from_json(text, ", ".join(f"{c} DOUBLE" for c in CLASSES))


def score_summary(scored: DataFrame) -> DataFrame:
    """Class means and the distribution of entropy, rounded to four decimals."""
    q = exact_quantiles(scored, [], "bert_entropy", {"entropy_p25": 0.25, "entropy_p50": 0.5, "entropy_p75": 0.75},
                        ["channel", "message_id"])
    agg = scored.agg(*[F.avg(f"p_{c}").alias(f"mean_{c}") for c in CLASSES],
                     F.count("bert_entropy").alias("entropy_count"),
                     F.avg("bert_entropy").alias("entropy_mean"),
                     F.stddev_samp("bert_entropy").alias("entropy_std"),
                     F.min("bert_entropy").alias("entropy_min"),
                     F.max("bert_entropy").alias("entropy_max")).crossJoin(q)
    cols = [F.round(f"mean_{c}", 4).alias(f"mean_{c}") for c in CLASSES]
    cols += [F.col("entropy_count"), F.round("entropy_mean", 4).alias("entropy_mean"),
             F.round("entropy_std", 4).alias("entropy_std"), F.round("entropy_min", 4).alias("entropy_min")]
    cols += [F.round(n, 4).alias(n) for n in q.columns]
    cols += [F.round("entropy_max", 4).alias("entropy_max")]
    return agg.select(*cols)


# ---------------------------------------------------------------- batch responses

def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def parse_label_lines(lines: DataFrame, remap_legacy: bool = True, cut: int | None = REASON_MAX_CHARS,
                      reject_null_reason: bool = True) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects) of batch output lines, before keeping one line per request id.

    Accepted rows carry custom_id, label, reason, line_id.  Rejected rows carry
    line_id and cause: bad outer JSON, null response, null body, content
    missing or not text, content not an object, or a reason that is not text.
    """
    nonblank = lines.filter(strip_text(F.col("line")) != "")
    df = with_computed(nonblank.select("line_id", "line"), _v=F.try_parse_json("line"))
    outer_ok = F.col("_v").isNotNull() & _vtype("_v").startswith("OBJECT")
    resp = F.variant_get("_v", "$.response", "variant")
    body = F.variant_get("_v", "$.response.body", "variant")
    choices = F.try_variant_get("_v", "$.response.body.choices", "array<variant>")
    content = F.variant_get("_v", "$.response.body.choices[0].message.content", "variant")
    df = with_computed(df, _outer_ok=outer_ok, custom_id=F.try_variant_get("_v", "$.custom_id", "string"),
                       _resp=resp, _body=body, _choices=choices, _content=content)
    resp_null = F.col("_resp").isNotNull() & F.is_variant_null("_resp")
    resp_obj = F.col("_resp").isNotNull() & _vtype("_resp").startswith("OBJECT")
    body_null = resp_obj & F.col("_body").isNotNull() & F.is_variant_null("_body")
    has_choices = F.coalesce(F.size("_choices") > 0, F.lit(False))
    content_text = F.col("_content").isNotNull() & (_vtype("_content") == "STRING")
    content_str = F.variant_get("_content", "$", "string")
    df = with_computed(df, _text=F.when(has_choices & content_text, content_str))
    df = with_computed(df, _data=F.when(is_one_json("_text"), F.try_parse_json("_text")))
    data_obj = F.col("_data").isNotNull() & _vtype("_data").startswith("OBJECT")
    raw_label = F.variant_get("_data", "$.label", "variant")
    label_present = raw_label.isNotNull()
    label = F.when(label_present, F.when(~F.is_variant_null(raw_label),
                                         F.try_variant_get("_data", "$.label", "string"))) \
        .otherwise(F.lit("noise"))
    raw_reason = F.variant_get("_data", "$.reason", "variant")
    reason_absent = raw_reason.isNull()
    reason_isnull = raw_reason.isNotNull() & F.is_variant_null(raw_reason)
    reason_text = F.try_variant_get("_data", "$.reason", "string")
    reason_is_string = raw_reason.isNotNull() & (_vtype(raw_reason) == "STRING")
    is_legacy = F.coalesce(label == F.lit(LEGACY_LABEL), F.lit(False))

    if remap_legacy:
        legacy_reason = F.concat(F.lit("Merged into hype_signal. Original: "),
                                 F.when(reason_absent, F.lit("")).when(reason_isnull, F.lit("None"))
                                 .otherwise(reason_text))
        final_label = F.when(is_legacy, F.lit("hype_signal")).otherwise(label)
        plain_reason = F.when(reason_absent, F.lit("")).when(reason_is_string, reason_text)
        final_reason = F.when(is_legacy, legacy_reason).otherwise(plain_reason)
        bad_reason = ~is_legacy & ~reason_absent & ~reason_is_string
    else:
        final_label = label
        final_reason = F.when(reason_absent, F.lit("")).when(reason_isnull, F.lit(None)) \
            .otherwise(reason_text)
        bad_reason = F.lit(False) if not reject_null_reason else (~reason_absent & ~reason_isnull
                                                                  & ~reason_is_string)
    if cut is not None:
        final_reason = F.substring(final_reason, 1, cut)

    no_response = ~has_choices
    cause = (F.when(~F.col("_outer_ok"), F.lit("bad outer JSON"))
             .when(resp_null, F.lit("null response"))
             .when(body_null, F.lit("null body"))
             .when(no_response, F.lit(None))
             .when(~content_text, F.lit("content missing or not text"))
             .when(F.col("_data").isNull(), F.lit(None))
             .when(~data_obj, F.lit("content not an object"))
             .when(bad_reason, F.lit("reason not text")))
    out_label = F.when(no_response, F.lit("noise")).when(F.col("_data").isNull(), F.lit("noise")) \
        .otherwise(final_label)
    out_reason = F.when(no_response, F.lit("No response")) \
        .when(F.col("_data").isNull(), F.lit("Parse error")).otherwise(final_reason)
    parsed = with_computed(df.withColumn("custom_id", F.coalesce("custom_id", F.lit(""))), cause=cause, label=out_label, reason=out_reason)
    accepted = parsed.filter(F.col("cause").isNull()).select("custom_id", "label", "reason", "line_id")
    rejects = parsed.filter(F.col("cause").isNotNull()).select("line_id", "cause")
    return accepted, rejects


def latest_per_request(accepted: DataFrame) -> DataFrame:
    """One row per custom_id: the accepted line with the greatest line_id."""
    best = accepted.groupBy("custom_id").agg(
        F.max(F.struct("line_id", "label", "reason")).alias("_b"))
    return best.select("custom_id", "_b.label", "_b.reason", "_b.line_id")


def parse_label_responses(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rejects = parse_label_lines(lines)
    return latest_per_request(accepted), rejects


def split_request_ids(lines: DataFrame) -> DataFrame:
    """Distinct custom_id values of parsable lines split back into the message key."""
    v = F.try_parse_json("line")
    ids = lines.select(F.try_variant_get(v, "$.custom_id", "variant").alias("_c")) \
        .filter(F.col("_c").isNotNull() & (F.schema_of_variant("_c") == "STRING")) \
        .select(F.variant_get("_c", "$", "string").alias("custom_id")).distinct()
    channel, message_id, valid = split_request_id(F.col("custom_id"))
    return ids.select("custom_id", channel.alias("channel"), message_id.alias("message_id"),
                      valid.alias("valid"))


def remap_legacy_labels(stored: DataFrame) -> DataFrame:
    """call_to_action -> hype_signal with a marked reason; other rows unchanged; idempotent."""
    legacy = F.coalesce(F.col("label") == F.lit(LEGACY_LABEL), F.lit(False))
    reason = F.concat(F.lit("Merged from call_to_action. Original: "),
                      F.coalesce(F.col("reason"), F.lit("None")))
    return stored.select("custom_id",
                         F.when(legacy, F.lit("hype_signal")).otherwise(F.col("label")).alias("label"),
                         F.when(legacy, reason).otherwise(F.col("reason")).alias("reason"),
                         legacy.alias("changed"))


def stored_raw_labels(lines: DataFrame) -> DataFrame:
    """Labels as stored before the legacy rule: raw label and uncut reason, one per custom_id."""
    accepted, _ = parse_label_lines(lines, remap_legacy=False, cut=None, reject_null_reason=False)
    return latest_per_request(accepted).select("custom_id", "label", "reason")


def merge_label_results(parsed: DataFrame, log: DataFrame,
                        labelled_keys: DataFrame | None = None) -> DataFrame:
    """Parsed labels joined to their messages by key; bad ids dropped, labelled keys skipped.

    Each key keeps the label of its latest line.  Messages come from the
    latest copy of the log; a label without a message keeps its key with
    ``matched`` false.
    """
    channel, message_id, valid = split_request_id(F.col("custom_id"))
    keyed = parsed.select(channel.alias("channel"), message_id.alias("message_id"), valid.alias("_ok"),
                          "label", "reason", "line_id").filter("_ok")
    keyed = keyed.groupBy("channel", "message_id").agg(
        F.max(F.struct("line_id", "label", "reason")).alias("_b")) \
        .select("channel", "message_id", "_b.label", "_b.reason")
    if labelled_keys is not None:
        keyed = keyed.join(labelled_keys.select("channel", "message_id"), ["channel", "message_id"],
                           "left_anti")
    msgs = latest_copies(log).select("channel", "message_id", "text", "date", "image_path",
                                     F.lit(True).alias("matched"))
    return keyed.join(msgs, ["channel", "message_id"], "left") \
        .select("channel", "message_id", "label", "reason", "text", "date", "image_path",
                F.coalesce("matched", F.lit(False)).alias("matched"))


# ---------------------------------------------------------------- request batches

def label_sample(log: DataFrame, fraction: float = LABEL_SAMPLE_FRACTION) -> DataFrame:
    """The first floor(fraction*N) log rows in fetch order, numbered in that order."""
    order = [F.col(c).asc_nulls_first() for c in ["fetch_timestamp", "channel", "message_id", "views", "text"]]
    order += [F.col(c).asc_nulls_first() for c in ["date", "from_id", "reply_to_msg_id", "forwards",
                                                   "image_path"]]
    numbered = global_row_number(log, order, "row_no")
    total = numbered.count()
    limit = int(math.floor(fraction * total))
    return numbered.filter(F.col("row_no") <= F.lit(limit))


def label_requests(sample: DataFrame, labelled: DataFrame, model: str = DEFAULT_MODEL,
                   prompt: str = DEFAULT_PROMPT) -> DataFrame:
    """One chat request per unlabelled sampled key (first sampled row of the key)."""
    todo = sample.filter(F.col("message_id").isNotNull()) \
        .join(labelled.select("channel", "message_id"), ["channel", "message_id"], "left_anti")
    first = todo.groupBy("channel", "message_id").agg(F.min(F.struct("row_no", "text")).alias("_f"))
    text = strip_text(F.col("_f.text"))
    user_text = F.when(text.isNull() | (text == ""), F.lit("[Empty]")).otherwise(text)
    out = first.select(request_id(F.col("channel"), F.col("message_id")).alias("custom_id"),
                       F.lit(LABEL_REQUEST["method"]).alias("method"), F.lit(LABEL_REQUEST["url"]).alias("url"),
                       F.lit(model).alias("model"), F.lit(LABEL_REQUEST["temperature"]).alias("temperature"),
                       F.lit(LABEL_REQUEST["max_tokens"]).cast("int").alias("max_tokens"),
                       F.lit(LABEL_REQUEST["response_type"]).alias("response_type"),
                       user_text.alias("user_text"))
    body = F.struct(F.col("model"), F.col("temperature"),
                    F.struct(F.col("response_type").alias("type")).alias("response_format"),
                    F.col("max_tokens"),
                    F.array(F.struct(F.lit("system").alias("role"), F.lit(prompt).alias("content")),
                            F.struct(F.lit("user").alias("role"), F.col("user_text").alias("content")))
                    .alias("messages"))
    return out.withColumn("body_json", F.to_json(body))


def label_progress(sample: DataFrame, labelled: DataFrame) -> DataFrame:
    """Sample size, labelled keys, sampled rows still to label, and percent done."""
    keys = labelled.select("channel", "message_id").distinct()
    n_labelled = keys.agg(F.count(F.lit(1)).alias("labelled"))
    left = sample.filter(F.col("message_id").isNotNull()) \
        .join(keys, ["channel", "message_id"], "left_anti").agg(F.count(F.lit(1)).alias("remaining"))
    size = sample.agg(F.count(F.lit(1)).alias("sample_size"))
    return size.crossJoin(n_labelled).crossJoin(left).select(
        "sample_size", "labelled", "remaining",
        F.try_divide(F.lit(100.0) * F.col("labelled"), F.col("sample_size").cast("double"))
        .alias("completion_pct"))


# ---------------------------------------------------------------- silver label columns

def add_label_columns(df: DataFrame) -> DataFrame:
    """Add the five nullable label columns that are missing; existing ones keep their values."""
    from pumpsignal.schemas import LABEL_COLUMNS
    for name, dtype in LABEL_COLUMNS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def attach_labels(silver: DataFrame, labels: DataFrame, scored: DataFrame) -> DataFrame:
    """Fill gpt_label/gpt_reason from merged labels and bert_* from classifier scores, by key."""
    base = silver.drop(*[c for c in ["gpt_label", "gpt_reason", "bert_probs", "bert_entropy", "bert_label"]
                         if c in silver.columns])
    llm = labels.select("channel", "message_id", F.col("label").alias("gpt_label"),
                        F.col("reason").alias("gpt_reason"))
    bert = scored.select("channel", "message_id", probs_json().alias("bert_probs"), "bert_entropy",
                         "bert_label")
    return base.join(llm, ["channel", "message_id"], "left").join(bert, ["channel", "message_id"], "left")
