"""Classifier outputs and risk formulas as column expressions.

The four-class functions are unrolled rather than written with higher-order
functions so that they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpsignal.constants import CLASSES, PUMP_WEIGHTS, SOFTMAX_TEMPERATURE


def logits_complete(logits: Column) -> Column:
    """True when the logits array holds exactly four non-null values."""
    return (logits.isNotNull() & (F.size(logits) == len(CLASSES))
            & F.coalesce(F.forall(logits, lambda x: x.isNotNull()), F.lit(False)))


def softmax(logits: Column, temperature: float = SOFTMAX_TEMPERATURE) -> list[Column]:
    """Temperature-scaled probabilities, one column per class (max subtracted for stability)."""
    scaled = [F.get(logits, i) / F.lit(temperature) for i in range(len(CLASSES))]
    top = F.greatest(*scaled)
    exps = [F.exp(s - top) for s in scaled]
    total = exps[0] + exps[1] + exps[2] + exps[3]
    return [e / total for e in exps]


def top_class(probs: list[Column]) -> Column:
    """Name of the most probable class; the first in class order wins a tie."""
    p0, p1, p2, p3 = probs
    return (F.when((p0 >= p1) & (p0 >= p2) & (p0 >= p3), F.lit(CLASSES[0]))
            .when((p1 >= p2) & (p1 >= p3), F.lit(CLASSES[1]))
            .when(p2 >= p3, F.lit(CLASSES[2]))
            .otherwise(F.lit(CLASSES[3])))


def entropy(probs: list[Column]) -> Column:
    """-sum(p * ln(p + 1e-9))."""
    terms = [p * F.log(p + F.lit(1e-9)) for p in probs]
    return -(terms[0] + terms[1] + terms[2] + terms[3])


def social_pressure(hype: Column, reveal: Column, velocity: Column) -> Column:
    return (hype + F.lit(2.0) * reveal) * velocity


def hl_range(high: Column, low: Column, close: Column) -> Column:
    return F.try_divide(high - low, close)


def simple_return(close: Column, prev_close: Column) -> Column:
    return F.try_divide(close, F.when(prev_close != 0, prev_close)) - F.lit(1.0)


def log_return(close: Column, prev_close: Column) -> Column:
    return F.ln(F.try_divide(close, F.when(prev_close != 0, prev_close)))


def stand_in_anomaly(hl: Column, log_ret: Column) -> Column:
    """Stand-in anomaly score s/(s + 0.05) with s = |hl_range| + |log_return|."""
    s = F.abs(hl) + F.abs(log_ret)
    return s / (s + F.lit(0.05))


def pump_logit(z_lstm: Column, z_if: Column, z_social: Column) -> Column:
    return (F.lit(PUMP_WEIGHTS["z_lstm"]) * z_lstm + F.lit(PUMP_WEIGHTS["z_if"]) * z_if
            + F.lit(PUMP_WEIGHTS["z_social"]) * z_social)


def sigmoid(x: Column) -> Column:
    """1/(1 + exp(-x)); saturates to 0 or 1 without error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))
