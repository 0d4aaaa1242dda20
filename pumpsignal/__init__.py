"""pumpsignal: Spark jobs that warn of coordinated coin price pumps.

The library turns a chat message log and 1-minute exchange candles into hourly
social and market signals, a fused coin-hour panel, forecast windows, anomaly
and risk scores, and the explanations and reports built on them.  Every job is
a DataFrame-to-DataFrame function; I/O happens only in ``sources`` and in the
keyed writers of ``operators.keyed``.
"""

from pumpsignal.constants import CLASSES, FEATURES, HEADS

__all__ = ["CLASSES", "FEATURES", "HEADS"]
