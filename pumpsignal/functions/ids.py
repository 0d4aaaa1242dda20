"""Request ids that encode a message key as ``{channel}_{message_id}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_id(channel: Column, message_id: Column) -> Column:
    return F.concat(channel, F.lit("_"), message_id.cast("string"))


def split_request_id(custom_id: Column) -> tuple[Column, Column, Column]:
    """(channel, message_id, valid): split at the last underscore; the tail must be an integer."""
    head = F.regexp_extract(custom_id, r"(?s)^(.*)_([^_]*)$", 1)
    tail = F.regexp_extract(custom_id, r"(?s)^(.*)_([^_]*)$", 2)
    has_sep = custom_id.contains("_")
    number = F.when(has_sep & tail.rlike(r"^[+-]?[0-9]+$"), tail.try_cast("bigint"))
    valid = number.isNotNull()
    return F.when(valid, head), number, F.coalesce(valid, F.lit(False))


def path_message_key(path: Column) -> tuple[Column, Column]:
    """Message key from an image file name ``.../{channel}_{message_id}.jpg``."""
    stem = F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.jpg$", "")
    channel, message_id, valid = split_request_id(stem)
    return channel, message_id
