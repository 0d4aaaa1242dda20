"""Landed message files: strict and lenient reading, and the inventory of gold tables."""

import json

import pytest

from pumpsignal import schemas
from pumpsignal.operators.keyed import create_if_absent
from pumpsignal.plans import labels, reports
from pumpsignal.session import run_folder
from pumpsignal.sources import messages

GOOD = [("c", 1, "2024-05-01T00:00:00", "2024-05-01T01:00:00+00:00", None, "a\r\n b  \U0001F680 \"x\" \\", None, 5, None, None),
        ("c", 2, "2024-05-01", "2024-05-01", 7, "", 1, None, 0, "data/images/c_2.jpg")]


def landed(spark, lines):
    path = run_folder(spark, "test-landed")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    return path


def line(row):
    return json.dumps(dict(zip(schemas.CHAT_MESSAGES.fieldNames(), row)), ensure_ascii=False)


def test_lenient_reading_loses_only_damaged_lines(spark):
    good = [line(r) for r in GOOD]
    damaged = [good[0][:60], good[0] + good[1], good[1] + " x", '{"channel": "c", "message_id": "many"}', "plain words"]
    path = landed(spark, [good[0], "", damaged[0], good[1], "  ", *damaged[1:], good[1]])
    assert [tuple(r) for r in messages.read_message_jsonl(spark, path, strict=False).collect()] == [GOOD[0], GOOD[1], GOOD[1]]
    assert [r["skipped"] for r in messages.skipped_lines(spark, path).collect()] == [5]
    with pytest.raises(Exception, match="damaged line"):
        messages.read_message_jsonl(spark, path).count()


def test_strict_reading_accepts_whole_files(spark):
    path = landed(spark, [line(GOOD[0]), "", line(GOOD[1])])
    assert [tuple(r) for r in messages.read_message_jsonl(spark, path).collect()] == GOOD
    assert messages.skipped_lines(spark, path).count() == 0


def test_words_after_a_label_object_are_a_parse_error(spark):
    def response(content):
        return json.dumps({"custom_id": "c_1", "response": {"body": {"choices": [{"message": {"content": content}}]}}})
    lines = spark.createDataFrame([(1, "b", response('{"label": "noise", "reason": "r"} Hope this helps!'))], schemas.LABEL_LINES)
    assert [tuple(r)[1:3] for r in labels.parse_label_responses(lines)[0].collect()] == [("noise", "Parse error")]


def test_inventory_before_and_after_filling(spark):
    path = f"{run_folder(spark, 'test-gold')}/pump_risk_gold"
    empty = reports.table_inventory({"pump_risk_gold": create_if_absent(spark, path, schemas.PUMP_RISK_GOLD)}).collect()
    assert [tuple(r) for r in empty][:3] == [("pump_risk_gold", 1, "hour_ts", "TIMESTAMP", 0, 0), ("pump_risk_gold", 2, "coin", "STRING", 0, 0),
                                             ("pump_risk_gold", 3, "pump_probability", "DOUBLE", 0, 0)]
    spark.sql("select timestamp'2024-05-01' hour_ts, 'A' coin, cast(null as double) pump_probability, 1D z_lstm, 1D z_if, 1D z_social, "
              "date'2024-05-01' day").write.mode("append").partitionBy("day").parquet(path)
    filled = reports.table_inventory({"pump_risk_gold": create_if_absent(spark, path, schemas.PUMP_RISK_GOLD)}).collect()
    assert [(r["row_count"], r["null_count"]) for r in filled] == [(1, 0), (1, 0), (1, 1), (1, 0), (1, 0), (1, 0)]
