from pyspark.sql import functions as F

from pumpsignal import jobs, schemas
from pumpsignal.plans import labels, reports


def counted(df, column):
    """``df`` with ``column`` passed through a function that counts its calls."""
    calls = df.sparkSession.sparkContext.accumulator(0)

    def same(value):
        calls.add(1)
        return value

    return df.withColumn(column, F.udf(same, df.schema[column].dataType)(column)), calls


def test_importance_is_computed_once_for_the_latest_explanation(spark, monkeypatch):
    rows = spark.sql("select 'AB' coin, timestamp'2024-05-01' + make_interval(0, 0, 0, 0, id) hour_ts, 'return' feature, 1D importance from range(3)")
    importance, calls = counted(rows, "hour_ts")
    monkeypatch.setattr(jobs, "_importance", lambda *_: importance)
    assert [(r["rank"], r["hour_ts"].hour) for r in jobs.latest_explanation(spark, "unused").collect()] == [(1, 2)]
    assert calls.value == 3


def test_explanations_are_computed_once_for_both_tables(spark, tmp_path):
    rows = spark.sql("select 'AB' coin, timestamp'2024-05-01' hour_ts, '[]' bert_explain, '{}' if_explain, '{}' lstm_explain, '{}' fusion_explain") \
        .select(*schemas.EXPLAIN_GOLD.fieldNames())
    rows, calls = counted(rows, "lstm_explain")
    assert reports.store_explanations(spark, f"{tmp_path}/all", f"{tmp_path}/risk", rows).count() == 1
    assert calls.value == 1


def test_label_requests_are_built_once_for_the_file_and_the_result(spark, tmp_path, monkeypatch):
    # messages made up for the test
    log = spark.createDataFrame([("a", i, "2024-05-01T00:00:00", f"2024-05-01T00:00:0{i}", None, "hello", None, 1, 1, None) for i in range(5)],
                                "channel string, message_id long, date string, fetch_timestamp string, from_id long, text string, "
                                "reply_to_msg_id long, views long, forwards long, image_path string")
    log.write.parquet(f"{tmp_path}/chat_messages.parquet")
    spark.createDataFrame([(1, "b", "{}")], "line_id long, batch_id string, line string").write.parquet(f"{tmp_path}/label_lines.parquet")
    built, seen = labels.label_requests, []

    def watched(*args):
        requests, calls = counted(built(*args), "custom_id")
        seen.append(calls)
        return requests

    monkeypatch.setattr(labels, "label_requests", watched)
    assert {r["custom_id"] for r in jobs.label_request_batch(spark, str(tmp_path)).collect()} == {"a_0", "a_1"}
    assert seen[0].value == 2
