from pumpsignal.plans import labels

COSTLY = "parseJson("


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_label_line_and_its_content_are_parsed_once_each(spark):
    lines = spark.createDataFrame([(1, "b", "{}")], "line_id long, batch_id string, line string")
    for part in labels.parse_label_lines(lines):
        assert optimized(part).count(COSTLY) == 2
