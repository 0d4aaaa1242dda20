"""A language with few labelled texts is learned beside a large one."""

from pyspark.sql import functions as F

from pumpsignal.llm import language


def test_every_language_is_learned(spark):
    common = spark.range(30_000).select(F.concat_ws(" ", F.lit("the cat"), F.hex("id"), F.translate(F.hex("id"), "0123456789", "ghijklmnop"))
                                        .alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([(f"kissa ja koira {c}", "fi") for c in "aeiou"], "text string, lang string")
    model = language.fit_language_model(common.union(rare), fit_rows=300, model_words=40)
    assert model.languages == ["en", "fi"]
    assert model.predict("koira ja kissa")[0] == "fi" and model.predict("the cat")[0] == "en"
