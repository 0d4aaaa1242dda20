"""Corpus jobs over the tables of a data folder: each takes (spark, data_folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsignal.llm import decontaminate, exact_dedup, jaccard_join, language, likelihood, packing, page_text, \
    periodic_runs, quality, ranked_terms, secrets, token_files, url_rules
from pumpsignal.session import configure, run_folder

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, texts being equal when only the case of A-Z differs."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie inside 13-word windows of benchmark items, and whether they are 5 % or more."""
    hits = decontaminate.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                       decontaminate.is_contaminated().alias("contaminated"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page address, by the listed rules first and by mined rules elsewhere."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES, UNWANTED_HOST_WORDS)


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to token files and describe what is read back: place, count and checksum."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), path, end_id=0)
    return token_files.read_token_files(spark, path, checksums=True)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into full sequences of 4096 ids and shorter powers of two."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), end_id=2)


def _fold(folds: int):
    """Fold of a document for held-out checks, from its number alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, from a model fitted on two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", (_fold(3) == 1).alias("held_out"))
    model = language.fit_language_model(docs.where("not held_out"))
    return language.add_language(docs.drop("lang"), model, score="score").select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, from a model fitted on four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.fit_quality_model(docs.where("not held_out").join(labels, "doc_id"))
    return quality.add_quality(docs, model).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def text_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by pattern, and the places of all spans."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.fit_random_strings(docs))
    counts = [secrets.count_of("spans", kind).alias(f"n_{kind}") for kind in (secrets.ASSIGN, secrets.ACCESS, secrets.HEX)]
    return found.select("doc_id", *counts,
                        F.sha2(secrets.spans_text("spans", base_only=True).cast("binary"), 256).alias("base_sha256"),
                        secrets.spans_text("spans").alias("spans"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of each page and its length in code points."""
    return page_text.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more of their four-word shingles."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"), shingle=4, similarity=(85, 100))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each document under word counts and under a byte model, both learnt from nine tenths of them."""
    scored = likelihood.score_texts(_table(spark, folder, "documents"), _fold(10) != 0)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
                         "bits_per_byte")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with the most periods, and checksums of all runs and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs)
    best = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as n, -r.start as s, -r.period as p, r.length as length)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.s")).alias("start"), "_best.length",
        (-F.col("_best.p")).alias("period"), F.expr("1000 * _best.length div -_best.p").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return ranked_terms.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), best=20)
