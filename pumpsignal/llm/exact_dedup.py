"""Exact duplicate removal that shuffles only rows whose text may be repeated.

Two passes over text digests.  The first counts the rows that fall on each slot
of a hashed bit table and keeps the slots with two or more: a Bloom filter of the
possibly repeated texts.  The second tests every row against it.  Rows that miss
are certainly unique and pass straight through; only the rest are grouped by
digest.  A false hit costs a shuffled row, never a wrong answer.

The filter has a bounded size (see :mod:`pumpsignal.llm.bloom`).  With more rows than that
serves well, more unique rows are shuffled and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpsignal.llm.bloom import MAX_SLOTS, key_filter
from pumpsignal.llm.common import free_name, lower_ascii, written


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the text with A-Z lower-cased; NULL counts as the empty text."""
    return F.sha2(lower_ascii(text).cast("binary"), 256)


def exact_groups(docs: DataFrame, max_slots: int = MAX_SLOTS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the row that stays for its text, and the group's size.

    Returns doc_id, keep_id, group_size, kept, text_sha256.  The largest doc_id of a
    group stays; of several rows with that doc_id, exactly one is marked ``kept``.
    A NULL doc_id stays only if its group has no other.
    """
    digests = written(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"),
                                  F.monotonically_increasing_id().alias("row")), "text-digests")
    marked = key_filter(digests, "text_sha256", least=2, max_slots=max_slots).mark(digests, F.col("text_sha256"), "maybe")
    alone = marked.where("not maybe").select("doc_id", F.col("doc_id").alias("keep_id"),
                                             F.lit(1).cast("long").alias("group_size"),
                                             F.lit(True).alias("kept"), "text_sha256")
    rest = marked.where("maybe")
    # Written, so that the join deals out both sides anew and can split the rows of a common text.
    groups = written(rest.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                                     F.count(F.lit(1)).alias("group_size")), "text-groups")
    return alone.union(rest.join(groups, "text_sha256").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256"))


def drop_exact_repeats(docs: DataFrame, max_slots: int = MAX_SLOTS) -> DataFrame:
    """``docs`` with one row of each distinct text (A-Z lower-cased): that with the largest doc_id.

    All columns are kept.  An empty table gives an empty table.
    """
    digest, mark = free_name(docs, "text_sha256"), free_name(docs, "maybe_repeated")
    digests = written(docs.select(text_digest(F.col("text")).alias("digest")), "text-digests")
    marked = key_filter(digests, "digest", least=2, max_slots=max_slots) \
        .mark(docs.withColumn(digest, text_digest(F.col("text"))), F.col(digest), mark)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    kept = marked.where(F.col(mark)).groupBy(digest) \
        .agg(F.max_by(row, F.struct("doc_id", "text")).alias("row")).select("row.*")
    return marked.where(~F.col(mark)).select(*[f"`{c}`" for c in docs.columns]).union(kept)
