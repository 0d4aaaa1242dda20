"""Token files: the ids of a corpus under one canonical Huffman code, readable in independent blocks.

A folder of token files holds ``codebook`` (the code length of each id) and ``blocks``
(Parquet, in ascending doc_id order).  A block has whole documents: their ids as one
bit string, each document from a byte border, and the bit offset of every 256th id.
Any block is decoded by itself, and within it all stretches of 256 ids at once, by a
table from the next bits to an id and its length.

Code lengths come from the counts of all ids of the corpus and are limited, so that the
table stays small.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsignal.llm.common import written
from pumpsignal.llm.tokens import tokenizer

STRIDE = 256
BLOCK_BYTES = 1 << 20


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Best code lengths of at most ``limit`` bits for positive ``counts`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves, packages, levels = counts[order].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(limit):
        weights = np.concatenate([leaves, packages])
        rank = np.argsort(weights, kind="stable")
        levels.append(rank < n)
        pairs = weights[rank][:len(weights) // 2 * 2]
        packages = pairs.reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        found = int(is_leaf[:take].sum())
        lengths[order[:found]] += 1
        take = 2 * (take - found)
    return lengths


class Code:
    """Canonical code over the ids in ``ids`` (ascending) with bit ``lengths``."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.bits = int(lengths.max(initial=1))
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        room = np.left_shift(1, self.bits - lengths)
        self.length = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.word = np.zeros(len(self.length), np.uint64)
        self.length[ids] = lengths
        self.word[ids] = (np.cumsum(room) - room) >> (self.bits - lengths)
        self.id_of, self.length_of = np.zeros(1 << self.bits, np.uint32), np.ones(1 << self.bits, np.int64)
        used = int(room.sum())
        self.id_of[:used], self.length_of[:used] = np.repeat(ids, room), np.repeat(lengths, room)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Bits of consecutive documents of ``sizes`` ids, the byte where each ends, and each id's bit offset."""
        length = self.length[ids]
        after = np.concatenate([[0], np.cumsum(length)])
        ends = np.cumsum(sizes)
        doc_bits = after[ends] - after[ends - sizes]
        end_byte = np.cumsum((doc_bits + 7) // 8)
        shift = np.concatenate([[0], end_byte[:-1] * 8]) - after[ends - sizes]
        at = after[:-1] + np.repeat(shift, sizes)
        out = np.zeros(int(end_byte[-1]) // 8 + 2 if len(end_byte) else 1, np.uint64)
        if len(ids):
            word, slot, free = self.word[ids], at >> 6, 64 - (at & 63)
            over = length - free
            fits = over <= 0
            head = np.where(fits, word << np.where(fits, -over, 0).astype(np.uint64),
                            word >> np.where(fits, 0, over).astype(np.uint64))
            first = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
            out[slot[first]] = np.bitwise_or.reduceat(head, first)
            cut = np.flatnonzero(~fits)
            out[slot[cut] + 1] |= word[cut] << (64 - over[cut]).astype(np.uint64)
        return out.astype(">u8").tobytes(), end_byte, at

    def decode(self, data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of stretches that start at the bit offsets ``starts`` and have ``sizes`` (positive) ids."""
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        order = np.argsort(-sizes, kind="stable")
        at, to, sizes = starts[order].copy(), (np.cumsum(sizes) - sizes)[order], sizes[order]
        out = np.empty(int(sizes.sum()), np.uint32)
        for step in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes, -step, side="left"))  # stretches with more than ``step`` ids
            at, to = at[:live], to[:live]
            ahead = window[at >> 3] >> (32 - self.bits - (at & 7)).astype(np.uint32) & np.uint32((1 << self.bits) - 1)
            out[to + step] = self.id_of[ahead]
            at += self.length_of[ahead]
        return out


def _tokenize(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = tokenizer(path)
        end = np.array([end_id], reader.type).tobytes()
        for batch in batches:
            ids = [(reader.encode_bytes(t) if t else b"") + end for t in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())})
    return run


def _count(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer.cache_clear()  # a worker process goes on from task to task; the pieces it remembers are not needed again
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind))
            wide = max(len(found), len(total))
            total = np.pad(total, (0, wide - len(total))) + np.pad(found, (0, wide - len(found)))
        ids = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(ids, pa.int64()), "count": pa.array(total[ids], pa.int64())})
    return run


def _encode(code: Code, kind: str):
    """Documents in bits, with the offset of every 256th id from the document's start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                docs = part["ids"].to_pylist()
                sizes = np.array([len(d) for d in docs], np.int64) // np.dtype(kind).itemsize
                data, end, bit = code.encode(np.frombuffer(b"".join(docs), kind), sizes)
                start, first = np.concatenate([[0], end[:-1]]), np.cumsum(sizes) - sizes
                marks = [(bit[f:f + n:STRIDE] - s * 8).astype("<u4").tobytes() for f, n, s in zip(first, sizes, start)]
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "n_tokens": pa.array(sizes, pa.int64()),
                    "bits": pa.array([data[s:e] for s, e in zip(start, end)], pa.binary()),
                    "marks": pa.array(marks, pa.binary())})
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive documents joined to blocks of about a megabyte."""
    part, docs, size = TaskContext.get().partitionId(), [], 0

    def block() -> pa.RecordBatch:
        ids, n, bits, marks = zip(*docs)
        start = np.concatenate([[0], np.cumsum([len(b) for b in bits])])[:-1] * 8
        offsets = [np.frombuffer(m, "<u4").astype("<i8") + s for m, s in zip(marks, start)]
        return pa.record_batch({
            "part": pa.array([part], pa.int32()), "doc_ids": pa.array([list(ids)], pa.list_(pa.int64())),
            "n_tokens": pa.array([list(n)], pa.list_(pa.int64())), "block_tokens": pa.array([sum(n)], pa.int64()),
            "marks": pa.array([np.concatenate(offsets).tobytes()], pa.binary()),
            "bits": pa.array([b"".join(bits)], pa.binary()), "before": pa.array([before], pa.int64())})

    before = 0  # ids of this file in earlier blocks
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_tokens", "bits", "marks"))):
            docs.append(row)
            size += len(row[2])
            if size >= BLOCK_BYTES:
                yield block()
                before += sum(d[1] for d in docs)
                docs, size = [], 0
    if docs:
        yield block()


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Encode all texts of ``docs`` (doc_id, text), each closed by ``end_id``, into token files under ``path``.

    NULL and empty texts have the end id alone.  Rows with a NULL doc_id come first; rows
    that share a doc_id follow one another.
    """
    kind = tokenizer(tokenizer_path).type.str
    ids = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .mapInArrow(_tokenize(tokenizer_path, end_id), "doc_id long, ids binary"), "token-ids")
    counts = ids.select("ids").mapInArrow(_count(kind), "id long, count long").groupBy("id").agg(F.sum("count").alias("n")) \
        .orderBy("id").toPandas()  # a row for each id in use: the vocabulary at most
    seen = counts["id"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64), max(16, int(len(seen)).bit_length() + 2))
    spark = docs.sparkSession
    spark.createDataFrame(list(zip(seen.tolist(), lengths.tolist())), "id long, bits long").coalesce(1) \
        .write.parquet(f"{path}/codebook")
    # Ranges of doc_id from the ids table: repartitionByRange would encode everything twice, once to sample it.
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = sorted(set(ids.approxQuantile("doc_id", [i / files for i in range(1, files)], 0.2 / files)))
    borders = F.lit([int(b) for b in borders]).cast("array<long>")
    part = F.size(F.filter(borders, lambda b: b < F.col("doc_id")))
    ids.mapInArrow(_encode(Code(seen, lengths), kind), "doc_id long, n_tokens long, bits binary, marks binary") \
        .repartitionById(files, part).sortWithinPartitions("doc_id", "bits") \
        .mapInArrow(_blocks, "part int, doc_ids array<long>, n_tokens array<long>, block_tokens long, marks binary, "
                             "bits binary, before long") \
        .write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers; with ``checksums`` there is their
    unsigned CRC-32 ``ids_crc32`` in their place.
    """
    book = spark.read.parquet(f"{path}/codebook").orderBy("id").toPandas()
    code = Code(book["id"].to_numpy(np.int64), book["bits"].to_numpy(np.int64))
    name = "ids_crc32" if checksums else "ids"
    blocks = spark.read.parquet(f"{path}/blocks")
    starts, total = {}, 0
    for part, n in blocks.groupBy("part").agg(F.sum("block_tokens")).orderBy("part").collect():  # a row for each file
        starts[part], total = total, total + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.array(row["n_tokens"], np.int64)
                stretches = (n + STRIDE - 1) // STRIDE
                sizes = np.full(int(stretches.sum()), STRIDE, np.int64)
                sizes[np.cumsum(stretches) - 1] = n - (stretches - 1) * STRIDE
                ids = code.decode(row["bits"], np.frombuffer(row["marks"], "<i8"), sizes)
                end = np.cumsum(n)
                first = starts[row["part"]] + row["before"]
                docs = [ids[e - k:e].astype("<u4").tobytes() for e, k in zip(end, n)]
                last = pa.array([zlib.crc32(d) for d in docs], pa.int64()) if checksums else pa.array(docs, pa.binary())
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(end - n + first, pa.int64()),
                                       pa.array(n, pa.int64()), last], ["doc_id", "start", "n_tokens", name])
    return blocks.mapInArrow(run, f"doc_id long, start long, n_tokens long, {name} {'long' if checksums else 'binary'}")
