"""Join documents whose sets of word shingles have a Jaccard similarity over a threshold, losing no pair.

Method: PartEnum signatures.  Sets are put into bands of similar size.  Within a band,
two sets over the threshold differ in at most k shingles.  The space of shingle hashes is
cut into groups of parts; since k differences cannot spoil all groups, in one of them the
sets agree on enough parts, and every choice of that many parts is a signature.  So each
pair over the threshold shares one.

Documents with equal sets are one node, however many there are.  The smallest node of a
signature leads all that have it.  The exact similarity is taken among the followers of
each leader: any two nodes that share a signature share its leader.  Many followers are cut
into blocks, and each pair of blocks is compared by itself.  Before any text is sent there,
counts of shingles by hash range rule out the nodes that cannot link to another: first few
counts for all, then more for those that are left.  These also part the followers of a leader into groups without
a possible link between them, which are compared by themselves.  Nodes that are joined already are not compared again.  Links
leave a comparison as a spanning forest, never as all pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsignal.llm.bloom import key_filter, with_keys, without_keys
from pumpsignal.llm.common import free_name, written
from pumpsignal.operators.components import components

#: Nodes, and shingles of all nodes, that a block has at most on average.
BLOCK_NODES, BLOCK_SHINGLES = 1000, 2_000_000
_REMEMBERED = 1_000_000  # nodes a task knows to have given
_AT_ONCE = 10_000  # pairs of counts compared at a time
_GROWTH = 1.6  # of band sizes
_COARSE, _FINE = 8, 11  # bits of a hash that tell its range, in the first and the second filter
_CELL = ["leader", "left", "right"]  # a leader and two blocks of its followers
_GROUP = [*_CELL, "likely"]  # those of them that possible links connect


_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> 30)
    x *= _FACTORS[0]
    x ^= x >> 27
    x *= _FACTORS[1]
    x ^= x >> 31
    return x


_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG = 64  # bytes of a word that is hashed by itself
_TOGETHER = 1 << 18  # bytes of text hashed at once


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words between ASCII white space, eight bytes of all words at a time, and where they start."""
    inside = np.zeros(len(text) + 2, bool)
    np.logical_not(_BLANK[np.frombuffer(text, np.uint8)], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))  # the eight bytes from each place on
    codes = _mix((eights[starts] & _FIRST_BYTES[np.minimum(sizes, 8)]) + sizes.astype(np.uint64))
    for done in range(8, _LONG, 8):
        longer = np.flatnonzero(sizes > done)
        if not len(longer):
            break
        codes[longer] = _mix(codes[longer] + (eights[starts[longer] + done] & _FIRST_BYTES[np.minimum(sizes[longer] - done, 8)]))
    for i in np.flatnonzero(sizes > _LONG):
        codes[i] = xxhash.xxh64_intdigest(text[starts[i]:starts[i] + sizes[i]])
    return codes, starts


def _runs(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words."""
    runs = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mix(runs) + codes[i:len(codes) - size + 1 + i]
    return _mix(runs)


def _in_slices(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The lower-cased texts in lists of about ``_TOGETHER`` bytes."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode().lower())
        size += len(held[-1])
        if size >= _TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text the ascending distinct 64-bit hashes of its runs of ``size`` words, A-Z lower-cased.

    Words are split at ASCII white space.  A shorter text has its whole word sequence as one.  Many
    texts are hashed at once, as a call of numpy costs more than the words of one text.
    """
    for held in _in_slices(texts):
        codes, starts = word_hashes(b" ".join(held))
        borders = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in held])).tolist()
        runs = _runs(codes, size) if len(codes) >= size else codes
        for a, b in zip(borders, borders[1:]):
            found = np.sort(runs[a:b - size + 1]) if b - a >= size else _runs(codes[a:b], b - a) if b > a else codes[:0]
            repeated = found[1:] == found[:-1]
            yield found[np.concatenate([[True], ~repeated])] if repeated.any() else found


def node_of(features: np.ndarray) -> int:
    """One signed 64-bit number for a set."""
    total = np.array([len(features)], np.uint64) + _mix(features).sum(dtype=np.uint64)
    return int(_mix(total).view(np.int64)[0])


def range_counts(features: np.ndarray, bits: int = _COARSE) -> bytes:
    """How many hashes lie in each of ``2 ** bits`` equal ranges, one byte each; 255 stands for more as well."""
    counts = np.bincount((features >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


class Signatures:
    """PartEnum signatures for the threshold ``part / whole``."""

    def __init__(self, part: int, whole: int):
        self.part, self.whole = part, whole

    @functools.lru_cache(maxsize=None)
    def bands(self, size: int) -> tuple:
        """Bands of a set of ``size``: (number, groups, parts, parts left out, groups sure to agree, borders of parts)."""
        found, number, first = [], 0, 1
        while first <= size:
            after = max(first + 1, int(first * _GROWTH))
            largest = (after - 1) * self.whole // self.part  # partner of a set in this band
            if size <= largest:
                differ = (after - 1 + largest) * (self.whole - self.part) // (self.whole + self.part)
                if differ:  # else only equal sets are similar
                    found.append((number, *self._plan(differ)))
            number, first = number + 1, after
        return tuple(found)

    @staticmethod
    @functools.lru_cache(maxsize=None)
    def _plan(differ: int) -> tuple:
        if differ <= 5:
            groups, parts, left_out, agree = 1, differ + 2, differ, 1
        else:
            parts, left_out, agree = 3, 1, 2 + differ // 32
            groups = differ // 2 + agree
        cells = groups * parts
        return groups, parts, left_out, agree, np.array([(i << 64) // cells for i in range(1, cells)], np.uint64)

    def of(self, features: np.ndarray) -> np.ndarray:
        """Signatures of a set of ascending hashes."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(features), dtype=np.uint64)])
        out = []
        for number, groups, parts, left_out, agree, borders in self.bands(len(features)):
            at = np.concatenate([[0], np.searchsorted(features, borders), [len(features)]])
            cell = (sums[at[1:]] - sums[at[:-1]]).reshape(groups, parts)
            count = np.diff(at).reshape(groups, parts)
            place = np.arange(groups, dtype=np.uint64)
            found, empty = [], []
            for i, chosen in enumerate(combinations(range(parts), parts - left_out)):
                value = _mix(place + np.uint64((number << 40) + (i << 20) + 1))
                for j in chosen:
                    value = _mix(value + cell[:, j])
                found.append(value)
                empty.append(count[:, chosen].sum(axis=1) == 0)
            found, empty = np.array(found), np.array(empty)
            # Parts without shingles agree by chance.  They are needed only if all sure groups could be such.
            out.append(found.ravel() if empty.any(axis=0).sum() >= agree else found[~empty])
        return np.concatenate(out) if out else np.empty(0, np.uint64)


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].to_pylist(), size))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                "counts": pa.array([range_counts(s) if len(s) else None for s in sets], pa.binary())})
    return run


def _fine_counts(size: int):
    """The texts' ``range_counts`` in many ranges, which tell long texts apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].to_pylist(), size))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                                   "found": pa.array([node_of(s) for s in sets], pa.int64()),
                                   "counts": pa.array([range_counts(s, _FINE) for s in sets], pa.binary())})
    return run


def _signature_rows(size: int, signatures: Signatures):
    """(signature, node) rows, those of an equal set once within a task's chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, nodes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for features in shingle_sets(batch["text"].to_pylist(), size):
                node = node_of(features)
                if not len(features) or node in seen:
                    continue
                seen.add(node)
                keys.append(signatures.of(features))
                nodes.append(np.full(len(keys[-1]), node, np.int64))
            yield pa.record_batch({"signature": pa.array(np.concatenate(keys).view(np.int64)),
                                   "node": pa.array(np.concatenate(nodes))})
            if len(seen) > _REMEMBERED:
                seen.clear()
    return run


def linked_groups(sets: list[np.ndarray], part: int, whole: int) -> np.ndarray:
    """For each set, the index of the first set that links of similarity ``part / whole`` lead to."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, feature, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    owner, feature = owner[shared[feature]], (np.cumsum(shared) - 1)[feature[shared[feature]]]
    order = np.argsort(feature, kind="stable")
    owner, feature = owner[order], feature[order]
    common = np.zeros((n, n), np.float32)
    n_shared = int(shared.sum())
    width = max(1, min(n_shared, max(64, (1 << 22) // n)))
    for start in range(0, n_shared, width):
        a, b = np.searchsorted(feature, [start, start + width])
        table = np.zeros((n, width), np.float32)
        table[owner[a:b], feature[a:b] - start] = 1
        common += table @ table.T
    common = common.astype(np.int64)
    linked = whole * common >= part * (sizes[:, None] + sizes[None, :] - common)
    group = np.full(n, -1)
    for i in range(n):
        if group[i] < 0:
            reached = np.zeros(n, bool)
            reached[i], new = True, np.array([i])
            while len(new):
                near = linked[new].any(axis=0) & ~reached
                reached |= near
                new = np.flatnonzero(near)
            group[reached] = i
    return group


def _possible_links(sizes: np.ndarray, counts: np.ndarray, part: int, whole: int, cells: np.ndarray | None,
                    settled: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets whose similarity could be ``part / whole``, judged by their ``range_counts``, but for ``settled`` ones.

    Two sets share at most the smaller count of each range, so no similar pair is lost.  With
    ``cells``, ascending numbers, only sets of the same cell are compared.
    """
    cells = np.zeros(len(sizes), np.int64) if cells is None else cells
    full = (counts == 255).any(axis=1)
    first = np.arange(len(sizes))
    for apart in range(1, len(sizes)):  # each set with the one so many places on, in all cells at once
        first = first[first + apart < len(sizes)]
        first = first[cells[first] == cells[first + apart]]
        if not len(first):
            break
        open_ = first[~settled(first, first + apart)]
        for a in np.split(open_, range(_AT_ONCE, len(open_), _AT_ONCE)):
            b = a + apart
            common = np.minimum(counts[a], counts[b]).sum(axis=1, dtype=np.int64)
            fits = (whole * common >= part * (sizes[a] + sizes[b] - common)) | full[a] | full[b]
            yield a[fits], b[fits]


def may_link(sizes: np.ndarray, counts: np.ndarray, part: int, whole: int, cells: np.ndarray | None = None) -> np.ndarray:
    """Which sets could have a similarity of ``part / whole`` to another of their cell."""
    able = np.zeros(len(sizes), bool)
    for a, b in _possible_links(sizes, counts, part, whole, cells, lambda a, b: able[a] & able[b]):
        able[a] = able[b] = True
    return able


def likely_groups(sizes: np.ndarray, counts: np.ndarray, part: int, whole: int, cells: np.ndarray | None = None) -> np.ndarray:
    """For each set, the index of the first set of its cell that possible links lead to."""
    group = np.arange(len(sizes))
    for a, b in _possible_links(sizes, counts, part, whole, cells, lambda a, b: group[a] == group[b]):
        while len(apart := np.flatnonzero(group[a] != group[b])):
            a, b = a[apart], b[apart]
            np.minimum.at(group, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
            while (group[group] != group).any():
                group = group[group]
    return group


def _may_link(part: int, whole: int, grouped: bool = False):
    """The rows of the sorted input that could link to another of their (leader, left, right).

    With ``grouped``, the first node that possible links lead to is added as ``likely``.
    """
    def kept(rows: pa.Table, cells: np.ndarray) -> pa.RecordBatch:
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint8).reshape(len(rows), -1 if len(rows) else 1)
        found = rows.select([*_CELL, "node", "doc_id"])
        if grouped:
            group = likely_groups(rows["n_shingles"].to_numpy(), counts, part, whole, cells)
            able = np.bincount(group, minlength=len(rows))[group] > 1
            found = found.append_column("likely", pa.array(rows["node"].to_numpy()[group]))
        else:
            able = may_link(rows["n_shingles"].to_numpy(), counts, part, whole, cells)
        found = found.filter(pa.array(able)).combine_chunks()
        return pa.record_batch([c.combine_chunks() for c in found.columns], found.column_names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # rows of a cell that may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            if not len(rows):
                continue
            keys = [rows[c].to_numpy() for c in _CELL]
            cells = np.concatenate([[0], np.cumsum(np.any([k[1:] != k[:-1] for k in keys], axis=0))])
            last = int(np.searchsorted(cells, cells[-1]))
            yield kept(rows.slice(0, last), cells[:last])
            rest = rows.slice(last)
        if rest:
            yield kept(rest, np.zeros(len(rest), np.int64))
    return run


def _compare(size: int, part: int, whole: int):
    """Links within each likely group of the sorted input, as rows from a node to the first of its group."""
    def links(rows: dict[int, np.ndarray]) -> tuple[list, list]:
        nodes = list(rows)
        group = linked_groups(list(rows.values()), part, whole)
        return [n for n, g in zip(nodes, group) if nodes[g] != n], [nodes[g] for n, g in zip(nodes, group) if nodes[g] != n]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows = None, {}
        for batch in batches:
            a, b = [], []
            sets = shingle_sets(batch["text"].to_pylist(), size)
            for *key, node, features in zip(*(batch[c].to_pylist() for c in (*_GROUP, "node")), sets):
                if key != cell:
                    if len(rows) > 1:
                        found = links(rows)
                        a, b = a + found[0], b + found[1]
                    cell, rows = key, {}
                if node_of(features) == node:
                    rows[node] = features
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
        if len(rows) > 1:
            a, b = links(rows)
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _cells(near: DataFrame, nodes: DataFrame) -> DataFrame:
    """A row of ``nodes`` for each pair of blocks (left, right) that it is compared in, under each leader it follows."""
    members = written(near.union(near.select("leader", "leader").distinct()).join(nodes, "node"), "followers")
    blocks = written(members.groupBy("leader").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")), "blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))) \
        .otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    return members.join(blocks, "leader").withColumn("own", own) \
        .select("*", F.explode(others).alias("other")) \
        .select("leader", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
                "node", "doc_id", "n_shingles", "counts")


def _together(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.repartition(*key).sortWithinPartitions(*key)


def _wanted(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """Documents that ``cells`` name, and perhaps a few more."""
    name = "_maybe"
    return key_filter(cells.select("doc_id").distinct(), "doc_id").mark(docs, F.col("doc_id"), name).where(name).drop(name)


def _in_cells(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """``docs`` joined to each row of ``cells`` that names them."""
    return docs.join(cells.withColumnRenamed("doc_id", "_doc"), F.col("doc_id").eqNullSafe(F.col("_doc"))).drop("_doc")


def _links(docs: DataFrame, cells: DataFrame, compare) -> DataFrame:
    """Components of the nodes that ``compare`` links within any likely group of ``cells``.

    Near copies follow many leaders together.  So each node is compared under its smallest leader first, and
    then only in the groups that are not yet in one component.
    """
    def compared(cells: DataFrame, name: str) -> DataFrame:
        rows = _in_cells(_wanted(docs, cells), cells).select(*_GROUP, "node", "text")
        return written(_together(rows, _GROUP).mapInArrow(compare, "a long, b long"), name)

    smallest = cells.groupBy("node").agg(F.min("leader").alias("leader"))
    links = compared(written(cells.join(smallest, ["node", "leader"]), "first-comparisons"), "first-links")
    joined = cells.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = joined.groupBy(*_GROUP).agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b").select(*_GROUP)
    rest = written(cells.join(split, _GROUP), "other-comparisons")
    return components(links.union(compared(rest, "other-links")))


def similar_groups(docs: DataFrame, shingle: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle``-word
    shingles is at least ``similarity`` (a fraction of two whole numbers).
    ``component_id`` is the smallest doc_id that links lead to, its own included.  NULL,
    empty and blank texts have no shingles and no links.
    """
    part, whole = similarity
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = written(docs.mapInArrow(_sets(shingle), "doc_id long, n_shingles long, node long, counts binary"),
                   "shingle-sets")
    nodes = written(sets.where("node is not null").groupBy("node")
                    .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                         F.first("counts").alias("counts")), "shingle-nodes")

    rows = docs.select("text").mapInArrow(_signature_rows(shingle, Signatures(part, whole)), "signature long, node long")
    near = rows.select("node", F.min("node").over(Window.partitionBy("signature")).alias("leader")) \
        .where("node != leader").distinct()
    cell = "leader long, left int, right int, node long, doc_id long"
    cells = written(_together(_cells(written(near, "near"), nodes), _CELL).mapInArrow(_may_link(part, whole), cell), "likely-comparisons")
    fine = _wanted(docs, cells).mapInArrow(_fine_counts(shingle), "doc_id long, n_shingles long, found long, counts binary")
    cells = written(_together(_in_cells(fine, cells).where("found = node"), _CELL)
                    .mapInArrow(_may_link(part, whole, grouped=True), f"{cell}, likely long"), "comparisons")
    links = _links(docs, cells, _compare(shingle, part, whole))

    linked = links.join(nodes, "node")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = nodes.select("node", F.col("doc_id").alias("first_doc")) \
        .join(linked.select("node", "component").join(smallest, "component").select("node", "component_id"), "node", "left") \
        .select("node", F.coalesce("component_id", "first_doc").alias("component_id"))
    return sets.join(written(of_node, "node-components"), "node", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, shingle: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """``docs`` with one row of each group of linked ones: that with the smallest doc_id.  All columns are kept.

    Documents are told apart by their text, so NULL and repeated doc_ids do no harm.  A
    NULL doc_id stays only if its group has no other.
    """
    key, group = free_name(docs, "text_key"), free_name(docs, "similar_group")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    texts = written(similar_groups(keyed.select(F.col(key).alias("doc_id"), "text"), shingle, similarity)
                    .where("n_shingles > 0").groupBy(F.col("doc_id").alias(key), F.col("component_id").alias(group)).count(),
                    "similar-texts")
    several = texts.groupBy(group).agg(F.sum("count").alias("rows")).where("rows > 1").select(group)
    grouped = written(texts.join(several, group).select(key, group), "similar-groups")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    kept = with_keys(keyed, key, grouped).groupBy(group) \
        .agg(F.min_by(row, F.struct(F.col("doc_id").isNull(), "doc_id", "text")).alias("row")).select("row.*")
    return without_keys(keyed, key, grouped.select(key)).drop(key).union(kept)
