"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, odd rows included."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pumpsignal.llm import decontaminate, exact_dedup, jaccard_join, language, packing, page_text, quality, secrets, url_rules
from pumpsignal.operators.components import components
from pumpsignal.llm.token_files import code_lengths, read_token_files, write_token_files
from pumpsignal.llm.tokens import CachedTokenizer
from pumpsignal.session import run_folder

SCHEMA = "doc_id long, text string, text_sha256 string"


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, odd and empty rows; every 40-word base has variants."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    out = [None, "", "  ", "one", "One", "two words", "É é", "x  y\n\n z ", "the " * 50]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([12, 40, 150]))]
        for edits in (0, 0, 1, 2, 6):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
        out.append(" ".join(base).upper())
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], SCHEMA).repartition(3).persist()


def test_exact_groups_and_drop(spark, docs, texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""), []).append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    for slots in (1 << 28, 64):  # a filter that is far too small changes nothing
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(docs, slots).collect()}
        assert got == want
    kept = exact_dedup.drop_exact_repeats(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    twice = docs.union(docs)
    assert exact_dedup.exact_groups(twice).where("kept").count() == len(groups)
    assert exact_dedup.drop_exact_repeats(docs.limit(0)).count() == 0


def _brute_groups(texts, size, part, whole):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and whole * len(a & b) >= part * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("blocks", [1000, 3])
def test_similar_groups_match_all_pairs(docs, texts, blocks, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", blocks)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, 4, (85, 100)).collect()}
    assert got == _brute_groups(texts, 4, 85, 100)


def test_signatures_lose_no_pair():
    rng, signatures = np.random.default_rng(2), jaccard_join.Signatures(80, 100)
    for size in (1, 2, 5, 9, 30, 200, 3000):
        for _ in range(40):
            a = rng.integers(0, 2 ** 64, size, np.uint64, endpoint=False)
            changed = int(rng.integers(0, size * 20 // 100 + 1))
            b = np.concatenate([a[changed // 2:], rng.integers(0, 2 ** 64, changed // 2, np.uint64)])
            if len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) and set(a) != set(b):
                assert np.intersect1d(signatures.of(np.unique(a)), signatures.of(np.unique(b))).size


@pytest.mark.parametrize("size", [3, 300, 90_000])
def test_range_counts_rule_out_no_similar_pair(size):
    rng = np.random.default_rng(size)
    base = rng.integers(0, 2 ** 64, size, dtype=np.uint64)
    near = np.concatenate([base[size // 10:], rng.integers(0, 2 ** 64, size // 12, dtype=np.uint64)])
    sets = [base, near, rng.integers(0, 2 ** 64, size, dtype=np.uint64)]
    counts = np.array([np.frombuffer(jaccard_join.range_counts(s), np.uint8) for s in sets])
    able = jaccard_join.may_link(np.array([len(s) for s in sets]), counts, 80, 100)
    assert able[:2].all()
    if size == 300:
        assert not able[2]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (102, 101), (101, 102)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {101: 101, 102: 101}


def test_benchmark_hits_match_a_window_search(spark, docs, texts):
    items = [(1, texts[12]), (1, texts[12]), (2, "two Words"), (3, None), (4, "--"), (5, texts[40]), (6, "one"), (7, texts[12][:60])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(str(i), tuple(words(t)[s:s + 13])) for i, t in items for s in range(max(1, len(words(t)) - 12)) if words(t)}
    want = {}
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for item, window in windows:
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s:s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    found.add(item)
        want[i] = (len(w), len(hit), sorted(found))
    for block in (1_000_000, 40):
        rows = decontaminate.benchmark_hits(docs, benchmark, block_words=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == want
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (n, h, _) in want.items() if not (h and 20 * h >= n)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_tokenizer_equals_the_library(name):
    rng = random.Random(1)
    parts = ["a", "The", "é", "'", "'s", " ", "  ", "\n", "\t", "12", ".", "ł", "İ", "日", "<|endoftext|>", "\x1c", "\xa0", "²", "_"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    own = CachedTokenizer(_vocabulary(name), keep=500)
    want = Tokenizer.from_file(_vocabulary(name)).encode_batch(made, add_special_tokens=False)
    assert [own.encode(t).tolist() for t in made] == [w.ids for w in want]


def test_token_files_round_trip(spark, docs, texts):
    path = run_folder(spark, "round-trip")
    write_token_files(docs, _vocabulary("byte_bpe_50k.json"), path)
    tokenizer, start = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json")), 0
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    for row, text in zip(rows, texts, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens, ids) == (start, len(ids), tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
        start += len(ids)


def test_code_lengths_are_limited_and_complete():
    lengths = code_lengths(np.array([2 ** i for i in range(30)]), 8)
    assert lengths.max() == 8 and np.sum(0.5 ** lengths) == 1


def test_packing_holds_every_id_once(docs, texts):
    rows = packing.pack_documents(docs, _vocabulary("word_bpe_49k.json"), end_id=2).toPandas()
    own = CachedTokenizer(_vocabulary("word_bpe_49k.json"))
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.append(own.encode(texts[doc]).astype("<u4"), np.uint32(2)).astype("<u4")
        assert pieces.start.tolist() == [0, *np.cumsum(pieces.length)[:-1]] and pieces.length.sum() == len(ids)
        assert all(zlib.crc32(ids[p.start:p.start + p.length]) == p.ids_crc32 for p in pieces.itertuples())
    for _, window in rows.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *np.cumsum(window.length)[:-1]]
        size = window.length.sum()
        assert size == window.window.iloc[0] <= 4096 and size & (size - 1) == 0


def test_models_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = "doc_id % 3 = 1"
    model = language.fit_language_model(docs.where(f"not ({held})"))
    rows = language.add_language(docs.where(held), model).toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.95
    assert model.predict(None) == model.predict("12 ²!") == (language.UNKNOWN, 0.0)
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = quality.fit_quality_model(docs.join(labels, "doc_id").where(f"not ({held})"))
    rows = quality.add_quality(docs.join(labels, "doc_id").where(held), model).toPandas()
    assert ((rows.score >= 0.5) == (rows.quality == 1)).mean() > 0.9
    assert all(0 <= s <= 1 for s in model.score([None, "", "a"]))


def test_secrets(spark):
    # Credentials and keys made up for this test.
    key = "Zk3v9QpX7rTb2LmN8sWd4HcJ6yFg1Ua0"
    rows = [(1, 'é Token: "abcdefgh1" and password=short'), (2, "AKIAABCDEFGHIJKL0 AKIASHORT"), (3, "x" + "0f" * 16), (4, None),
            (5, f"see {key} here"), (6, "an ordinary incomprehensibilities sentence")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ordinary = ["ordinary", "sentence", "incomprehensibilities", "unquestionably", "characteristically"]
    found = secrets.find_secrets(docs, secrets.RandomStrings([], ordinary))
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in found.collect()}
    assert got == {1: [(2, 19, "assign")], 2: [(0, 17, "access")], 3: [(1, 33, "hex")], 4: [], 5: [(4, 36, "markov")], 6: []}


def test_page_text(spark):
    site = '<nav><a href="/">Home</a></nav><div>Great site</div><div class="cookie-notice">We use <b>cookies</b></div>'
    rows = [(1, "http://a.org/1", f"{site}<article><h1>T</h1><p>a &amp;\n b<p>c<b>d</b><aside>no</aside></article><p>after"),
            (2, "http://a.org/2", f"{site}<p>First</p><form>no</form><!-- <p>no --><script>'</p>'</script>"),
            (3, "http://a.org/3", f"{site}<p>Second</p><div class='comments'><div>no</div>no</div><footer>no"),
            (4, None, None), (5, "bad", "")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")
                                                         .coalesce(1)).collect()}
    assert got[1] == "T a & b cd" and got[4] == got[5] == ""
    assert got[2].endswith("First") and got[3].endswith("Second") and "no" not in got[2] + got[3]
    assert page_text.unshared_lines(["site", "own", "end"], ["site", "else", "end"]) == ["own"]


def test_url_verdicts(spark):
    urls = [f"https://www.casino-{i % 5}x.com/play/{i}" for i in range(40)] + [f"http://news.example.com/en/{i}" for i in range(60)] \
        + ["http://sub.Bad.net/x?y", "http://bad.net/ok/1", "http://bad.net", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_rules.judge_urls(pages, [("bad.net/", "block"), ("bad.net/ok/", "allow")], ["casino"]).collect()}
    assert {got[i][3] for i in range(40)} == {"block"} and {got[i][3] for i in range(40, 100)} == {"allow"}
    assert got[100] == ("sub.bad.net", "/x", "bad.net/", "block") and got[101][2:] == ("bad.net/ok/", "allow")
    assert got[102] == ("bad.net", "", None, "allow") and got[103] == got[104] == ("", "", None, "allow")
