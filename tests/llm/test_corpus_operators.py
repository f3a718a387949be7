"""Corpus operators against plain Python versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_exact_copies, drop_near_copies, keep_identified
from msgflow.llm import near_duplicates
from msgflow.llm.components import components
from msgflow.llm.encoding import WordEncoder
from msgflow.llm.exact_dedup import exact_groups
from msgflow.llm.graph_search import nearest_neighbours
from msgflow.llm.language import ByteNetwork, identify_languages
from msgflow.llm.mixing import mix_sources
from msgflow.llm.near_duplicates import groups_to_verify, near_duplicate_groups
from msgflow.llm.packing import pack_documents
from msgflow.llm.personal_data import loose_spans, personal_data
from msgflow.llm.quality import score_quality
from msgflow.llm.repeated_text import remove_repeats
from msgflow.llm.warc import read_archives, write_archives

SCHEMA = "doc_id long, text string, lang string, source string, row string, size string"
TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, blank, NULL, very long and repeated rows."""
    r = random.Random(5)
    words = ["".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(r.choices(words, k=n))
    base, passage = text(120), text(90)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), text(30) + " " + passage, passage + " " + text(40), None, "", " \n", "one two", "One two"]
    texts += [text(3000), "x" * 70_000, "é" * 500, *(text(50) for _ in range(20))]
    out = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], "r", "s") for i, t in enumerate(texts)]
    return [*out, out[3], (None, "no identifier", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, rows, nothing):
    groups: dict = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    for r in exact_groups(docs, runs=8, fanout=2, with_row=True).collect():
        same = groups[r.row.text or ""]
        largest = max((i for i in same if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (largest, len(same), r.doc_id == largest)
        assert r.text_sha256 == hashlib.sha256((r.row.text or "").encode()).hexdigest()
    assert exact_groups(nothing).count() == 0


def test_mixture_meets_capped_targets(docs, nothing):
    got = mix_sources(docs, weights=(1, 50), ranges=16).join(docs.select("doc_id", "source").distinct(), "doc_id", "left").toPandas()
    assert (got["taken"] <= 3 * got["size"]).all()
    for _, part in mix_sources(docs, weights=(1, 50), ranges=16).toPandas().groupby(["source_size", "target"]):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 1
        assert part["target"].iloc[0] <= 3 * part["source_size"].iloc[0]
    assert mix_sources(nothing).count() == 0


def test_packing_holds_every_id_once(docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    plain = WordEncoder(path).tokenizer
    pieces = pack_documents(docs, path, capacity=64, group_tokens=500).toPandas()
    texts = {i: t or "" for i, t, *_ in rows if i not in (None, 3)}
    for doc_id, part in pieces[pieces["doc_id"].isin(texts.keys())].groupby("doc_id"):
        ids = np.frombuffer(b"".join(part.sort_values("start")["ids"]), "<u4").tolist()
        assert ids == [*plain.encode(texts[doc_id], add_special_tokens=False).ids, 1]
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert part["length"].sum() <= 64
        assert (part["offset"] == part["length"].cumsum() - part["length"]).all()
    assert pack_documents(nothing, path).count() == 0


def test_archives_keep_payloads_that_hold_records(spark, scratch):
    inner = "y" * 1000 + "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\nWARC/1.0\r\n\r\nrest"
    pages = {1: inner, 2: inner, 3: None, 4: "", 5: "WARC/1.0\r\n" * 3, 6: "é\r\n\r\nü", 7: "short", 8: "short"}
    table = spark.createDataFrame([(i, "http://a/b c", t) for i, t in pages.items()], "page_id long, url string, html string")
    for kind in ("none", "gzip"):
        write_archives(table.coalesce(2), f"{scratch}/{kind}", compression=kind)
        found = {r.record_id: r for r in read_archives(spark, f"{scratch}/{kind}").collect()}
        assert len(found) == len(pages)
        for i, text in pages.items():
            record, body = found[f"<urn:page:{i}>"], (text or "").encode()
            assert (record.payload_bytes, record.digest) == (len(body), hashlib.sha1(body).hexdigest())
            assert (record.record_type, record.refers_to) == (("revisit", "<urn:page:2>") if i == 1 else ("response", None))
            assert bytes(record.payload) == (b"" if i == 1 else body)


def _sets(rows):
    small = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    for i, text, *_ in rows:
        words = (text or "").translate(small).split()
        yield i, frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_all_pairs(docs, rows, nothing):
    sets = {i: s for i, s in _sets(rows) if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicate_groups(docs, block_bytes=20_000).where("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert root[2] == root[1] == 0 and root[9] == 8
    assert near_duplicate_groups(nothing).count() == 0


def test_long_chains_are_compared_entry_by_entry(spark):
    # A chain of 300 documents that share a phrase with the next one only, and 30 copies that share ten.
    chain = [(i, 1000 + i + k) for i in range(300) for k in (0, 1)]
    copies = [(i, 5000 + k) for i in range(400, 430) for k in range(10)]
    groups: dict = {}
    for r in groups_to_verify(spark.createDataFrame(chain + copies, "rep long, entry long")).collect():
        groups.setdefault(r.group, set()).add(r.rep)
    assert sorted(map(sorted, groups.values())) == [*([i, i + 1] for i in range(299)), [*range(400, 430)]]


def test_outlines_rule_out_unlike_sets_only():
    r = np.random.default_rng(4)
    draw = lambda n: r.integers(0, 1 << 63, n).astype(np.uint64)
    base = draw(300)
    sets = [base, base[:270], base[:240], base[20:275], *(np.append(base[:150], draw(n)) for n in (100, 120, 150))]
    counts = np.array([len(s) for s in sets], float)
    outlines = [near_duplicates.outline(s, near_duplicates.outline_cells(len(s))).tobytes() for s in sets]
    similar = near_duplicates.linked(sets, counts, 80)
    likely = near_duplicates.linked(near_duplicates.from_outlines(outlines), counts, 80)
    assert len({*map(len, outlines)}) == 2 and similar[0, 2] and likely[similar].all()
    assert not likely[:4, 4:].any()


def test_whole_sets_are_sent_once(spark, monkeypatch):
    # Made-up documents: all share short phrases with many others, and two are near copies.
    r, sent = random.Random(6), []
    phrases = [" ".join(f"p{i}w{k}" for k in range(7)) for i in range(30)]
    texts = [" ".join(f"{r.choice(phrases)} d{n}x{k}" for k in range(40)) for n in range(60)]
    texts.append(texts[0] + " changed")
    links_within = near_duplicates.links_within
    monkeypatch.setattr(near_duplicates, "links_within", lambda groups, *rest: sent.append(groups) or links_within(groups, *rest))
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 60 for i in range(61)}
    assert sorted(r.rep for r in sent[-1].collect()) == [0, 60]


def test_comparison_in_pieces(monkeypatch):
    monkeypatch.setattr(near_duplicates, "_ROWS", 3)
    monkeypatch.setattr(near_duplicates, "_COLUMNS", 4)
    r = np.random.default_rng(3)
    sets = [np.unique(r.integers(0, 12, r.integers(1, 12))).astype(np.uint64) for _ in range(20)]
    got = near_duplicates.linked(sets, np.array([len(s) for s in sets], float), 60)
    want = [[100 * len({*a} & {*b}) >= 60 * len({*a} | {*b}) for b in sets] for a in sets]
    assert (got == np.array(want)).all()


def test_one_row_of_each_group_stays(spark, scratch):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "changed"]), "something else"
    rows = [(1, text), (1, text), (2, text), (2, text), (None, near), (2, near), (2, near), (None, other), (None, other), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    docs.write.parquet(f"{scratch}/docs")
    key = lambda r: (r[0] or 0, r[1] or "")
    for table in (docs, spark.read.parquet(f"{scratch}/docs")):
        exact = drop_exact_copies(spark, table, scratch)
        assert sorted(map(tuple, exact.collect()), key=key) == sorted([(2, text), (2, near), (None, other), (3, None)], key=key)
        left = sorted(map(tuple, drop_near_copies(spark, table, scratch).collect()), key=key)
        assert [r[0] for r in left] == [None, 1, 3] and left[0][1] == other


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(90, 80)}


def test_repeated_text_matches_plain_search(docs, rows, nothing):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen: dict = {}
    for _, t in texts:
        for p in range(len(t) - 99):
            seen[t[p : p + 100]] = seen.get(t[p : p + 100], 0) + 1
    expected = []
    for i, t in texts:
        gone, reach = bytearray(len(t)), 0
        for p in range(len(t) - 99):
            if seen[t[p : p + 100]] > 1:
                gone[max(p, reach) : p + 100] = b"\1" * (p + 100 - max(p, reach))
                reach = p + 100
        expected.append((i, len(t), sum(gone), bytes(c for c, g in zip(t, gone, strict=True) if not g)))
    got = remove_repeats(docs, window=100, block_bytes=20_000).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got], key=key) == sorted(expected, key=key)
    assert remove_repeats(nothing).count() == 0


def test_language_gradients_and_undetermined_texts(spark, docs, nothing):
    network, r = ByteNetwork(["a", "b", "c"], units=3), np.random.default_rng(0)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    text, label = r.integers(0, 5, (6, 4)), np.array([0, 1, 2, 1])
    loss = lambda: -np.log(network.positions(text)[:, np.arange(4), label]).mean()
    slopes = network.gradients(text, label)
    for name, weight in network.weights.items():
        at, step = tuple(0 for _ in weight.shape), 1e-5
        weight[at] += step
        above = loss()
        weight[at] -= 2 * step
        below = loss()
        weight[at] += step
        assert abs((above - below) / (2 * step) - slopes[name][at]) < 1e-6
    digits = spark.createDataFrame([(90, "10²", None, None, None, None), (91, "½ ①", None, None, None, None)], SCHEMA)
    got = {r.doc_id: r for r in identify_languages(docs.union(digits), F.lit(True)).collect()}
    assert [(got[i].lang_pred, got[i].score) for i in (90, 91)] == [("und", 0.0)] * 2
    assert [got[i].lang_pred for i in (5, 6, 7, 8)] == ["und", "und", "und", "en"]
    assert identify_languages(nothing, F.lit(True)).count() == 0


def test_texts_stay_where_no_language_is_known(spark, scratch):
    docs = spark.createDataFrame([(1, "some words", None), (2, "été", None), (3, "12 34", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_identified(spark, docs, scratch).collect()} == {1, 2}


def test_texts_in_no_single_language_are_dropped(spark, scratch):
    # Made-up languages of different letters; the last text is a third of each.
    r = random.Random(8)
    write = lambda letters, n: " ".join("".join(r.choices(letters, k=5)) for _ in range(n))
    letters = {"aa": "abcdef", "bb": "ghijkl", "cc": "mnopqr"}
    rows = [(i, write(letters[lang], 60), lang) for i, lang in enumerate([*letters] * 30)]
    rows.append((90, " ".join(write(some, 60) for some in letters.values()), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_identified(spark, docs, scratch).collect()} == {*range(90)}


def test_personal_data_adds_to_strict_matches(spark, nothing):
    # Addresses and numbers are made up for this test.
    texts = ["mail a.b@example.com now", "ip 10.0.0.1 or 10.0.0.999", "card 4111 1111 1111 1111", "call +1 (555) 010-9999.", None, "", "plain words 12"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.stop]) for s in r.spans] for r in personal_data(table).collect()}
    assert got[0] == [("email", "a.b@example.com")] and got[1] == [("ip", "10.0.0.1")]
    assert got[2] == [("card", "4111 1111 1111 1111")] and got[3] == [("phone", "+1 (555) 010-9999")]
    assert got[4] == got[5] == got[6] == []
    assert personal_data(nothing).count() == 0


def test_personal_data_beside_other_digits(spark):
    # Numbers are made up for this test.
    texts = ["card 4111111111111111 5500000000000004 1", "card 12 4111 1111 1111 1111", "call +1 (555) 010-9999 10.0.0.1"]
    texts += ["card 4111111111111111", "call +1 (555) 010-9999", "item 1234567890123456"] * 20
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start : s.stop] for s in r.spans] for r in personal_data(table).collect()}
    assert got[0] == ["4111111111111111", "5500000000000004"] and got[1] == ["4111 1111 1111 1111"]
    assert got[2] == ["+1 (555) 010-9999", "10.0.0.1"] and got[5] == []


@pytest.mark.parametrize("number", ["030 1234567", "030/1234567", "(030) 1234567", "0301234567", "1234567890123456"])
def test_numbers_without_strict_match_are_candidates(number):
    assert [f"tel {number} x"[a:b] for a, _, b in loose_spans(f"tel {number} x", [])] == [number]


def test_nearest_neighbours_reach_recall(spark):
    r = np.random.default_rng(1)
    data = r.normal(size=(600, 16)).astype(np.float32)
    data[100:160] = data[99]  # many copies of one vector
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + odd, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, table.where("vec_id % 50 = 0"), shard_rows=250).toPandas()
    hits = 0
    for query in range(0, 600, 50):
        far = np.sqrt(((data.astype(float) - data[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(600), far)) if i != query][:10]
        found = got[got["query_id"] == query].sort_values("rank")
        assert np.allclose(found["score"], far[found["vec_id"]]) and found["score"].is_monotonic_increasing
        hits += len({*best} & {*found["vec_id"]})
    assert hits >= 0.9 * 120
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_repeated_vectors_leave_room_for_others(spark):
    rows = [(i, [1.0, i / 100]) for i in range(40)]
    table = spark.createDataFrame(rows + rows[1:3] * 15, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(1, 11))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_finds_held_out_junk(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    both = score_quality(docs).join(spark.read.parquet(f"{data_root}/{folder}/labels.parquet"), "doc_id").toPandas()
    share = both.groupby("quality")["good"].mean()
    assert share[1] > 0.95 and share[0] <= 0.1


def test_quality_of_odd_rows(spark, nothing):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one line of quite normal words"), (4, "one line of quite normal words"), (None, "more words")]
    got = score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows) and all(r.score == 0 and not r.good for r in got if r.doc_id in (1, 2, 3))
    assert len({r.score for r in got if r.doc_id == 4}) == 1
    assert score_quality(nothing).count() == 0
