"""Operators that compare documents with each other, against brute force on made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from fleetwatch.llm import repeated_passages, shingle_join, warc


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a chain of edits, shared passages and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 7)))
    out = [None, "", " \n", "one", "One", "a b c"]
    base = [word() for _ in range(120)]
    passage = " ".join(word() for _ in range(40))
    for i in range(90):
        edited = list(base)
        for _ in range(rng.randrange(0, 5)):
            edited[rng.randrange(120)] = word()
        out.append(" ".join(edited))
    for _ in range(60):
        out.append(" ".join(word() for _ in range(rng.randrange(3, 90))) + f" {passage} " + word())
    chain = [word() for _ in range(80)]
    for i in range(12):
        chain[5 * i:5 * i + 3] = [word() for _ in range(3)]
        out.append(" ".join(chain))
    return out + out[6:12]


def test_groups_by_brute_force(spark, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        k = min(5, len(w))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set())
    low = list(range(len(texts)))
    changed = True
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.group_documents(docs).collect()}
    assert got == {i: (len(s), low[i]) for i, s in enumerate(sets)}
    kept = {r.doc_id for r in shingle_join.keep_one_of_each_group(docs).collect()}
    assert kept == {i for i in range(len(texts)) if low[i] == i}
    assert shingle_join.group_documents(docs.limit(0)).count() == 0


def test_shingles_are_counted_over_all_documents(spark):
    docs = spark.range(12_000).selectExpr("concat('one two three four five ', id) AS text").repartition(5)
    counts = shingle_join.count_shingles(docs)
    assert counts.sum() == 24_000
    assert counts[shingle_join.shingle_set("one two three four five")[0] % shingle_join.COUNTERS] >= 12_000


def test_copies_meet_as_one_class(spark):
    rows = [(i, 7, [1, 2], 5) for i in range(100)] + [(100, 8, [2, 3], 5)]
    sketches = spark.createDataFrame(rows, "doc_id long, set_key long, prefix array<long>, n_shingles long")
    assert sorted((r.shingle, r.set_key, r.meet) for r in shingle_join.shared_shingles(sketches).collect()) == [(2, 7, 2), (2, 8, 2)]


def test_short_set_leaves_long_ones_apart():
    rng = np.random.default_rng(3)
    draw = lambda n: rng.integers(-1 << 62, 1 << 62, n)
    long = [draw(5000) for _ in range(6)]
    near = [np.concatenate([x[:4500], draw(900)]) for x in long[:2]]  # similarity above 0.75
    edge = draw(1023)  # its near copy has twice as many groups
    sets = [draw(30), *long, *near, edge, np.concatenate([edge, draw(5)]), np.zeros(70_000, np.int64)]
    packed, sizes = [shingle_join.pack_point(s) for s in sets], np.array([len(s) for s in sets])
    linked = set()
    for band in shingle_join.size_bands(packed, sizes):
        found = shingle_join.possible_links(shingle_join.unpack_points([packed[i] for i in band]), sizes[band])
        linked |= {(int(band[f]), int(i)) for f, i in zip(found, band) if band[f] != i}
    assert {tuple(sorted(x)) for x in linked} == {(1, 7), (2, 8), (9, 10)}


def trimmed(texts):
    """What removal leaves of each text, string by string."""
    raw = [(t or "").encode() for t in texts]
    first = {}
    for i, b in enumerate(raw):
        for p in range(len(b) - 49):
            first.setdefault(b[p:p + 50], i)
    expected = {}
    for i, b in enumerate(raw):
        gone = [any(first[b[p:p + 50]] < i for p in range(max(0, q - 49), min(q, len(b) - 50) + 1)) for q in range(len(b))]
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(g and (q == 0 or not gone[q - 1]) for q, g in enumerate(gone))
        expected[i] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return expected


def test_passages_by_brute_force(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.remove_repeated(docs).collect()} == trimmed(texts)


def test_passages_that_differ_between_equal_ends(spark):
    rng = random.Random(8)
    forms = []
    for _ in range(300):
        field = "".join(rng.choice("abcdefgh") for _ in range(24))
        forms += [field.join("0000" + middle + "0000") for middle in ("00000", "00100")]
    docs = spark.createDataFrame(list(enumerate(forms)), "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.remove_repeated(docs).collect()} == trimmed(forms)


def test_archives_round_trip(spark, scratch_dir):
    big = "<p>WARC/1.1\r\n\r\nnot a record</p>" * 50
    rows = [(1, "http://a.example/x?y=1", big), (2, "http://a.example/\nz", big), (3, None, None), (4, "http://b.example", "é"), (5, "http://c.example", "é")]
    captures = spark.createDataFrame([(i, u, "2026-01-01T00:00:00Z", t) for i, u, t in rows], "capture_id long, url string, date string, payload string")
    folder = f"{scratch_dir}/archives"
    warc.write_archives(captures, folder)
    got = {r.record_id.split(":")[2]: r for r in warc.assemble_captures(warc.read_archives(spark, folder)).collect()}
    assert len(got) == 5 and all(r.request and r.metadata for r in got.values())
    assert got["1"].response.type == "revisit" and got["1"].response.refers_to == "<urn:capture:2:response>"
    assert {i: bytes(got[str(i)].response.payload).decode() for i in (2, 3, 4, 5)} == {2: big, 3: "", 4: "é", 5: "é"}
