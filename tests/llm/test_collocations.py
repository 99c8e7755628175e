"""Collocations against a direct count over made-up texts."""

import random
import re
from collections import Counter

from fleetwatch.llm import collocations


def direct(rows, least, longest, top, covered=100):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            w = re.findall("[^ \t]+", piece)
            total[lang] += len(w)
            count.update((lang, *w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    often = {p: a for p, a in count.items() if a >= least and len(p) > 2}
    inside = Counter()
    for (lang, *w), a in often.items():
        for k in range(2, len(w)):
            for i in range(len(w) - k + 1):
                inside[lang, *w[i:i + k]] = max(inside[lang, *w[i:i + k]], a)
    out = {}
    for (lang, *w), a in often.items():
        if 100 * inside[lang, *w] < covered * a:
            cuts = [(1000 * a * total[lang] // (count[lang, *w[:k]] * count[lang, *w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), count[lang, *w[:k]], count[lang, *w[k:]]))
    return {(lang, i + 1): (p.decode(), -a, l, r, total[lang], -s)
            for lang, found in out.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])}


def made_up(seed=4, n=300):
    rng = random.Random(seed)
    words = [*"abcdefg", "É", "é", "ß", "Ab", "aB", "日本"]
    texts = [(rng.choice(["x", "y", None]), "".join(
        rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " - "]) for _ in range(rng.randrange(60)))) for _ in range(n)]
    return texts + [("x", None), ("y", ""), (None, " .,"), ("x", "red Green blue tea " * 30), ("x", "one two three four five six. " * 12), ("z", "a b")] + texts[:5]


def test_equals_a_direct_count(spark):
    rows = made_up()
    docs = spark.createDataFrame([(t, lang, 0) for lang, t in rows], "text string, lang string, a int")
    for least, top in ((10, 2000), (3, 40)):
        got = {(r.lang, r.rank): tuple(r)[2:] for r in collocations.mine_collocations(docs, least=least, top=top).collect()}
        assert got == direct(rows, least, 5, top)


def test_small_blocks_and_covered_phrases(spark, monkeypatch):
    rows = made_up(7, 200)
    docs = spark.createDataFrame([(t, lang) for lang, t in rows], "text string, lang string").repartition(7)
    monkeypatch.setattr(collocations, "BLOCK_PLACES", 50)
    got = {(r.lang, r.rank): tuple(r)[2:] for r in collocations.mine_collocations(docs, least=8, longest=4, covered=60).collect()}
    assert got == direct(rows, 8, 4, 2000, 60)


def test_no_documents(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_large_counts_stay_exact(spark):
    n, a = 9_999_999_999_999, 99_999_999_991
    row = spark.sql(f"SELECT {a}L a, {n}L n, array({a + 10}L, {a}L) heads, array({a + 8}L, {a}L) tails").selectExpr(
        f"{collocations.WEAKEST_CUT} cut").first().cut
    assert row.score == 1000 * a * n // ((a + 10) * (a + 8))


def test_phrase_tables_are_not_broadcast(spark, monkeypatch, capsys):
    schema = "id long, lang string, phrase string, a long, heads array<long>, tails array<long>"
    words = spark.createDataFrame([(1, "x", "red", 9, [9], [9]), (2, "x", "tea", 9, [9], [9])], schema)
    pairs = spark.createDataFrame([([(3, 1, 2, 8)],)], "pairs array<struct<id: long, left: long, right: long, a: long>>")
    monkeypatch.setattr(collocations, "materialize", lambda df, name: df)
    found = collocations._longer_phrases(pairs, words)
    assert [tuple(r) for r in found.collect()] == [(3, 1, 2, "x", "red tea", 8, [9, 8], [9, 8])]
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
