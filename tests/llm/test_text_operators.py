"""Operators that judge or encode one text at a time, against brute force and held-out labels.
All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import common, mixing, ngram_ratio, private_data, quality_trees, toxicity
from fleetwatch.llm.bpe import ByteBpe, encode_documents
from fleetwatch.llm.common import SLICE_ROWS, map_rows
from fleetwatch.llm.order_minhash import fingerprint, likeness

ODD = [None, "", " ", "\n\n", "one", "é😀 naïve", "word " * 3000, "x" * 5000, "a b\tc\x0bd\r\ne", "same text", "same text"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(ODD)] + [(None, "no id", "clash", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_tokens int")


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_encoder_equals_the_library(vocabulary):
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_str(vocabulary), ByteBpe(vocabulary)
    rng = random.Random(1)
    texts = [t or "" for t in ODD] + ["<|endoftext|>a <|endoftext|>", " 𐥀 new letters ", "it's  two\n spaces "]
    texts += ["".join(rng.choice("aabcdeth \n é's1,!") for _ in range(50)) for _ in range(1500)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode_bytes(np.array(ids, np.int64)).decode("utf-8", "replace") == library.decode(ids, skip_special_tokens=False)


def test_encoded_rows(odd, vocabulary):
    rows = encode_documents(odd, vocabulary).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        text = "no id" if r.doc_id is None else ODD[r.doc_id] or ""
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest() and r.n_tokens == len(r.ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest()


def test_base_counts_by_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice(["a", "b#", "c"]) for _ in range(rng.randrange(40))]
        text = "".join(w + rng.choice(" \n") for w in words)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert ngram_ratio.base_counts(text) == (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(covered))


def test_ratio_prefers_trusted_text(spark, odd):
    good = spark.createDataFrame([(i, f"plain words about river number {i} and the old mill " * 3) for i in range(40)], "doc_id long, text string")
    bad = spark.createDataFrame([(100 + i, " ".join(f"{w}%%%" for w in "plain words about river and the old mill with junk signs".split() * (1 + i % 2)) + " q z" * i) for i in range(12, 20)], "doc_id long, text string")
    both = good.unionByName(bad)
    ratios = ngram_ratio.log_ratios(ngram_ratio.count_ngrams(good), ngram_ratio.count_ngrams(both))
    scores = {r.doc_id: r.score for r in ngram_ratio.judge_documents(both, ratios).collect()}
    assert min(scores[i] for i in range(40)) > max(v for k, v in scores.items() if k >= 100)
    assert ngram_ratio.judge_documents(odd, ratios).count() == len(ODD) + 1
    assert ngram_ratio.judge_documents(odd.limit(0), ratios).count() == 0


def test_every_trusted_text_counts(spark, scratch_dir):
    docs = spark.range(25_000).selectExpr("id as doc_id", "concat('text ', sha2(string(id), 256)) as text")
    docs.write.parquet(f"{scratch_dir}/trusted/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 10 > 0) as quality").write.parquet(f"{scratch_dir}/trusted/labels.parquet")
    ratios = ngram_ratio.log_ratios(ngram_ratio.count_ngrams(docs.where("doc_id % 10 > 0")), ngram_ratio.count_ngrams(docs))
    expected = ngram_ratio.judge_documents(docs, ratios).collect()
    assert sorted(ngram_ratio.filter_by_ngram_ratio(spark, f"{scratch_dir}/trusted").collect()) == sorted(expected)


def test_trees_learn_a_rule_and_keep_columns(spark, odd):
    rng = np.random.default_rng(0)
    x = rng.random((2000, len(quality_trees.STATISTICS)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = quality_trees.fit_trees(x[:1500], y[:1500])
    assert ((model.predict(x[1500:]) >= 0.5) == y[1500:]).mean() > 0.95
    assert quality_trees.drop_low_quality(odd, model, threshold=0.0).collect() == odd.collect()
    none = quality_trees.fit_quality(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality_trees.score_quality(odd, none).collect()} == {0.5}


def test_disguised_words_are_read_and_scored(spark, odd):
    plain = "you utter nitwit go home"
    rows = [(i, f"{plain} {i}" if i % 4 == 0 else f"have a good day at home {i}", int(i % 4 == 0)) for i in range(80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.character_model(labelled)
    reader = toxicity.Reader(model)
    assert [reader[w] for w in ("n1tw1t", "nitwiiiit", "n.i.t.w.i.t", "2024")] == ["nitwit"] * 3 + ["2024"]
    assert "nitwit" in reader.words("such a n i t w i t here")
    evidence, base = toxicity.word_evidence(labelled, model)
    new = spark.createDataFrame([(1, "a n1twit"), (2, "a good day"), (3, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(new, model, evidence, base).collect()}
    assert score[1] > 0.3 > score[2] == score[3]
    assert toxicity.score_toxicity(odd, model, evidence, base).count() == len(ODD) + 1


def test_rare_and_short_words_tell(spark):
    rows = [(i, "you nit go home" + " zorblat" * (i < 5), 1) for i in range(1000)]
    rows += [(i, "a good day at home", 0) for i in range(1000, 2000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.character_model(labelled)
    assert "nit" in toxicity.Reader(model).words("such utter n i t here")
    assert toxicity.word_evidence(labelled, model)[0].keys() >= {"nit", "zorblat"}


def test_fingerprints_follow_order(spark):
    words = [f"w{i}" for i in range(400)]
    shuffled = random.Random(3).sample(words, 400)
    texts = {"a": " ".join(words), "b": " ".join(words), "edit": " ".join(words[:390] + ["new"] * 10), "order": " ".join(shuffled), "none": None, "empty": " "}
    df = spark.createDataFrame(list(texts.items()), "name string, text string").withColumn("f", fingerprint(F.col("text")))
    f = df.select("name", "f").alias("x").crossJoin(df.select("name", "f").alias("y"))
    near = {(r[0], r[1]): r[2] for r in f.select("x.name", "y.name", likeness(F.col("x.f"), F.col("y.f"))).collect()}
    assert near["a", "b"] == 1 and near["none", "empty"] == 1 and near["a", "none"] == 0
    assert near["a", "edit"] > 0.7 > near["a", "order"]


def test_private_data_and_learned_values(spark, odd):
    keys = [(i, f'my secret key = "{hashlib.sha1(str(i).encode()).hexdigest()}" ok') for i in range(8)]
    new = [(20, f'my secret key = "{hashlib.sha1(b"x").hexdigest()[:36]}" ok'), (21, "mail a@b.co or call +1 (407) 555-7710 from 10.0.0.300 or 10.0.0.30"),
           (22, "card 4111 1111 1111 1111 and 4111 1111 1111 1112")]
    docs = spark.createDataFrame(keys + new, "doc_id long, text string")
    found = {r.doc_id: r for r in private_data.find_private_data(docs).collect()}
    assert [(m.kind, m.e - m.s) for m in found[20].learned] == [("key", 36)]
    assert [len(found[21][k]) for k in private_data.KINDS] == [1, 1, 0, 1]
    assert [m.v for m in found[22].card] == ["4111 1111 1111 1111"]
    assert {r.doc_id: r.text for r in private_data.redact(docs).collect()}[20] == 'my secret key = "<key>" ok'
    assert sorted(map(str, private_data.redact(odd).collect())) == sorted(map(str, odd.collect()))


def test_learned_values_lead_to_further_ones(spark):
    # made-up keys: digests, and others with letters beyond a to f
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    other = [f"ghp_{digest(i)[:20]}XyZ" for i in range(12)]
    texts = [f"the token = {digest(i)} ends" for i in range(12)] + [f"the token = {v} ends" for v in other[:6]]
    texts += [f"we log in with {v} today" for v in other[:9]]  # no digest stands here
    texts += [f"the build number {digest(100 + i)} passed" for i in range(2)] + [f"the build number v{i}.20.300 passed" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [m.kind for m in r.learned] for r in private_data.find_private_data(docs).collect()}
    assert found == {i: ["key"] if i < 29 else [] for i in range(len(texts))}


def test_rates_meet_targets(spark, odd):
    rows = [(i, [1.0, 0.0] if i % 4 else [0.2, 0.8], 10) for i in range(100)]
    members = spark.createDataFrame(rows, "doc_id long, p array<double>, n_tokens long")
    rate, _, got = mixing.fit_rates(members, np.array([500.0, 400.0]))
    assert got == pytest.approx([500.0, 400.0], rel=1e-3)
    assert members.select(F.min(rate)).first()[0] >= 0
    domains = mixing.fit_domains(spark.createDataFrame([], "doc_id long, text string, domain string"))
    assert domains.names == ["all"]
    assert mixing.repeat_documents(odd, domains).distinct().count() == odd.distinct().count()


def test_learned_spans_stand_with_their_kind(spark):
    spans = lambda *x: [{"s": s, "e": e, "v": ""} for s, e in x]
    row = {"email": spans((73, 80)), "ip": [], "card": [], "phone": spans((44, 59)),
           "learned": [{"s": 2, "e": 9, "kind": "key"}, {"s": 19, "e": 30, "kind": "ip"}, {"s": 1, "e": 8, "kind": "phone"}]}
    kinds = ", ".join(f"{k} array<struct<s:int,e:int,v:string>>" for k in private_data.KINDS)
    df = spark.createDataFrame([row], f"{kinds}, learned array<struct<s:int,e:int,kind:string>>")
    got = [tuple(m) for m in df.select(private_data.all_spans().alias("x")).first().x]
    assert got == [("email", 73, 80), ("ip", 19, 30), ("phone", 1, 8), ("phone", 44, 59), ("key", 2, 9)]


def test_rows_with_ids_equals_a_semi_join(spark):
    rows = spark.createDataFrame([(i if i % 50 else None, f"t{i}") for i in range(2000)] + [(7, "again")], "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 2500, 7), 7, None]], "doc_id long")
    for bits in (64, 1 << 23):
        assert sorted(common.rows_with_ids(rows, ids, "doc_id", bits).collect()) == sorted(rows.join(ids, "doc_id", "left_semi").collect())


def test_python_holds_few_rows_at_a_time(spark):
    rows = spark.range(0, 2000, 1, 1)
    got = map_rows(rows, lambda: lambda ids: {"id": ids, "held": [len(ids)] * len(ids)}, "id long, held long").collect()
    assert [r.id for r in got] == list(range(2000))
    assert max(r.held for r in got) <= SLICE_ROWS
