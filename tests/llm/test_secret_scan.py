"""Secret scans against plain searches of whole texts. All credentials here are made up."""

import hashlib
import random
import re

import pytest

from fleetwatch.llm import secret_scan
from fleetwatch.llm.secret_scan import BASE_RULES, TOKEN_RULES, Rule

# invented credentials, some of them damaged on purpose
MADE_UP = ["password = hunter2secret", "PassWd:'abc'", "api_key=\"AbC123/+_.=-\"", "APIKEY = x", "token=token:abcdefgh", "secret : abcdef", "AKIA" + "Q7" * 8,
           "AKIAQ7", "AKIA" + "B" * 40, "0123456789abcdef" * 2, "a" * 23, "a" * 24, "gho_" + "a1" * 20, "-----BEGIN RSA PRIVATE KEY-----",
           "https://me:pw12@host.example/", "sk_live_" + "0" * 20, "xoxb-1234567890-abc", "AIza" + "x_" * 17 + "x", "eyJhbGciOiJI.eyJzdWIiOiIx.c2ln", "tok", "en=", "KEY", "ſecret=abcdefgh", "apiKey=abcdefgh"]


def texts():
    rng = random.Random(6)
    out = [None, "", "a", "é" * 5 + MADE_UP[0], *MADE_UP, "".join(MADE_UP), "z" * 70_000 + MADE_UP[5]]
    return out + ["".join(rng.choice([*MADE_UP, " ", "\n", "é日", "words"]) for _ in range(rng.randrange(12))) for _ in range(200)] + out[3:6]


def plain(text, rules):
    found = [(m.start(), k, m.end()) for k, rule in enumerate(rules) for m in re.finditer(rule.pattern, text or "", re.ASCII)
             if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [(rules[k].kind, s, e) for s, k, e in sorted(found)]


def test_equals_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "SEGMENT_BYTES", 700)
    rules, rows = BASE_RULES + TOKEN_RULES, texts()
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, secrets string").coalesce(1)
    got = [[tuple(s) for s in r.secrets] for r in secret_scan.scan_secrets(docs).collect()]
    assert got == [plain(t, rules) for t in rows]
    assert {kind for spans in got for kind, _, _ in spans} == {rule.kind for rule in rules}
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pattern, asks", [
    ("[0-9a-f]{24,}", False), ("ab|cde", False), ("(?:abc|xyz)[0-9]*", True), ("(abc)+d?", True), ("(?:abcd)*x", False), ("a[bc]d", True),
    ("x{3}", True), ("(?=abc)[a-z]+", False), ("[^a]bcd", True), ("(?i:TOKEN)", True), ("x(?:ab+c|d)yz1", True)])
def test_queries_ask_only_for_what_matches_hold(pattern, asks):
    query = secret_scan.trigram_query(pattern)
    assert bool(query) == asks
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("abcdxyz1TOKENtoken") for _ in range(rng.randrange(12))) + rng.choice(["", "abc", "xyz", "token", "xdyz1", "xabbcyz1", "abcd", "xxx"])
        if re.search(pattern, text):
            low = text.lower().encode()
            assert all(any(all(gram in low for gram in grams) for grams in clause) for clause in query), text


def test_rules_of_a_user(spark):
    docs = spark.createDataFrame([(1, "id EMP-0042 and EMP-7"), (2, "emp-0042")], "doc_id int, text string")
    got = secret_scan.scan_secrets(docs, (Rule("badge", r"EMP-([0-9]+)", 3, 1),)).collect()
    assert [[tuple(s) for s in r.secrets] for r in got] == [[("badge", 3, 11)], []]


def test_report_digests(spark, scratch_dir):
    text = "é token = " + "0f" * 12 + " AKIA" + "X" * 16  # made up
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{scratch_dir}/secrets/documents.parquet")
    one, none = sorted(secret_scan.report_secrets(spark, f"{scratch_dir}/secrets").collect())
    assert one.spans == "assign:2:34,hex:10:34,access:35:55" and tuple(one)[1:4] == (1, 1, 1)
    assert tuple(none) == (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert one.base_sha256 == hashlib.sha256(one.spans.encode()).hexdigest()
