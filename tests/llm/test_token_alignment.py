"""Token alignment against a comparison of byte ranges, with the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetwatch.llm import token_alignment
from fleetwatch.llm.bpe import byte_alphabet


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f, open(f"{folder}/piece_bpe_32k.model", "rb") as g:
        return f.read(), g.read()


def ranges(tokens):
    at, out = 0, []
    for t in tokens:
        out.append((at, at + len(t)))
        at += len(t)
    return out


def direct(files, texts):
    """The expected row of each text, from all pairs of overlapping tokens."""
    first, to_byte = Tokenizer.from_str(files[0]), byte_alphabet()
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    made, count = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(to_byte[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            made.append(None)
            continue
        ra, rb = ranges(bytes_a), ranges(bytes_b)
        links = [(a[i], b[j]) for i, (s, e) in enumerate(ra) for j, (t, f) in enumerate(rb) if s < f and t < e]
        cuts = sorted({e for _, e in ra} & {e for _, e in rb})
        groups, low = [], 0
        for cut in cuts:
            inside = lambda ids, spans: ",".join(str(i) for i, (s, e) in zip(ids, spans) if s >= low and e <= cut)
            groups.append(f"{inside(a, ra)}|{inside(b, rb)}")
            low = cut
        made.append((a, b, groups, links))
        count.update(set(links))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    out = []
    for m in made:
        if m is None:
            out.append((0, 0, 0, 0, 0, 0, "", ""))
            continue
        a, b, groups, links = m
        text = ";".join(groups)
        out.append((len(a), len(b), len(groups), len(links), sum(count[x] == highest[x[0]] for x in links), sum(count[x] for x in links),
                    hashlib.sha256(text.encode()).hexdigest(), text))
    return out


def test_equals_overlapping_ranges(spark, files, monkeypatch):
    rng = random.Random(3)
    parts = ["the", " of", " The", "  ", "\n", " ", "ing", "é", "日本語", "😀", "<|endoftext|>", "</s>", "<0x41>", "123", "'s", "\t", "ß.", " internationalisation", "\x00", "\x1c", "zzz", " \n ", "á"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "\n", "▁", "plain words with ▁ inside", "x" * 500, " leading", "trailing ", "word " * 200, *texts[:4]]
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 900)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *files).collect()}
    expected = direct(files, texts)
    for i, text in enumerate(texts):
        assert got[i] == expected[i], repr(text)


def test_stretches_of_any_length():
    for n in (1, 2, 3, 7, 8, 9, 64, 100):
        same = list(range(2, 2 * n + 2, 2))
        end = same[-1]
        a = [*same, end + 1, end + 3, end + 4, *[end + 4 + x for x in same]]
        b = [*same, end + 2, end + 4, *[end + 4 + x for x in same]]
        links_a, links_b, inner_a, inner_b = token_alignment.uneven_links(a, b)
        assert list(zip(links_a, links_b)) == [(n, n), (n + 1, n), (n + 1, n + 1), (n + 2, n + 1)]
        assert (inner_a, inner_b) == ([n, n + 1], [n])


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, *files, with_groups=False).count() == 0
    nothing = spark.createDataFrame([(1, None), (1, None)], "doc_id long, text string")
    assert [tuple(r) for r in token_alignment.align_tokens(nothing, *files, with_groups=False).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2
