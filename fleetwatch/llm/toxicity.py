"""Toxicity scoring of text whose writers disguise words.

Writers send plain words through a noisy channel: look-alike signs for letters ("1d10t"),
spaced or dotted letters ("i d i o t"), stretched letters ("idiooot"). Each disguised token
becomes a lattice of what may have been meant, and a Viterbi search under a character
trigram model of the whole corpus picks the likeliest reading. Words of the restored text
are then scored by their evidence in labelled documents.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .common import label_fold, labelled_rows, map_rows

LABELLED_LIMIT = 20_000  # labelled documents to learn word evidence from
# What a sign inside a word may stand for besides itself.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "aeiou", "%": "aeiou"}
SEPARATORS = " .-_*"
# Channel costs in nats: a look-alike, a separator put between letters, another sign put there,
# and a real word break inside spaced-out letters.
SUBSTITUTION, SEPARATION, INSERTION, BREAK = 1.0, 0.5, 3.0, 2.0
SIGNS = 29  # character classes: word break, a to z, letters beyond them, digits and other signs
SPACED = re.compile(r"(?<!\w)(?:[^\W_][ .\-_*]){2,}[^\W_](?!\w)")
EDGE = " \t\n\r\x0b\x0c.,;:?!\"'()[]{}<>%&*#=~^/\\|"
REMEMBERED = 300_000  # restored words kept per task


def sign_class(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 28 if c < "\x80" else 27


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a character class after two others, counted over all texts. Each task
    sums its own texts, so what is exchanged is one small table per task."""
    classes = np.repeat([28, 27], 128)
    classes[list(b" \t\n\r\x0b\x0c")] = 0
    for i in range(26):
        classes[97 + i] = classes[65 + i] = i + 1

    def run(batches):
        total = np.zeros(SIGNS ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                c = classes[np.frombuffer(f"  {text or ''} ".encode("utf-8", "replace"), np.uint8)]
                total += np.bincount((c[:-2] * SIGNS + c[1:-1]) * SIGNS + c[2:], minlength=SIGNS ** 3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["gram", "n"])

    count = np.zeros(SIGNS ** 3)
    for r in docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        count[r.gram] = r.n
    count = count.reshape(SIGNS, SIGNS, SIGNS)
    pair = count.sum(axis=0)  # backs off to the shorter context
    pair = (pair + 0.1) / (pair + 0.1).sum(axis=1, keepdims=True)
    smooth = 20 * pair[None]
    return np.log((count + smooth) / (count + smooth).sum(axis=2, keepdims=True)).ravel()


def lattice(token: str) -> list[list[tuple[str, float]]]:
    """Readings of each stretch of equal signs, with the channel's cost."""
    steps = []
    for c, run in groupby(token):
        n = len(list(run))
        plain = c * n
        if c.isalpha():
            # a stretched letter was meant once or twice
            options = [(plain, 0.0)] if n < 3 else [(c, 0.0), (c * 2, 0.7)]
        else:
            options = [(plain, BREAK if c == " " else 0.0)]
            options += [(x * min(n, 2), SUBSTITUTION) for x in LOOKS_LIKE.get(c, "")]
            if not c.isalnum():
                options.append(("", SEPARATION if c in SEPARATORS else INSERTION))
        steps.append(options)
    return steps


def restore(token: str, model: list[float]) -> str:
    """The likeliest plain reading of a lower-case token: Viterbi over its lattice, one state per
    last two character classes."""
    states = {(0, 0): (0.0, "")}
    for options in lattice(token):
        reached: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, said) in states.items():
            for text, cost in options:
                x, y, s = a, b, score - cost
                for c in text:
                    z = 0 if c == " " else sign_class(c)
                    s += model[(x * SIGNS + y) * SIGNS + z]
                    x, y = y, z
                if (x, y) not in reached or s > reached[x, y][0]:
                    reached[x, y] = (s, said + text)
        states = reached
    end = max(states.items(), key=lambda x: (x[1][0] + model[(x[0][0] * SIGNS + x[0][1]) * SIGNS], x[1][1]))
    return end[1][1]


STRETCHED = re.compile(r"(.)\1\1")


class Reader(dict):
    """Token to restored word, filled as tokens turn up."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.model = model.tolist()

    def __missing__(self, token: str) -> str:
        word = token.lower()
        bare = word.strip(EDGE)
        if bare.isalpha() and not STRETCHED.search(bare):
            out = bare
        else:
            # signs at the front may stand for letters ("$illy"), those at the end seldom do
            word = word.lstrip("\"'([{<").rstrip(EDGE + "$")
            out = restore(word, self.model) if sum(map(str.isalpha, word)) >= 2 else bare
        if len(self) < REMEMBERED:
            self[token] = out
        return out

    def words(self, text: str | None) -> set[str]:
        """The distinct words of the restored text."""
        text = text or ""
        found = {self[t] for t in set(text.split())}
        for m in SPACED.finditer(text):
            found.update(restore(m[0].lower(), self.model).split(" "))
        found.discard("")
        return found


def word_evidence(labelled: DataFrame, model: np.ndarray, least_documents: int = 4,
                  least_ratio: float = 8.0) -> tuple[dict[str, float], float]:
    """Log odds that each telling word gives for label 1, and the log odds without any.

    ``labelled`` holds (doc_id, text, label). A word tells when it stands in at least
    ``least_documents`` toxic documents and ``least_ratio`` times as often there as in the others.
    The number of labelled documents bounds the table that reaches the driver.
    Words of one text repeat each other's evidence: a logistic fit on the summed odds of the
    same documents scales them to what they are worth together.
    """

    def make():
        reader = Reader(model)
        return lambda ids, texts, labels: {"label": labels, "words": [sorted(reader.words(t)) for t in texts]}

    rows = map_rows(labelled.select("doc_id", "text", "label"), make, "label int, words array<string>")
    sizes = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}, float(np.log((toxic + 0.5) / (clean + 0.5)))
    ratio = ((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1))
    told = (rows.select("label", F.explode("words").alias("word")).groupBy("word")
            .agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
            .where((F.col("t") >= least_documents) & (ratio >= least_ratio))
            .select("word", F.log(ratio).alias("w")).collect())
    words = {r.word: r.w for r in told}

    def add():
        return lambda labels, found: {"label": labels, "z": [round(sum(words.get(w, 0.0) for w in ws), 1) for ws in found]}

    odds = map_rows(rows, add, "label int, z double").groupBy("z", "label").agg(F.count("*").alias("n"))
    z, label, n = np.array([(r.z, r.label, r.n) for r in odds.collect()], float).T
    scale, base = fit_scale(z, label, n)
    return {w: scale * v for w, v in words.items()}, base


def fit_scale(z: np.ndarray, label: np.ndarray, n: np.ndarray, ridge: float = 0.5) -> tuple[float, float]:
    """Slope and intercept of a logistic fit of ``label`` on ``z``, each row counting ``n`` times
    (Newton's method; a small ridge keeps separable data finite)."""
    x, at = np.stack([z, np.ones_like(z)]), np.array([0.5, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-at @ x))
        step = np.linalg.solve((x * (n * p * (1 - p))) @ x.T + ridge * np.eye(2), x @ (n * (label - p)) - ridge * at)
        at = at + np.clip(step, -1, 1)
    return float(at[0]), float(at[1])


def score_toxicity(docs: DataFrame, model: np.ndarray, evidence: dict[str, float], base: float) -> DataFrame:
    """(doc_id, score, words) of every row from its whole text: the probability of label 1 and the
    telling words found. Null, empty and wordless texts get the score of a text without any
    telling word. Repeated rows each get a row; other columns are ignored."""

    def make():
        reader, telling = Reader(model), evidence.keys()

        def work(ids, texts):
            found = [sorted(telling & reader.words(t)) for t in texts]
            odds = np.array([base + sum(evidence[w] for w in ws) for ws in found])
            return {"doc_id": ids, "score": 1 / (1 + np.exp(-odds)), "words": found}

        return work

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, score double, words array<string>")


def classify_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; ids whose crc32 is 2 modulo 4 are held out of the fit."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = character_model(docs)
    seen = labelled_rows(docs, labels.where(label_fold(F.col("doc_id"), 4) != 2), "toxic", LABELLED_LIMIT)
    scored = score_toxicity(docs, model, *word_evidence(seen, model))
    return scored.select("doc_id", (label_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "words")
