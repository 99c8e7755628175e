"""Quality classifier: histogram gradient-boosted trees over statistics of each document."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .common import label_fold, labelled_rows, map_rows, slices

LABELLED_LIMIT = 20_000  # labelled documents to fit on; the others are only scored
STATISTICS = ("log_words", "word_length", "letters", "capitals", "digits", "symbols", "stops", "other_signs",
              "high_bytes", "white", "line_length", "distinct_words", "top_word", "repeated_lines",
              "repeated_pairs", "marked_words")


def _bytes_of(signs: str) -> np.ndarray:
    return np.frombuffer(signs.encode(), np.uint8)


LOWER, UPPER, DIGITS = (_bytes_of(x) for x in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"))
SYMBOLS, STOPS, WHITE = (_bytes_of(x) for x in ("#*$%&|<>{}[]=~^\\", ".,;:?!'\"()-", " \t\n\r\x0b\x0c"))
MARKS = tuple(b"!#*$%&|<>=")


def statistics(text: str | None) -> list[float]:
    """The values of STATISTICS for one whole text; an empty or null text gives zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    size, n = len(raw), len(words)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lower, upper, digits, symbols, stops, white = (
        int(count[x].sum()) for x in (LOWER, UPPER, DIGITS, SYMBOLS, STOPS, WHITE))
    high = int(count[128:].sum())
    lines = [x for x in raw.split(b"\n") if x.strip()]
    tally = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    marked = sum(c for w, c in tally.items() if w[-1] in MARKS)
    return [
        float(np.log1p(n)), (size - white) / n, (lower + upper + high) / size, upper / max(1, lower + upper),
        digits / size, symbols / size, stops / size, (size - lower - upper - digits - symbols - stops - white - high) / size,
        high / size, white / size, float(np.log1p(size / max(1, len(lines)))), len(tally) / n,
        max(tally.values()) / n, 1 - len(set(lines)) / max(1, len(lines)), 1 - pairs / max(1, n - 1), marked / n]


@dataclass
class Trees:
    """Complete trees in flat arrays: inner node i of a tree has children 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # a row goes right when its value exceeds it
    leaf: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 of each row: all rows walk down all trees a level at a time."""
        if not len(self.feature):
            return np.full(len(x), 1 / (1 + np.exp(-self.base)))
        inner = self.feature.shape[1]
        tree, row = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(tree)), np.int64)
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-(self.base + self.leaf[tree, node - inner].sum(axis=1))))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, smoothing: float = 2.0, least_rows: float = 10.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss. Values are binned at their quantiles once;
    each level needs one gradient and curvature histogram per node, feature and bin."""
    n, width = x.shape if len(x) else (0, len(STATISTICS))
    positive = float(y.sum())
    base = float(np.log((positive + 0.5) / (n - positive + 0.5)))
    inner, leaves = (1 << depth) - 1, 1 << depth
    out = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if not 0 < positive < n:
        return Trees(base, out.feature[:0], out.threshold[:0], out.leaf[:0])
    edges = np.quantile(x, np.arange(1, bins) / bins, axis=0).T  # width x (bins - 1)
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(width)], axis=1)
    cell = binned + np.arange(width) * bins
    margin = np.full(n, base)
    gain_of = lambda g, h: g * g / (h + smoothing)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes, first = 1 << level, (1 << level) - 1
            at = ((node - first)[:, None] * (width * bins) + cell).ravel()
            shape = (nodes, width, bins)
            size = nodes * width * bins
            left_g, left_h, left_n = (
                np.cumsum(np.bincount(at, None if v is None else np.repeat(v, width), size).reshape(shape), axis=2)
                for v in (grad, curve, None))
            all_g, all_h, all_n = left_g[..., -1:], left_h[..., -1:], left_n[..., -1:]
            gain = gain_of(left_g, left_h) + gain_of(all_g - left_g, all_h - left_h) - gain_of(all_g, all_h)
            gain[(left_n < least_rows) | (all_n - left_n < least_rows)] = 0
            best = gain[..., :-1].reshape(nodes, -1).argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            split = gain[np.arange(nodes), feature, cut] > 1e-6
            out.feature[t, first:first + nodes] = feature
            out.threshold[t, first:first + nodes] = np.where(split, edges[feature, cut], np.inf)
            mine = node - first
            node = 2 * node + 1 + ((binned[np.arange(n), feature[mine]] > cut[mine]) & split[mine])
        last = node - inner
        out.leaf[t] = rate * np.bincount(last, grad, leaves) / (np.bincount(last, curve, leaves) + smoothing)
        margin += out.leaf[t, last]
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_LIMIT) -> Trees:
    """Fit on about ``limit`` labelled documents (``doc_id``, ``quality`` 0 or 1); only their
    statistics reach the driver. Without rows of both labels every score is the smoothed share."""
    rows = map_rows(labelled_rows(docs, labels, "quality", limit), lambda: lambda ids, texts, labels: {
        "doc_id": ids, "label": labels, "x": [statistics(t) for t in texts]}, "doc_id long, label int, x array<double>")
    # of rows that repeat an id, one counts
    rows = rows.groupBy("doc_id").agg(F.min("label").alias("label"), F.min("x").alias("x")).orderBy("doc_id").collect()
    return fit_trees(np.array([r.x for r in rows]), np.array([r.label for r in rows], np.float64))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """(doc_id, score) of every row, from its whole text alone. Score: 0 to 1, higher is better.
    Null and empty texts have the same statistics, all zero, and are scored by them."""
    return map_rows(docs.select("doc_id", "text"), lambda: lambda ids, texts: {
        "doc_id": ids, "score": model.predict(np.array([statistics(t) for t in texts]))}, "doc_id long, score double")


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; ids whose crc32 is 1 modulo 3 are held out of the fit."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit_quality(docs, labels.where(label_fold(F.col("doc_id"), 3) != 1))
    return score_quality(docs, model).select(
        "doc_id", (label_fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, model: Trees, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, all columns unchanged."""
    names = docs.columns
    at = names.index("text")

    def run(batches):
        for batch in slices(batches):
            x = np.array([statistics(t) for t in batch.column(at).to_pylist()])
            yield batch.filter(pa.array(model.predict(x) >= threshold))

    return docs.mapInArrow(run, docs.schema)
