"""Quality rule: how much likelier a text's n-grams are in trusted text than in the raw corpus.

N-grams of bytes are hashed into a fixed number of buckets. Two multinomials over the
buckets, one of trusted documents and one of the whole corpus, give each bucket a log
ratio; a document's score is the mean over its n-grams, so length does not matter. The
verdict is a fixed threshold: the same text always gets the same answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .common import map_rows, rows_with_ids

BUCKETS = 1 << 16
THRESHOLD = -0.1
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def ngram_buckets(raw: bytes) -> np.ndarray:
    """Bucket of every 4-gram of bytes."""
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    if len(b) < 4:
        return np.zeros(0, np.uint32)
    gram = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    return gram * np.uint32(2654435761) >> np.uint32(16)


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Occurrences of each bucket over all texts: one small table per task, summed by Spark."""

    def run(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    total += np.bincount(ngram_buckets(text.encode("utf-8", "replace")), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(BUCKETS)
    for r in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def log_ratios(trusted: np.ndarray, raw: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    share = lambda c: (c + smoothing) / (c.sum() + smoothing * BUCKETS)
    return np.log(share(trusted) / share(raw))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words covered by a run of ``window`` words that stands twice or more in the text."""
    if len(words) <= window:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(runs)]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(runs, twice))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + window, -1)
    return int((np.cumsum(change) > 0).sum())


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text.
    Words are divided by the six ASCII white-space signs only."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [x for x in text.split("\n") if x.encode("utf-8", "replace").split()] if "\n" in text else []
    return (len(words), len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def judge_documents(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: the base counts, ``base_failed``, the mean log ratio ``score``
    and ``kept``. A null text counts as empty; texts without an n-gram score 0, and fail the
    base rules anyway. Repeated rows each get a row; other columns are ignored."""

    def make():
        def work(ids, texts):
            base = np.array([base_counts(t) for t in texts], np.int64)
            score = np.array([ratios[g].mean() if len(g := ngram_buckets((t or "").encode("utf-8", "replace"))) else 0.0
                              for t in texts])
            failed = (base[:, 0] < 20) | (100 * base[:, 4] > 30 * base[:, 0])
            return {"doc_id": ids, "n_words": base[:, 0], "word_chars": base[:, 1], "n_symbols": base[:, 2],
                    "n_dup_lines": base[:, 3], "n_repeat_words": base[:, 4], "base_failed": failed,
                    "kept": ~failed & (score >= threshold), "score": score}
        return work

    return map_rows(docs.select("doc_id", "text"), make,
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, kept boolean, score double")


def filter_by_ngram_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document; trusted text is what ``labels`` marks as good quality."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    trusted = rows_with_ids(docs.select("doc_id", "text"), labels.where("quality = 1"), "doc_id")
    return judge_documents(docs, log_ratios(count_ngrams(trusted), count_ngrams(docs)))
