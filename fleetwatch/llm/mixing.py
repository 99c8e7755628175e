"""Mixing documents to target weights when each belongs partly to several domains.

A classifier fitted on labelled rows gives every document its domain posteriors. Repetition
rates, one per document and never negative, are then fitted by projected gradient least
squares, so that the expected tokens of each domain meet their targets. Rates start at 1 and
each step needs only one row of totals, so the corpus stays distributed and the driver sees
as many numbers as there are domains.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .common import bounded_sample, map_rows, materialize, slices

LABELLED_LIMIT = 20_000  # labelled documents to fit the classifier on
BUCKETS = 1 << 14


def buckets_of(text: str | None) -> np.ndarray:
    """Hashed 3-grams of the lower-case text's bytes."""
    b = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    gram = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
    return gram * np.uint32(2654435761) >> np.uint32(18)


@dataclass
class Domains:
    """Naive Bayes over n-gram buckets. The mean log likelihood per n-gram, times ``sharpness``,
    gives posteriors that stay soft for texts of mixed domain."""

    names: list[str]
    prior: np.ndarray
    table: np.ndarray  # domains x buckets
    sharpness: float = 30.0

    def posteriors(self, text: str | None) -> np.ndarray:
        grams = buckets_of(text)
        fit = np.log(self.prior) + (self.sharpness * self.table[:, grams].mean(axis=1) if (text or "").strip() else 0)
        p = np.exp(fit - fit.max())
        return p / p.sum()


def fit_domains(labelled: DataFrame, limit: int = LABELLED_LIMIT, smoothing: float = 0.5) -> Domains:
    """Fit on about ``limit`` rows of ``labelled`` (doc_id, text, domain). Rows without a domain are
    left out; without any row there is the one domain "all"."""
    rows = bounded_sample(labelled.where(F.col("domain").isNotNull()), "doc_id", limit).select("text", "domain")

    def run(batches):
        seen: dict[str, np.ndarray] = {}
        number: dict[str, int] = {}
        for batch in slices(batches):
            for text, domain in zip(*(c.to_pylist() for c in batch.columns)):
                seen[domain] = seen.get(domain, 0) + np.bincount(buckets_of(text), minlength=BUCKETS)
                number[domain] = number.get(domain, 0) + 1
        for domain, count in seen.items():
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array([domain] * (len(used) + 1)), pa.array([-1, *used]), pa.array([number[domain], *count[used]])],
                names=["domain", "bucket", "n"])

    found = rows.mapInArrow(run, "domain string, bucket long, n long").groupBy("domain", "bucket").agg(F.sum("n").alias("n")).collect()
    names = sorted({r.domain for r in found}) or ["all"]
    count, size = np.zeros((len(names), BUCKETS)), np.ones(len(names))
    for r in found:
        if r.bucket < 0:
            size[names.index(r.domain)] = r.n
        else:
            count[names.index(r.domain), r.bucket] = r.n
    count += smoothing
    return Domains(names, size / size.sum(), np.log(count / count.sum(axis=1, keepdims=True)))


def memberships(docs: DataFrame, domains: Domains, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, its ``n_tokens`` (words) and ``p``, one posterior per domain."""
    keep = keep or ["doc_id"]
    kinds = dict(docs.dtypes)

    def make():
        return lambda *columns: dict(zip(keep, columns)) | {
            "n_tokens": [len((t or "").split()) for t in columns[-1]],
            "p": [domains.posteriors(t) for t in columns[-1]]}

    return map_rows(docs.select(*keep, docs[text].alias("_text")), make,
                    ", ".join(f"`{k}` {kinds[k]}" for k in keep) + ", n_tokens long, p array<double>")


def smoothed_targets(totals: np.ndarray, power: float = 0.7) -> np.ndarray:
    """Token totals in proportion to the present ones to ``power``, which lifts small domains,
    scaled so that no domain shrinks and no document has to go."""
    wanted = np.where(totals > 0, np.power(np.maximum(totals, 1e-9), power), 0)
    return wanted * np.max(np.divide(totals, wanted, out=np.zeros_like(totals), where=wanted > 0))


def fit_rates(members: DataFrame, targets: np.ndarray | None = None, steps: int = 40,
              tolerance: float = 1e-4) -> tuple[Column, np.ndarray, np.ndarray]:
    """Fit rates r >= 0 that minimise the squared gap between sum(r * n_tokens * p) and ``targets``.

    ``members`` must be a stored table: every step reads it once. Returns the rate as a
    column over ``p``, the targets, and the totals reached. Steps follow the gradient in the
    metric that weighs a document by its tokens, with the curvature matrix as preconditioner;
    rates below 0 are set to 0 after each.
    """
    head = members.select(F.size("p").alias("k")).head()
    k = head.k if head else 1
    p = [F.element_at("p", i + 1) for i in range(k)]
    tokens = F.col("n_tokens").cast("double")

    def totals(rate: Column) -> np.ndarray:
        sums = [F.sum(rate * tokens * x) for x in p]
        curve = [F.sum(F.when(rate > 0, tokens * a * b).otherwise(0.0)) for i, a in enumerate(p) for b in p[i:]]
        return np.array([float(v or 0) for v in members.agg(*[c.alias(f"s{i}") for i, c in enumerate(sums + curve)]).head()])

    rate = F.lit(1.0)
    got = totals(rate)
    targets = smoothed_targets(got[:k]) if targets is None else np.asarray(targets, float)
    for _ in range(steps):
        gap = targets - got[:k]
        if np.abs(gap).max() <= tolerance * max(1.0, np.abs(targets).max()):
            break
        curve = np.zeros((k, k))
        curve[np.triu_indices(k)] = got[k:]
        curve = curve + np.triu(curve, 1).T
        move = np.linalg.solve(curve + np.eye(k) * (1e-9 * np.trace(curve) + 1e-9), gap)
        rate = F.greatest(F.lit(0.0), rate + sum((F.lit(float(m)) * x for m, x in zip(move, p)), F.lit(0.0)))
        got = totals(rate)
    return rate, targets, got[:k]


def copies(rate: Column, key: Column) -> Column:
    """A whole number of copies whose mean over documents is ``rate``: the fraction is settled by a
    hash of ``key``, so a rerun gives the same."""
    draw = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with their language as the domain."""
    ids = bounded_sample(labels.where("doc_id is not null").select("doc_id").distinct(), "doc_id", LABELLED_LIMIT)
    return docs.join(F.broadcast(ids), "doc_id", "left_semi").select("doc_id", "text", F.col("lang").alias("domain"))


def mix_documents(spark: SparkSession, root: str, weights: Mapping[str, float] | None = None) -> DataFrame:
    """The repetition rate of every document for the language mix ``weights`` (share of tokens by
    domain; smoothed present shares unless given), with its posteriors and whole copies."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    domains = fit_domains(labelled_languages(docs, labels))
    members = materialize(memberships(docs, domains), "memberships")
    targets = None
    if weights:
        size = members.agg(F.sum("n_tokens").alias("n")).head().n or 0
        targets = size * np.array([weights.get(n, 0.0) for n in domains.names]) / sum(weights.values())
    rate, _, _ = fit_rates(members, targets)
    names = F.array(*[F.lit(n) for n in domains.names])
    return members.select("doc_id", "n_tokens", F.map_from_arrays(names, "p").alias("posteriors"), rate.alias("rate"),
                          copies(rate, F.col("doc_id")).alias("copies"))


def repeat_documents(docs: DataFrame, domains: Domains, targets: np.ndarray | None = None) -> DataFrame:
    """``docs`` with each row repeated as its fitted rate says; all columns stay as they are. With
    the smoothed targets every rate is about 1 or more, so no document goes."""
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # extra columns may have any name
    key, text = (f"c{docs.columns.index(c)}" for c in ("doc_id", "text"))
    members = memberships(plain, domains, plain.columns, text)
    rate, _, _ = fit_rates(materialize(members.select("n_tokens", "p"), "memberships"), targets)
    whole = F.greatest(copies(rate, F.col(key)), F.lit(1 if targets is None else 0))
    return members.withColumn("copy", F.explode(F.array_repeat(F.lit(1), whole))).select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])
