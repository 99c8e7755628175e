"""Aligns the tokens of two tokenizers and counts which tokens stand for the same bytes.

Each text is cut where a token of both tokenizers ends. Ends are compared at the current shift
between both token indexes: while they agree, probes double in length and jump over the whole
one-to-one stretch. Where they differ, the group is settled token by token, which gives the
next shift. Counts of linked token pairs are joined back to documents by blocks, so a pair
that every document holds sends one row for each block.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import read_table
from .bpe import SPLIT, byte_alphabet
from .common import materialize, pack, unpack

BLOCK_BYTES = 4 << 20
# Both tokenizers start anew at a single space between two other signs.
CHUNKS = re.compile(r"(?<=\S)(?= \S)")
CACHED_CHUNKS, CACHED_LENGTH = 400_000, 48


class TokenPair:
    """Both tokenizers. ``encode`` gives the ids of a text with a space before it."""

    def __init__(self, vocabulary: str, model: bytes):
        spec, to_byte = json.loads(vocabulary), byte_alphabet()
        special = {t["content"] for t in spec.get("added_tokens") or []}
        ranks = {bytes(map(to_byte.get, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.first_size, self.second_size = (np.array([len(t) for t in side], np.int64) for side in (self.first_bytes, self.second_bytes))
        # a piece with a space after another sign could reach over the end of a chunk
        self.divides = not any("▁" in p.lstrip("▁") for p in pieces)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        # the written form of each id, with the sign after it inside a group and at its end
        self.written = [f"{i}{sign}" for n, signs in ((len(self.first_bytes), ",|"), (len(pieces), ",;")) for i in range(n) for sign in signs]

    def encode(self, text: str) -> tuple[bytes, bytes] | None:
        """Packed ids of both sides, or None where the bytes behind them are not those of the text."""
        chunks = CHUNKS.split(" " + text) if self.divides else [" " + text]
        made = [self.known.get(c, c) for c in chunks]
        if str in set(map(type, made)):
            made = [self.chunk(m) if type(m) is str else m for m in made]
        if None in made:
            return None
        return b"".join(map(itemgetter(0), made)), b"".join(map(itemgetter(1), made))

    def chunk(self, chunk: str) -> tuple[bytes, bytes] | None:
        a, b = self.first.encode_ordinary(chunk), self.second.encode(chunk[1:])  # the second adds a space itself
        raw = chunk.encode()
        same = b"".join([self.first_bytes[i] for i in a]) == raw == b"".join([self.second_bytes[i] for i in b])
        made = (np.array(a, np.int32).tobytes(), np.array(b, np.int32).tobytes()) if same else None
        if len(chunk) <= CACHED_LENGTH and len(self.known) < CACHED_CHUNKS:
            self.known[chunk] = made
        return made


@lru_cache(1)
def loaded(vocabulary: str, model: bytes) -> TokenPair:
    """One pair for each Python worker, so that all its tasks share the known chunks."""
    return TokenPair(vocabulary, model)


def uneven_links(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Align two rising lists of token ends with the same last end.

    Returns the links of all groups that are not one to one, as indexes into ``a`` and ``b``, and
    the tokens of ``a`` and of ``b`` that end inside a group. All other tokens pair up in order.
    """
    links_a, links_b, inner_a, inner_b = [], [], [], []
    i = j = 0
    while i < len(a):
        x, y = a[i], b[j]
        if x == y:
            step = 1
            while a[i:i + step] == b[j:j + step] and i < len(a):
                i += step
                j += step
                step *= 2
            while step > 1:  # the stretch ends within the last probe
                step //= 2
                if a[i:i + step] == b[j:j + step]:
                    i += step
                    j += step
            continue
        while x != y:
            links_a.append(i)
            links_b.append(j)
            if x < y:
                inner_a.append(i)
                i += 1
                x = a[i]
            else:
                inner_b.append(j)
                j += 1
                y = b[j]
        links_a.append(i)
        links_b.append(j)
        i += 1
        j += 1
    return links_a, links_b, inner_a, inner_b


def _without(n: int, gone: list[int]) -> np.ndarray:
    left = np.ones(n, bool)
    left[gone] = False
    return left


def align_block(pair: TokenPair, texts: list[str | None]) -> dict:
    """Counts, written groups and linked id pairs of some texts. ``links`` holds, for each text and
    distinct pair in it, text * number of pairs + pair; ``times`` says how often."""
    encoded = [pair.encode(t) if t else None for t in texts]
    ids_a, ids_b = (np.frombuffer(b"".join([e[side] for e in encoded if e]), np.int32) for side in (0, 1))
    n_a, n_b = (np.array([len(e[side]) // 4 if e else 0 for e in encoded], np.int64) for side in (0, 1))
    links_a, links_b, inner_a, inner_b = uneven_links(
        np.cumsum(pair.first_size[ids_a]).tolist(), np.cumsum(pair.second_size[ids_b]).tolist())
    last_a, last_b = _without(len(ids_a), inner_a), _without(len(ids_b), inner_b)
    through_a, through_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1  # tokens up to the end of each group

    # tokens in written order: behind those of A stand those of B of the same group
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    order = np.empty(len(ids_a) + len(ids_b), np.int32)
    order[np.arange(len(ids_a)) + np.concatenate([[0], through_b])[group_a]] = 2 * ids_a + last_a
    order[np.arange(len(ids_b)) + through_a[group_b]] = 2 * (ids_b + len(pair.first_bytes)) + last_b
    ends = np.cumsum(n_a + n_b)
    groups = ["".join([pair.written[c] for c in order[e - n:e].tolist()])[:-1] for e, n in zip(ends.tolist(), (n_a + n_b).tolist())]

    text_a = np.repeat(np.arange(len(texts)), n_a)
    at_a = np.concatenate([np.flatnonzero(_without(len(ids_a), links_a)), np.array(links_a, np.int64)])
    at_b = np.concatenate([np.flatnonzero(_without(len(ids_b), links_b)), np.array(links_b, np.int64)])
    which, pairs = pd.factorize(ids_a[at_a].astype(np.int64) << 32 | ids_b[at_b])
    links, times = np.unique(text_a[at_a] * len(pairs) + which, return_counts=True)
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text_a[last_a], minlength=len(texts)), "groups": groups,
            "a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "links": links, "times": times,
            "n_texts": np.bincount(links % max(len(pairs), 1), minlength=len(pairs))}


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about BLOCK_BYTES of text."""
    size = np.cumsum(pa.compute.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(size):
        done = size[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(size, done + BLOCK_BYTES, "right")))
        yield batch.slice(first, end - first)
        first = end


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes, with_groups: bool = True) -> DataFrame:
    """Align the tokens that a byte-level vocabulary (A) and a sentencepiece model (B) give each text.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file, ``model`` that of a model file. Both
    see the text with a space before it; strings of special tokens are plain text. Returns
    doc_id, n_a, n_b, n_groups, n_links (pairs of tokens that share bytes), n_best (links whose
    pair is in as many documents as any pair of its A id), count_sum (documents that hold the pair,
    summed over links), groups_sha256 and, if asked for, ``groups``: ids written as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that a tokenizer does not give back
    byte for byte, have no tokens: zeros and an empty string. Each row counts as a document,
    repeated ones too; other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    kind = dict(rows.dtypes)["doc_id"]
    schema = (f"block long, doc_id array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, "
              "a array<int>, b array<int>, n_texts array<int>, links binary, times binary" + ", groups array<string>" * with_groups)
    out = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in _blocks(batch):
                made = align_block(loaded(vocabulary, model), part.column(1).to_pylist())
                made |= {"doc_id": part.column(0).to_pylist(), "groups_sha256": [sha256(g.encode()).hexdigest() if g else "" for g in made["groups"]]}
                packed = {"block": block, "links": pack(np.diff(made["links"], prepend=0)), "times": pack(made["times"].astype(np.int32))}
                yield pa.RecordBatch.from_arrays([pa.array([(made | packed)[f.name]], f.type) for f in out], schema=out)
                block += 1

    aligned = materialize(rows.mapInArrow(align, schema), "aligned-tokens")
    held = aligned.select("block", F.posexplode(F.arrays_zip("a", "b", "n_texts"))).select("block", "pos", "col.*")
    counts = materialize(held.groupBy("a", "b").agg(F.sum("n_texts").alias("count")), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))  # at most one row for each id of the vocabulary
    counts = counts.join(F.broadcast(highest), "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    told = held.select("block", "pos", "a", "b").join(counts.hint("merge"), ["a", "b"]).groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("pos", "count", "best"))).alias("pairs"))

    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"] + ["groups"] * with_groups
    result = to_arrow_schema(docs.sparkSession.createDataFrame([], _result_schema(kind, with_groups)).schema)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                pairs = row["pairs"].values.flatten() if row["pairs"].is_valid else [np.zeros(0, np.int64)] * 3
                count, best = (np.asarray(x).astype(np.int64) for x in pairs[1:])
                links = np.cumsum(unpack(row["links"].as_py(), np.int64))
                times = unpack(row["times"].as_py(), np.int32).astype(np.int64)
                n = max(len(count), 1)
                starts = np.searchsorted(links, np.arange(len(row["doc_id"]) + 1) * n)
                total = lambda value: np.diff(np.concatenate([[0], np.cumsum(times * value[links % n])])[starts])
                made = {c: row[c].values for c in columns} | {"n_best": pa.array(total(best)), "count_sum": pa.array(total(count))}
                made["n_links"] = pa.array(np.subtract(np.add(made["n_a"], made["n_b"]), made["n_groups"]))
                yield pa.RecordBatch.from_arrays([made[f.name].cast(f.type) for f in result], schema=result)

    return aligned.select("block", *columns, "links", "times").join(told.hint("merge"), "block", "left").mapInArrow(
        weigh, _result_schema(kind, with_groups))


def _result_schema(kind: str, with_groups: bool) -> str:
    return (f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
            + ", groups string" * with_groups)


def report_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` over the whole ``documents`` table. Both
    files lie in ``tokenizer_dir``, which is TOKENIZER_DIR unless given."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        return align_tokens(read_table(spark, root, "documents"), f.read(), g.read(), with_groups=False)
