"""Exact Jaccard self-join of documents on word shingles, and the groups its links form.

Documents with equal shingle sets are one class from the start. A class can only link with
one that shares a shingle of its prefix: under any fixed order of shingles, two sets that
are alike enough have a common one among the first quarter of each. Frequent shingles come
last in that order, which keeps the classes that meet at a shingle few.

Those that meet are points: their shingles are hashed into groups, and the group counts are
the coordinates. The sum of the smaller coordinate over all groups bounds the overlap of two
sets from above. An R-tree of such points (leaves with their upper corners) rules out most
pairs. What survives forms families, inside which whole sets are compared. Large families
are dealt out as pairs of small chunks, so no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ..session import read_table
from .common import join_hot, map_rows, materialize, pack_numbers, spread_labels, unpack_numbers

WORDS = 5  # per shingle
PERCENT = 75  # least Jaccard similarity of a link
GROUPS = 256  # coordinates of a point, at least; large sets get more
SMALL = 64  # classes at one shingle that are paired at once; the R-tree handles more
LEAF = 32  # points per leaf of the R-tree
CHUNK = 100  # members of a family per chunk
COUNTERS = 1 << 20  # shingles are counted by their hash modulo this; collisions change speed, not results
COUNTER_PARTS = 64  # the counters are added up in so many groups


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes (as signed numbers) of the distinct shingles of a whole text; A-Z count
    as a-z. A shorter text is one shingle, a text without words has none."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.zeros(0, np.int64)
    codes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    out = np.full(len(tokens) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ codes[i:i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out.view(np.int64))


def least_overlap(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Smallest intersection of sets of sizes ``a`` and ``b`` that makes a link."""
    return -(-percent * (a + b) // (100 + percent))


def forest(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component number of each of ``count`` items. ``near(i, rest)`` says which items of ``rest``
    link with i. Items leave ``rest`` as soon as they are reached, so a tight group of n costs
    little more than n comparisons in place of all its pairs."""
    found = np.full(count, -1)
    rest = np.arange(count)
    while len(rest):
        start, rest = rest[0], rest[1:]
        found[start], queue = start, [start]
        while queue and len(rest):
            hit = near(queue.pop(), rest)
            found[rest[hit]] = start
            queue.extend(rest[hit].tolist())
            rest = rest[~hit]
    return found


def possible_links(points: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Component number of each point when all pairs that may link are linked. The R-tree's leaves
    hold neighbours in size; a leaf is opened only if its upper corner could reach the overlap."""
    order = np.argsort(sizes, kind="stable")
    points, sizes = points[order], sizes[order]
    starts = np.arange(0, len(sizes), LEAF)
    corners = np.maximum.reduceat(points, starts, axis=0)
    smallest = sizes[starts]

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        open_leaf = np.minimum(points[i], corners).sum(axis=1) >= least_overlap(sizes[i], smallest, percent)
        hit = open_leaf[rest // LEAF]
        some = rest[hit]
        hit[hit] = np.minimum(points[i], points[some]).sum(axis=1) >= least_overlap(sizes[i], sizes[some], percent)
        return hit

    found = np.empty(len(sizes), np.int64)
    found[order] = order[forest(len(sizes), near)]
    return found


def true_links(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Component number of each set when all pairs that do link are linked. Shingles get small
    numbers, so one lookup counts a set's overlap with all the others at once."""
    sizes = np.array([len(s) for s in sets])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(flat.max() + 1, np.int64)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        mine = flat[ends[i]:ends[i + 1]]
        mark[mine] = 1
        overlap = np.add.reduceat(mark[flat], ends[:-1])[rest]
        mark[mine] = 0
        return overlap >= least_overlap(sizes[i], sizes[rest], percent)

    return forest(len(sets), near)


def count_shingles(docs: DataFrame) -> np.ndarray:
    """How many times the documents hold a shingle of each counter, over all of ``docs``. Each task counts
    its own documents, so the counters are all that travels."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:  # one text at a time in Python's memory
                np.add.at(counts, shingle_set(text.as_py()) % COUNTERS, 1)
        if counts.any():
            parts = [pack_numbers(part) for part in np.split(counts, COUNTER_PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(unpack_numbers(counts.as_py()) for counts in table["counts"])
        return pa.table({"part": table["part"][:1], "counts": pa.array([pack_numbers(total)], pa.binary())})

    schema = "part int, counts binary"
    totals = {r.part: unpack_numbers(r.counts) for r in docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()}
    return np.concatenate([totals[part] for part in range(COUNTER_PARTS)]) if totals else np.zeros(COUNTERS, np.int64)


def pack_point(shingles: np.ndarray) -> bytes:
    """Group counts of a set, after one byte that says how many bytes each takes. Sets of random
    shingles can be told apart while they have few shingles a group, so the number of groups
    doubles with the size."""
    groups = max(GROUPS, 1 << (len(shingles) // 4).bit_length())
    counts = np.bincount(shingles % groups, minlength=groups)
    width = next(w for w in (1, 2, 8) if int(counts.max()) < 1 << 8 * w)
    return bytes([width]) + counts.astype(f"u{width}").tobytes()


def unpack_points(packed: list[bytes]) -> np.ndarray:
    """Points with as many groups as the shortest has: groups of the others are added up, which
    keeps the bound true, as numbers of groups divide each other."""
    points = [np.frombuffer(p, f"u{p[0]}", offset=1) for p in packed]
    groups = min(map(len, points))
    return np.stack([p.reshape(-1, groups).sum(axis=0, dtype=np.int64) for p in points])


def size_bands(packed: list[bytes], sizes: np.ndarray, percent: int = PERCENT) -> Iterator[np.ndarray]:
    """Positions of points to compare with each other: those with one number of groups, and the
    larger ones still close enough in size to link with them. So a short text among long ones
    does not blur the long ones' points."""
    groups = np.array([(len(p) - 1) // p[0] for p in packed])
    for g in np.unique(groups):
        yield np.flatnonzero((groups == g) | (groups > g) & (sizes * percent <= 100 * sizes[groups == g].max()))


def sketch_documents(docs: DataFrame, counts: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, set_key, prefix, point) of every row; ``set_key`` tells sets apart. A prefix
    holds the shingles with the lowest ``counts``, from ``count_shingles``."""

    def make():
        def work(ids, texts):
            out = {"doc_id": ids, "n_shingles": [], "set_key": [], "prefix": [], "point": []}
            for text in texts:
                s = shingle_set(text)
                n = len(s)
                first = s[:0]
                if n:
                    take = n - -(-percent * n // 100) + 1
                    first = s[np.argsort(counts[s % COUNTERS], kind="stable")[:take]]
                out["n_shingles"].append(n)
                out["set_key"].append(set_key(s))
                out["prefix"].append(first)
                out["point"].append(pack_point(s))
            return out
        return work

    return map_rows(docs.select("doc_id", "text"), make,
                    "doc_id long, n_shingles long, set_key long, prefix array<long>, point binary")


def set_key(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a shingle set; None for the empty one."""
    return int(np.uint64(xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)) if len(shingles) else None


def _grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the rows that share ``key``, by which the input is sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            if held and held[0][key][0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _members(found: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """(grp, node) rows of the components with two members or more; a group is named by the key of
    the member it was found from, so the same find made elsewhere gives the same rows."""
    together = np.bincount(found, minlength=len(found))[found] > 1
    return pa.RecordBatch.from_arrays([pa.array(keys[found[together]]), pa.array(keys[together])], names=["grp", "node"])


def shared_shingles(sketches: DataFrame) -> DataFrame:
    """(shingle, n, set_key, meet) rows of the prefix shingles that several classes share; ``meet``
    is the number of classes at the shingle. Rows with equal sets are one class, whose prefix is sent
    once, however many copies there are."""
    classes = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("prefix").alias("prefix"), F.min("n_shingles").alias("n"))
    return (classes.select(F.explode("prefix").alias("shingle"), "n", "set_key")
            .withColumn("meet", F.count("*").over(Window.partitionBy("shingle"))).where("meet > 1"))


def pair_small(shared: DataFrame, points: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(grp, node) rows of the pairs that may link, from shingles where few classes meet. Copies
    meet at many shingles, always the same ones, so equal lists of classes are paired once."""
    lists = (shared.where(F.col("meet") <= SMALL).groupBy("shingle")
             .agg(F.sort_array(F.collect_list(F.struct("n", "set_key"))).alias("met")).select("met").distinct())
    pairs = (lists.select(F.posexplode("met").alias("i", "a"), "met")
             .select("a", F.explode(F.expr("slice(met, i + 2, size(met))")).alias("b"))
             .where(F.col("a.n") * 100 >= F.col("b.n") * percent)
             .select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")).distinct())
    side = lambda k: points.select(F.col("set_key").alias(k), F.col("n").alias(f"n_{k}"), F.col("point").alias(f"point_{k}"))

    def bound():
        def work(a, n_a, point_a, b, n_b, point_b):
            overlap = np.array([unpack_points(pair).min(axis=0).sum() for pair in zip(point_a, point_b)])
            ok = overlap >= least_overlap(np.array(n_a), np.array(n_b), percent)
            return {"a": np.array(a)[ok], "b": np.array(b)[ok]}
        return work

    near = map_rows(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "n_a", "point_a", "b", "n_b", "point_b"), bound, "a long, b long")
    return near.select(F.col("a").alias("grp"), F.explode(F.array("a", "b")).alias("node"))


def pair_large(shared: DataFrame, points: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(grp, node) rows of the classes that may link, from shingles where many classes meet."""

    def run(batches):
        for rows in _grouped(batches, "shingle"):
            packed, sizes, keys = rows["point"].to_pylist(), rows["n"].to_numpy(), rows["set_key"].to_numpy()
            for band in size_bands(packed, sizes, percent):
                yield _members(possible_links(unpack_points([packed[i] for i in band]), sizes[band], percent), keys[band])

    met = shared.where(F.col("meet") > SMALL).select("shingle", "set_key").join(points, "set_key")
    return met.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(run, "grp long, node long")


def find_families(sketches: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(node, label) of the set keys that may link with another one, by family."""
    shared = materialize(shared_shingles(sketches), "shared-shingles")
    points = sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min("point").alias("point"), F.min("n_shingles").alias("n"))
    groups = pair_small(shared, points, percent).unionByName(pair_large(shared, points, percent)).distinct()
    return spread_labels(materialize(groups, "possible-links"))


def link_families(docs: DataFrame, sketches: DataFrame, families: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(node, label) of the set keys that do link with another one, by component."""
    sizes = families.groupBy("label").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    sources = sketches.where("set_key is not null").groupBy(F.col("set_key").alias("node")).agg(F.min("doc_id").alias("doc_id"))
    placed = (join_hot(families, sizes, "label", "node").join(sources, "node")
              .withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")))

    def read_sets():
        def work(nodes, labels, chunks, chunk, texts):
            sets = [shingle_set(t) for t in texts]
            # of rows that repeat an id, only the one whose set is asked for counts
            same = [set_key(s) == n for s, n in zip(sets, nodes)]
            return {"node": nodes, "label": labels, "chunks": chunks, "chunk": chunk, "shingles": [s if ok else None for s, ok in zip(sets, same)]}
        return work

    sets = map_rows(docs.select("doc_id", "text").join(placed, "doc_id").select("node", "label", "chunks", "chunk", "text"),
                    read_sets, "node long, label long, chunks int, chunk int, shingles array<long>").where("shingles is not null")
    # every chunk meets every other one of its family once
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda j: (j != F.col("chunk")) | (F.col("chunks") == 1)))
    pairs = sets.withColumn("other", other).select(
        F.xxhash64("label", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("pair"), "node", "shingles")

    def run(batches):
        for rows in _grouped(batches, "pair"):
            nodes = rows["node"].to_numpy()
            _, first = np.unique(nodes, return_index=True)
            if len(first) > 1:
                column = rows["shingles"].combine_chunks()
                ends, flat = column.offsets.to_numpy(), column.values.to_numpy()
                yield _members(true_links([flat[ends[i]:ends[i + 1]] for i in first], percent), nodes[first])

    found = pairs.repartition("pair").sortWithinPartitions("pair").mapInArrow(run, "grp long, node long").distinct()
    return spread_labels(materialize(found, "links"))


def group_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Two rows link when their shingle sets have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest doc_id that links lead to, the row's own included. Null,
    empty and wordless texts link with nothing. Repeated rows link with each other.
    """
    sketches = materialize(sketch_documents(docs, count_shingles(docs), percent), "sketches")
    links = link_families(docs, sketches, find_families(sketches, percent), percent)
    classes = (sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("low"), F.count("*").alias("n"))
               .join(links.withColumnRenamed("node", "set_key"), "set_key", "left").where("n > 1 or label is not null"))
    classes = materialize(classes.withColumn("label", F.coalesce("label", "set_key")), "classes")
    lowest = classes.groupBy("label").agg(F.min("low").alias("component_id"))
    known = join_hot(classes.select("set_key", "label"), lowest, "label", "set_key").select("set_key", "component_id")
    return join_hot(sketches.select("doc_id", "n_shingles", "set_key"), known, "set_key", "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def group_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Group the whole ``documents`` table."""
    return group_documents(read_table(spark, root, "documents"))


def keep_one_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents that link with one of a smaller id; all columns stay. Rows
    that repeat both id and text count once, rows without an id stay."""
    others = group_documents(docs.select("doc_id", "text"), percent).where("doc_id != component_id").select("doc_id").distinct()
    return (docs.join(others, "doc_id", "left_anti").withColumn("__text_hash", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "__text_hash"]).select(*docs.columns))
