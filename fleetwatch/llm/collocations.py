"""Phrase collocations by set-oriented mining: relations of occurrences, joined and counted.

The corpus is stored as a relation of occurrences, sorted by place. To find longer phrases, the
relation is merge-joined with itself on adjacent places of the same piece of text, the joined
groups are counted over the corpus, and only occurrences of frequent groups enter the next
relation. A row of a stored relation holds a block of some million places, so a frequent
phrase sends one count for each block through the shuffle and not one for each occurrence. Counts
travel packed, by slices of all pairs, in a few bytes each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from ..session import read_table
from .common import join_hot, materialize, pack, pack_sorted, unpack, unpack_sorted

BLOCK_PLACES = 4_000_000
SLICE_PAIRS = 4_000_000  # pairs of all blocks that one task counts at a time, about
LEAST_SLICES = 256
OUTPUT_ROWS = 1 << 17  # of one Arrow batch
BREAK = b"."  # ends a piece, so no word holds it
TO_BREAK = bytes(BREAK[0] if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))


class WordNumbers(dict):
    """Word to its number within a block, from 1 in order of appearance; 0 is a break."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _map_blocks(rows: DataFrame, work: Callable[..., Iterator[dict]], schema: str) -> DataFrame:
    """Run ``work`` on each row, a block; it yields tables as columns by name."""
    out = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for made in work(*(column[i].as_py() for column in batch.columns)):
                    table = pa.table([pa.array(made[f.name], f.type) for f in out], schema=out)
                    yield from table.to_batches(OUTPUT_ROWS)

    return rows.mapInArrow(run, schema)


def number_words(docs: DataFrame) -> DataFrame:
    """The first relation, one row for each block and language: the word number of each place
    with its breaks, and every word with its count. ``block`` is a number such that
    ``block + i`` is unique for each of the block's words i."""
    schema = "block long, lang string, places binary, words array<string>, counts array<int>, n_words long"
    out = to_arrow_schema(_parse_datatype_string(schema))
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, open_blocks, held = TaskContext.get().partitionId() << 40, {}, 0

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal block
            for lang, (numbers, parts) in open_blocks.items():
                places = np.concatenate(parts)
                counts = np.bincount(places, minlength=len(numbers))[1:]
                words = pa.array(list(numbers)[1:], pa.binary()).cast(pa.string())
                row = [[block], [lang], [pack(places)], pa.ListArray.from_arrays([0, len(words)], words),
                       [counts.astype(np.int32)], [int(counts.sum())]]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) if isinstance(x, list) else x.cast(f.type) for x, f in zip(row, out)], schema=out)
                block += len(places)
            open_blocks.clear()

        for batch in batches:
            for lang, text in zip(*batch.columns):  # one text at a time in Python's memory
                lang, words = lang.as_py(), (text.as_py() or b"").lower().translate(TO_BREAK).replace(BREAK, b" . ").split()
                if not words:
                    continue
                numbers, parts = open_blocks.setdefault(lang, (WordNumbers(), []))
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                parts.append(np.zeros(1, np.int32))
                held += len(words)
                if held >= BLOCK_PLACES:
                    yield from close()
                    held = 0
        yield from close()

    return rows.mapInArrow(run, schema)


@dataclass
class BlockPairs:
    """The distinct pairs of adjacent groups in a block, ordered by slice, left id and right id."""

    at: np.ndarray  # places where a pair starts
    which: np.ndarray  # the pair there, by its position in the arrays below
    slice: np.ndarray
    left: np.ndarray
    right: np.ndarray
    n: np.ndarray


def join_adjacent(places: np.ndarray, ids: np.ndarray, slices: int) -> BlockPairs:
    """Merge join of a block's sorted occurrences with those one place further on. A pair's slice,
    one of ``slices``, is the same in every block."""
    at = np.flatnonzero((places[:-1] > 0) & (places[1:] > 0))
    pairs, which, n = np.unique(places[at].astype(np.int64) << 32 | places[at + 1], return_inverse=True, return_counts=True)
    left, right = ids[(pairs >> 32) - 1], ids[(pairs & 0xFFFFFFFF) - 1]
    mixed = (left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ right.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    part = (mixed >> np.uint64(32)).astype(np.int64) % slices
    order = np.lexsort((right, left, part))
    position = np.empty(len(order), np.int64)
    position[order] = np.arange(len(order))
    return BlockPairs(at, position[which], part[order], left[order], right[order], n[order])


def count_pairs(relation: DataFrame, slices: int) -> DataFrame:
    """(slice, block, ref, left, right, n): the distinct pairs of adjacent groups in each block, one row
    for each slice with packed ids and counts. Its first pair has the number ``ref``."""

    def work(block: int, places: bytes, ids: bytes) -> Iterator[dict]:
        found = join_adjacent(unpack(places, np.int32), unpack(ids, np.int64), slices)
        starts = np.flatnonzero(np.diff(found.slice, prepend=-1))
        packed = lambda values: [pack_sorted(x) for x in np.split(values, starts[1:])] if len(starts) else []
        yield {"slice": found.slice[starts], "block": np.full(len(starts), block), "ref": block + starts,
               "left": packed(found.left), "right": packed(found.right), "n": packed(found.n)}

    return _map_blocks(relation.select("block", "places", "ids"), work,
                       "slice long, block long, ref long, left binary, right binary, n binary")


def frequent_pairs(counts: DataFrame, least: int) -> DataFrame:
    """The pairs of ``count_pairs`` that are frequent over all blocks. For each slice, one row holds its
    ``pairs`` with their total ``a`` and their ``id``, the smallest ``ref`` of the pair, which no other
    has. One row for each ``block`` says which ``ids`` the pairs with the ``numbers`` there have."""
    schema = "block long, numbers array<long>, ids array<long>, pairs array<struct<id: long, left: long, right: long, a: long>>"
    out = to_arrow_schema(_parse_datatype_string(schema))

    def count(table: pa.Table) -> pa.Table:
        left, right, n = ([unpack_sorted(x.as_py()) for x in table[c]] for c in ("left", "right", "n"))
        sizes = [len(x) for x in n]
        block = np.repeat(table["block"].to_numpy(), sizes)
        ref = np.concatenate([first + np.arange(size) for first, size in zip(table["ref"].to_pylist(), sizes)])
        left, right, n = map(np.concatenate, (left, right, n))
        order = np.lexsort((right, left))
        new = np.ones(len(n), bool)
        new[1:] = (np.diff(left[order]) != 0) | (np.diff(right[order]) != 0)
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        total, lowest = np.add.reduceat(n[order], starts), np.minimum.reduceat(ref[order], starts)
        found = np.flatnonzero(total >= least)
        if not len(found):
            return out.empty_table()
        pairs = pa.StructArray.from_arrays([pa.array(x) for x in (
            lowest[found], left[order][starts[found]], right[order][starts[found]], total[found])], fields=list(out.field("pairs").type.value_type))
        group_of = np.empty(len(n), np.int64)
        group_of[order] = group
        kept = np.flatnonzero(total[group_of] >= least)
        kept = kept[np.argsort(block[kept], kind="stable")]
        cuts = np.flatnonzero(np.diff(block[kept], prepend=-1))
        lists = lambda values: pa.ListArray.from_arrays(pa.array([*cuts, len(kept)], pa.int32()), pa.array(values))
        of_blocks = {"block": pa.array(block[kept][cuts]), "numbers": lists(ref[kept] - block[kept]), "ids": lists(lowest[group_of[kept]])}
        of_slice = {"pairs": pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pairs)}
        return pa.concat_tables([pa.table([rows[f.name].cast(f.type) if f.name in rows else pa.nulls(size, f.type) for f in out], schema=out)
                                 for rows, size in ((of_blocks, len(cuts)), (of_slice, 1))])

    return materialize(counts.groupBy("slice").applyInArrow(count, schema), "frequent-groups")


def frequent_groups(counts: DataFrame, keys: list[str], least: int) -> DataFrame:
    """The rows of ``counts`` whose group is frequent over all blocks, with its total ``a`` and its
    ``id``: the smallest ``ref`` of the group, which no other group has."""
    group = Window.partitionBy(*keys)
    return materialize(counts.select("block", "ref", *keys, F.sum("n").over(group).alias("a"), F.min("ref").over(group).alias("id"))
                       .where(F.col("a") >= least), "frequent-groups")


def keep_frequent(relation: DataFrame, frequent: DataFrame, slices: int = 0) -> DataFrame:
    """The next relation (block, places, ids): occurrences of frequent groups only. ``frequent`` lists their
    ``numbers`` within a ``block`` and their ``ids``, in any number of rows. In the result, ``ids`` has the
    id behind each number in ``places``. With ``slices``, groups are pairs of adjacent ones."""

    def work(block: int, places: bytes, ids: bytes | None, kept: list[dict]) -> Iterator[dict]:
        places = unpack(places, np.int32)
        if slices:
            pairs = join_adjacent(places, unpack(ids, np.int64), slices)
            at, which, size = pairs.at, pairs.which, len(pairs.n)
        else:
            at = np.flatnonzero(places)
            which, size = places[at] - 1, int(places.max())
        renumbered = np.zeros(size, np.int32)
        numbers, ids = (np.concatenate([np.array(x[c], np.int64) for x in kept]) for c in ("numbers", "ids"))
        renumbered[numbers] = np.arange(1, len(numbers) + 1)
        out = np.zeros(len(places), np.int32)
        out[at] = renumbered[which]
        yield {"block": [block], "places": [pack(out)], "ids": [pack(ids)]}

    kept = frequent.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("numbers", "ids")).alias("kept"))
    ids = F.col("ids") if slices else F.lit(None).cast("binary").alias("ids")
    # blocks are large, so neither side is ever sent to all executors
    return materialize(_map_blocks(relation.select("block", "places", ids).join(kept.hint("merge"), "block").select("block", "places", "ids", "kept"),
                                   work, "block long, places binary, ids binary"), "occurrences")


def _longer_phrases(frequent: DataFrame, shorter: DataFrame) -> DataFrame:
    """One row for each frequent pair of groups: its phrase, and how often each of the phrase's
    beginnings (``heads``) and ends (``tails``) occurs, by their number of words."""
    first = shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("_first"), "heads")
    last = shorter.select(F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("_last"), "tails")
    # Packed files look small enough to broadcast, but their rows, and the copies that join_hot makes, are not.
    pairs = join_hot(join_hot(frequent.select(F.inline("pairs")), first.hint("merge"), "left", "id"), last.hint("merge"), "right", "id")
    return materialize(pairs.select(
        "id", "left", "right", "lang", F.concat_ws(" ", "_first", "_last").alias("phrase"), "a",
        F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails")), "phrases")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[list[DataFrame], DataFrame]:
    """Phrases of 1 to ``longest`` words with at least ``least`` occurrences, one table for each length,
    and the number of words of each language."""
    relation = materialize(number_words(docs), "occurrences")
    words = relation.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts"))).select(
        "block", (F.col("block") + F.col("pos")).alias("ref"), "lang", F.col("col.words").alias("phrase"), F.col("col.counts").alias("n"))
    frequent = frequent_groups(words, ["lang", "phrase"], least)
    levels = [frequent.where("ref = id").select("id", "lang", "phrase", "a", F.array("a").alias("heads"), F.array("a").alias("tails"))]
    totals = relation.groupBy("lang").agg(F.sum("n_words").alias("n"))
    # a slice of all pairs is counted at once, so their number grows with the words
    slices = LEAST_SLICES + (relation.agg(F.sum("n_words")).head()[0] or 0) // SLICE_PAIRS
    frequent = frequent.groupBy("block").agg(F.collect_list(F.struct((F.col("ref") - F.col("block")).alias("number"), "id")).alias("_kept")).select(
        "block", F.col("_kept.number").alias("numbers"), F.col("_kept.id").alias("ids"))
    for length in range(2, longest + 1):
        relation = keep_frequent(relation, frequent, slices if length > 2 else 0)
        frequent = frequent_pairs(count_pairs(relation, slices), least)
        levels.append(_longer_phrases(frequent, levels[-1]))
    return levels, totals


# The cut with the lowest score, then the one with the fewest words before it.
WEAKEST_CUT = """array_min(transform(sequence(1, size(heads) - 1), k -> named_struct(
    'score', 1000BD * a * n div (CAST(heads[k - 1] AS DECIMAL(19)) * tails[size(heads) - k - 1]),
    'k', k, 'l', heads[k - 1], 'r', tails[size(heads) - k - 1])))"""


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, covered: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    ``docs`` has lang and text; a null lang counts as ``und``, null and empty texts have no words,
    and each repeated row counts. Letters A-Z are lower-cased. Pieces end at ``.,;:!?`` and line
    ends, words at spaces and tabs. A phrase of 2 to ``longest`` words with ``a >= least`` occurrences
    is cut in two at its weakest place; with parts that occur l and r times among n words it
    scores floor(1000 a n / (l r)). Phrases that stand inside a longer frequent phrase in at least
    ``covered`` percent of their occurrences are left out. Equal scores are ordered by ``a``, then by
    the phrase.
    """
    levels, totals = frequent_phrases(docs, least, longest)
    found = []
    # A phrase in a longer one is also in one with one word more, which occurs at least as often.
    for phrases, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            around = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("_around")).groupBy("id").agg(F.max("_around").alias("_around"))
            phrases = phrases.join(around.hint("merge"), "id", "left").where(
                F.col("_around").isNull() | (F.col("_around") * 100 < F.col("a") * covered))
        found.append(phrases.select("lang", "phrase", "a", "heads", "tails"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    scored = join_hot(every, totals, "lang", "phrase").withColumn("cut", F.expr(WEAKEST_CUT)).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("_part"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # first within parts of a language, so that no task orders all its phrases
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def report_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of each language of the ``documents`` table."""
    return mine_collocations(read_table(spark, root, "documents"))
