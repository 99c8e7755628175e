"""Removal of passages that repeat across documents, exact to the byte.

Every position of the corpus belongs to a bucket: the positions whose next bytes are equal.
Buckets are refined by pointers: the bucket of 2n bytes at a position follows from its bucket
of n bytes and the bucket n bytes later, and each result is used again for the next length.
A bucket's name is a 64-bit hash, so documents are refined apart from each other, and only
names travel.

Few positions need their bucket compared with other documents. Each 50-byte string contains
24-byte strings, and the one with the smallest name stands for it; up to 50 neighbouring strings
with the same one are a run. In a first exchange documents learn which of these names stand in
other documents, too, and which runs stand as a whole in a smaller one. The second exchange
finds the smallest document of each single string, for runs that are still open: their name
is shared, and no smaller document has all of them. Of a passage with many copies, only the
first copy and the edges of the others get that far. Texts are dealt out in units of a few
megabytes; one exchange of them serves all steps. A unit sends each name once, with the smallest
of its documents that has it, so a name costs at most one entry for each unit however many copies
there are.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .common import pack_numbers, pack_sorted, unpack_numbers, unpack_sorted

LENGTH = 50  # bytes of a string whose repetition counts
GRAM = 24  # bytes of the strings that stand for it
UNIT_BYTES = 4 << 20  # text handled at once
NO_ID = np.iinfo(np.int64).max  # rows without an id come after all others
SENT = "part long, unit int, ids binary, lowest binary, names binary"
TOLD = "unit int, part long, flags binary"


class Unit:
    """The texts of one unit as one run of bytes, in ascending order of doc_id."""

    def __init__(self, rows: pa.Table):
        ids = [NO_ID if i is None else i for i in rows["doc_id"].to_pylist()]
        texts = [(t or "").encode("utf-8", "replace") for t in rows["text"].to_pylist()]
        order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.number = rows["unit"][0].as_py()
        self.null_id = [ids[i] == NO_ID for i in order]
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.texts = [texts[i] for i in order]
        self.size = np.array([len(t) for t in self.texts])
        self.ends = np.cumsum(self.size)
        # the places where a whole string fits into its document
        fits = np.maximum(self.size - LENGTH + 1, 0)
        self.at = np.arange(fits.sum()) + np.repeat(self.ends - self.size - np.cumsum(fits) + fits, fits)
        self.doc = np.repeat(np.arange(len(self.ids)), fits)

    def names(self) -> tuple[np.ndarray, np.ndarray]:
        """Bucket names of GRAM and of LENGTH bytes at each position of the unit."""
        name = np.frombuffer(b"".join(self.texts), np.uint8).astype(np.uint64) + np.uint64(1)
        for n in (1, 2, 4):
            name = refine(name, name, n)
        longer = refine(name, name, 8)
        gram = refine(longer, name, 16)
        name = refine(longer, longer, 16)
        return gram, refine(name, name, LENGTH - 32)

    def smallest_grams(self, gram: np.ndarray) -> np.ndarray:
        """The smallest GRAM name inside the string at each place: minima over 1, 2, 4 ... 16
        neighbours, and two of those overlap to cover the rest."""
        reach, low = LENGTH - GRAM + 1, gram
        n = 1
        while 2 * n <= reach:
            low = np.minimum(low[:-n], low[n:])
            n *= 2
        return np.minimum(low[:len(low) - (reach - n)], low[reach - n:])[self.at]


def refine(first: np.ndarray, later: np.ndarray, offset: int) -> np.ndarray:
    """Names of the buckets that ``first`` forms with ``later`` buckets ``offset`` bytes on."""
    n = max(0, len(later) - offset)
    out = (first[:n] ^ (first[:n] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + later[offset:]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def _runs(values: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Where runs of equal values within a document start."""
    return np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])]) if len(values) else np.zeros(0, np.int64)


def _distinct_grams(unit: Unit, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Run starts of the smallest grams, their distinct names, the index of each run's name, and
    whether a name stands in several documents of the unit. A gram that recurs soon enough would
    make a run of any length, so runs are divided into pieces of at most LENGTH places."""
    low = unit.smallest_grams(gram)
    starts = _runs(low, unit.doc)
    pieces = -(-np.diff(np.r_[starts, len(low)]) // LENGTH)
    starts = np.repeat(starts, pieces) + LENGTH * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    names, index = np.unique(low[starts], return_inverse=True)
    first, last = np.full(len(names), len(unit.ids)), np.full(len(names), -1)
    np.minimum.at(first, index, unit.doc[starts])
    np.maximum.at(last, index, unit.doc[starts])
    return starts, names, index, first < last


def _table(schema: list[tuple[str, pa.DataType]], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, kind) for c, (_, kind) in zip(columns, schema)], names=[n for n, _ in schema])


SENT_COLUMNS = [("part", pa.int64()), ("unit", pa.int32()), ("ids", pa.binary()), ("lowest", pa.binary()), ("names", pa.binary())]
TOLD_COLUMNS = [("unit", pa.int32()), ("part", pa.int64()), ("flags", pa.binary())]
RESULT_COLUMNS = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]


class Distinct:
    """The distinct ``names`` of a unit in order, each with the smallest id among its documents.
    ``docs`` has the document of each name, in ascending order."""

    def __init__(self, unit: Unit, names: np.ndarray, docs: np.ndarray):
        self.names, first, self.index = np.unique(names, return_index=True, return_inverse=True)
        ids = unit.ids[docs]
        self.lowest = ids[first]
        self.later = ids > self.lowest[self.index]  # a smaller document of the unit has the name

    def in_smaller(self, elsewhere: np.ndarray) -> np.ndarray:
        """Which of the names given stand in a smaller document, here or as other units say of ``self.names``."""
        return self.later | elsewhere[self.index]


def _cuts(names: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Each part that some of the sorted ``names`` belong to, with the range of these."""
    at = np.searchsorted(names >> np.uint64(64 - bits), np.arange((1 << bits) + 1).astype(np.uint64))
    return [(p, at[p], at[p + 1]) for p in np.flatnonzero(np.diff(at)).tolist()]


def _short_rows(unit: Unit, names: np.ndarray, bits: int) -> list[tuple]:
    """Rows that carry 32 bits of each of the sorted ``names``, after those of its part: enough to rule names out."""
    short = (names >> np.uint64(32 - bits)).astype(np.uint32)
    return [(p, unit.number, None, None, pack_sorted(short[a:b])) for p, a, b in _cuts(names, bits)]


def _whole_rows(unit: Unit, found: Distinct, bits: int) -> list[tuple]:
    """Rows that carry whole names and their smallest documents to the parts that compare them."""
    out = []
    for p, a, b in _cuts(found.names, bits):
        ids, lowest = np.unique(found.lowest[a:b], return_inverse=True)
        out.append(((1 << bits) + p, unit.number, pack_sorted(ids), pack_numbers(lowest), pack_sorted(found.names[a:b])))
    return out


def _answers(told: dict[int, bytes], names: np.ndarray, bits: int, base: int) -> np.ndarray:
    """What the parts said of each of the sorted ``names``."""
    return np.concatenate([np.zeros(0, bool)] + [
        np.unpackbits(np.frombuffer(told[base + p], np.uint8), count=b - a).astype(bool) for p, a, b in _cuts(names, bits)])


def _compare(rows: pa.Table) -> pa.Table:
    """Answer each unit that sent names to this part: for short names whether another unit has them,
    for whole ones whether a smaller document does. A unit's notes to itself go back as they are."""
    part, units = rows["part"][0].as_py(), rows["unit"].to_pylist()
    if part < 0:
        return _table(TOLD_COLUMNS, [(units[0], part, rows["names"][0].as_py())])
    lists = [unpack_sorted(x) for x in rows["names"].to_pylist()]
    names, short = np.concatenate(lists), rows["ids"][0].as_py() is None
    holder = np.repeat(np.arange(len(lists)), [len(x) for x in lists]) if short else np.concatenate([
        unpack_sorted(i)[unpack_numbers(x)] for i, x in zip(rows["ids"].to_pylist(), rows["lowest"].to_pylist())])
    order = np.argsort(names, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(names[order]) != 0])
    size = np.diff(np.r_[starts, len(order)])
    first = np.repeat(np.minimum.reduceat(holder[order], starts), size)
    yes = np.empty(len(order), bool)
    if short:
        yes[order] = first != np.repeat(np.maximum.reduceat(holder[order], starts), size)
    else:
        yes[order] = holder[order] > first
    ends = np.cumsum([len(x) for x in lists])
    return _table(TOLD_COLUMNS, [(u, part, np.packbits(yes[e - len(x):e]).tobytes()) for u, e, x in zip(units, ends, lists)])


def remove_repeated(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its bytes in UTF-8 without each byte that a
    50-byte string covers which also starts in a document of smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and, if
    asked for, ``kept`` (binary). Strings are judged on the input, and never cross documents.
    Null texts count as empty. Rows with the same id do not count as smaller than each other;
    a row without an id comes after all others.
    """
    total = docs.agg(F.sum(F.octet_length("text")).alias("n")).head().n or 0
    units = int(total // UNIT_BYTES) + 1
    bits = max(1, (units // 4).bit_length())  # parts that names are divided into, as a power of two
    here = (docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(units)).cast("int").alias("unit"))
            .repartition(units, "unit"))

    runs_base = 1 << bits

    def run_names(unit: Unit, whole: np.ndarray, starts: np.ndarray) -> Distinct:
        # a run has at most LENGTH places, so its first and last string hold all of its bytes
        last = np.r_[starts[1:], len(unit.at)] - 1
        return Distinct(unit, refine(whole[unit.at[starts]] + (last - starts).astype(np.uint64), whole[unit.at[last]], 0), unit.doc[starts])

    def send_runs(rows: pa.Table) -> pa.Table:
        unit = Unit(rows)
        if not len(unit.at):
            return _table(SENT_COLUMNS, [])
        gram, whole = unit.names()
        starts, names, _, _ = _distinct_grams(unit, gram)
        return _table(SENT_COLUMNS, _short_rows(unit, names, bits) + _whole_rows(unit, run_names(unit, whole, starts), bits))

    def send_strings(rows: pa.Table, replies: pa.Table) -> pa.Table:
        if not rows.num_rows or not len((unit := Unit(rows)).at):
            return _table(SENT_COLUMNS, [])
        told = dict(zip(replies["part"].to_pylist(), replies["flags"].to_pylist()))
        gram, whole = unit.names()
        starts, names, index, shared = _distinct_grams(unit, gram)
        shared |= _answers(told, names, bits, 0)
        runs = run_names(unit, whole, starts)
        covered = runs.in_smaller(_answers(told, runs.names, bits, runs_base))
        size = np.diff(np.r_[starts, len(unit.at)])
        places = np.flatnonzero(np.repeat(shared[index] & ~covered, size))
        open_places = np.zeros(len(unit.at), bool)
        open_places[places] = True
        notes = np.packbits(np.repeat(covered, size)).tobytes() + np.packbits(open_places).tobytes()
        return _table(SENT_COLUMNS, [(-1 - unit.number, unit.number, None, None, notes)]
                      + _whole_rows(unit, Distinct(unit, whole[unit.at[places]], unit.doc[places]), bits))

    def cut(rows: pa.Table, replies: pa.Table) -> pa.Table:
        unit = Unit(rows)
        told = dict(zip(replies["part"].to_pylist(), replies["flags"].to_pylist()))
        change = np.zeros(int(unit.size.sum()) + 1, np.int32)
        if len(unit.at):
            covered, open_places = (np.unpackbits(x, count=len(unit.at)).astype(bool)
                                    for x in np.frombuffer(told[-1 - unit.number], np.uint8).reshape(2, -1))
            places = np.flatnonzero(open_places)
            if len(places):
                strings = Distinct(unit, unit.names()[1][unit.at[places]], unit.doc[places])
                covered[places] = strings.in_smaller(_answers(told, strings.names, bits, runs_base))
            begin = unit.at[covered]
            change[begin] += 1
            change[begin + LENGTH] -= 1
        gone = np.cumsum(change[:-1]) > 0
        out = []
        for i, (text, end) in enumerate(zip(unit.texts, unit.ends)):
            lost = gone[end - len(text):end]
            kept = np.frombuffer(text, np.uint8)[~lost].tobytes() if lost.any() else text
            spans = int((lost & ~np.r_[False, lost[:-1]]).sum()) if len(lost) else 0
            out.append((None if unit.null_id[i] else int(unit.ids[i]), len(text), len(text) - len(kept), spans, sha256(kept).hexdigest())
                       + ((kept,) if with_text else ()))
        return _table(RESULT_COLUMNS + [("kept", pa.binary())] * with_text, out)

    runs = here.groupBy("unit").applyInArrow(send_runs, SENT).groupBy("part").applyInArrow(_compare, TOLD)
    strings = (here.groupBy("unit").cogroup(runs.groupBy("unit")).applyInArrow(send_strings, SENT)
               .groupBy("part").applyInArrow(_compare, TOLD))
    return here.groupBy("unit").cogroup(strings.groupBy("unit")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)


def trim_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated passages from the whole ``documents`` table."""
    return remove_repeated(read_table(spark, root, "documents"))
