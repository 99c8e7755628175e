"""Order MinHash fingerprints: likeness that falls with edit distance, not only with shared words.

Plain MinHash compares sets, so a text and its shuffled copy look the same. Here the k-mers
(runs of words) of a text are numbered by occurrence, the smallest few by hash are taken in
each part of the hash space, put back into text order, and hashed as a tuple: two texts agree
on a part only if they share those k-mers in the same order. Everything is one column
expression over Spark's array functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_BITS = 5  # 2^5 tuples per fingerprint
TUPLE = 2  # k-mers per tuple
POSITION_BITS = 31


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def _key(packed: Column) -> Column:
    """The 32-bit hash of a k-mer packed as (hash, position)."""
    return F.shiftright(packed, POSITION_BITS)


def _pack(hashed: Column, position: Column) -> Column:
    return F.shiftleft(hashed.bitwiseAND(F.lit(0xFFFFFFFF)), POSITION_BITS).bitwiseOR(position.cast("long"))


def _number_occurrences(ordered: Column) -> Column:
    """Give the second and later occurrences of a k-mer hashes of their own. ``ordered`` is sorted,
    so equal k-mers are neighbours in text order; each run of them is walked once."""
    again = lambda x, i: (i > 0) & (_key(F.get(ordered, i - 1)) == _key(x))

    def renumber(repeats: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(repeats) - 1)
        starts = F.filter(places, lambda i: (i == 0) | (_key(F.get(repeats, i - 1)) != _key(F.get(repeats, i))))
        return _let(starts, lambda begin: F.flatten(F.transform(begin, lambda s, j: F.transform(
            F.sequence(s, F.coalesce(F.get(begin, j + 1), F.size(repeats)) - 1),
            lambda i: _pack(F.xxhash64(_key(F.get(repeats, i)), i - s + 1), F.get(repeats, i).bitwiseAND(F.lit((1 << POSITION_BITS) - 1)))))))

    return _let(F.filter(ordered, again), lambda repeats: F.when(F.size(repeats) == 0, ordered).otherwise(
        F.sort_array(F.concat(F.filter(ordered, lambda x, i: ~again(x, i)), renumber(repeats)))))


def fingerprint(text: Column, k: int = 2) -> Column:
    """Fingerprint of a text as a string of hexadecimal tuple hashes joined by spaces.

    Equal texts have equal fingerprints. A text with fewer than ``k`` words is one k-mer; a
    null text or one without words has the fingerprint "". Parts of the hash space without a
    k-mer, as in short texts, have no tuple.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    part = lambda packed: F.shiftright(packed, 63 - PART_BITS)

    def kmers(w: Column) -> Column:
        packed = F.transform(w, lambda x, i: _pack(F.xxhash64(x, *[F.get(w, i + j) for j in range(1, k)]), i))
        return F.sort_array(F.when(F.size(w) < k, packed).otherwise(F.slice(packed, 1, F.greatest(F.size(w) - (k - 1), F.lit(1)))))

    def tuples(smallest: Column) -> Column:
        # (part, position, rest of the hash) sorts each part's k-mers back into text order
        low = POSITION_BITS + 32 - PART_BITS
        rest = 63 - PART_BITS - POSITION_BITS
        turned = F.sort_array(F.transform(smallest, lambda x: F.shiftleft(part(x), low).bitwiseOR(
            F.shiftleft(x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)), rest)).bitwiseOR(
            _key(x).bitwiseAND(F.lit((1 << rest) - 1)))))
        text_part = lambda x: F.shiftright(x, low)
        content = lambda x: F.coalesce(x.bitwiseAND(F.lit((1 << rest) - 1)), F.lit(-1))
        return _let(turned, lambda t: F.filter(F.transform(t, lambda x, i: F.when(
            (i == 0) | (text_part(F.get(t, i - 1)) != text_part(x)),
            F.right(F.hex(F.xxhash64(text_part(x), content(x), *[
                F.when(text_part(F.get(t, i + j)) == text_part(x), content(F.get(t, i + j))).otherwise(F.lit(-1))
                for j in range(1, TUPLE)])), F.lit(8)))), lambda h: h.isNotNull()))

    least = lambda ordered: F.filter(ordered, lambda x, i: (i < TUPLE) | (part(F.get(ordered, i - TUPLE)) != part(x)))
    return _let(words, lambda w: F.when(F.size(w) == 0, F.lit("")).otherwise(
        _let(kmers(w), lambda s: _let(_number_occurrences(s), lambda n: _let(least(n), lambda m: F.concat_ws(" ", tuples(m)))))))


def likeness(a: Column, b: Column) -> Column:
    """Share of tuples that two fingerprints have in common, 0 to 1; equal fingerprints give 1."""
    x, y = F.split(a, " "), F.split(b, " ")
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(
        F.size(F.array_intersect(x, y)) / F.greatest(F.size(x), F.size(y)).cast("double"))
