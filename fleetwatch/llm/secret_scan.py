"""Secret scans: many rules over a corpus, sped up by a trigram inverted index.

Each rule's regular expression is turned into a Boolean query: the trigrams that any match
must hold. Every segment of documents (a few megabytes inside one task) gets an index from
trigram to the documents that hold it. A rule is tried only on documents left after its
postings are intersected; rules without a mandatory trigram read every text. The index only
ever rules out documents that cannot match, so the spans are those of a full scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as sre
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import read_table

SEGMENT_BYTES = 8 << 20
MOST_STRINGS = 64  # literal strings that one clause of a query may tell apart
SPANS = "array<struct<kind:string,start:int,end:int>>"


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of a group (0: the whole match).
    Shorter matches are dropped, and the search goes on behind them."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of widely used credentials.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]{1,12} ){0,3}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login_url", r"://[^\s:/@]{1,64}:[^\s:/@]{1,64}@"),
)


def _strings(op, arg) -> set[str] | None:
    """Every string that one element of a pattern can match, or None if they are too many."""
    if op is sre.LITERAL:
        return {chr(arg)}
    if op is sre.AT or op in (sre.ASSERT, sre.ASSERT_NOT):
        return {""}
    if op is sre.IN and all(kind is sre.LITERAL for kind, _ in arg):
        return {chr(c) for _, c in arg}
    if op is sre.SUBPATTERN:
        return _joined(arg[3])
    if op is sre.BRANCH:
        found = [_joined(branch) for branch in arg[1]]
        return None if None in found else set().union(*found)
    if op in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT) and arg[1] <= 3:
        once, out, run = _joined(arg[2]), set(), {""}
        for times in range(arg[1] + 1):
            if times >= arg[0]:
                out |= run
            run = None if once is None else {a + b for a in run for b in once}
            if run is None or len(run) > MOST_STRINGS:
                return None
        return out
    return None


def _joined(nodes) -> set[str] | None:
    out = {""}
    for op, arg in nodes:
        part = _strings(op, arg)
        if part is None or len(part) * len(out) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in part}
    return out


def _clauses(nodes) -> Iterator[set[str]]:
    """Sets of strings; any match holds at least one string of each set."""
    run = {""}
    for op, arg in nodes:
        part = _strings(op, arg)
        if part is not None and len(part) * len(run) <= MOST_STRINGS:
            run = {a + b for a in run for b in part}
            continue
        yield run
        run = part if part is not None and len(part) <= MOST_STRINGS else {""}
        if part is None and op is sre.SUBPATTERN:
            yield from _clauses(arg[3])
        elif part is None and op in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT) and arg[0]:
            yield from _clauses(arg[2])
    yield run


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """The Boolean query of a pattern: for each inner list, a match's text holds all trigrams
    of at least one set. Letters A-Z count as lower case. An empty query asks for nothing."""
    query = []
    for strings in _clauses(_parser.parse(pattern, re.ASCII)):
        folded = {s.encode("utf-8", "surrogatepass").lower() for s in strings}
        if min(map(len, folded)) >= 3:
            shortest = [s for s in folded if not any(t != s and t in s for t in folded)]
            query.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(shortest)])
    return query


class SegmentIndex:
    """Which trigrams of ``wanted`` each document of a segment holds, as one bitmap of documents
    for each trigram."""

    FOLD = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint32)

    def __init__(self, wanted: list[bytes]):
        self.rows = {gram: i for i, gram in enumerate(wanted)}
        self.row_of = np.zeros(1 << 24, np.uint16)  # 0: nobody asks for this trigram
        for gram, i in self.rows.items():
            self.row_of[int.from_bytes(gram, "big")] = i + 1

    def post(self, raw: np.ndarray, starts: np.ndarray) -> None:
        """Index the texts ``raw[starts[i]:starts[i + 1]]``."""
        self.postings = np.zeros((len(self.rows), len(starts) - 1), bool)
        if len(raw) < 3:
            return
        low = self.FOLD[raw]
        row = self.row_of[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
        at = np.flatnonzero(row)
        document = np.searchsorted(starts, at, "right") - 1
        inside = at + 2 < starts[document + 1]
        self.postings[row[at[inside]] - 1, document[inside]] = True

    def candidates(self, query: list[list[frozenset[bytes]]]) -> np.ndarray:
        """Whether each document may match a pattern with this query."""
        out = np.ones(self.postings.shape[1], bool)
        for clause in query:
            out &= np.logical_or.reduce([
                np.logical_and.reduce(self.postings[[self.rows[g] for g in grams]]) for grams in clause])
        return out


def _segments(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about SEGMENT_BYTES: first, end, their bytes and starts."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(starts, starts[first] + SEGMENT_BYTES, "right")) - 1)
        yield first, end, raw[starts[first]:starts[end]], starts[first:end + 1] - starts[first]
        first = end


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES) -> DataFrame:
    """(doc_id, secrets) of every row of ``docs``: spans as (kind, start, end), by start and then by the
    order of ``rules``. Places are code points, ends are exclusive.

    Matches of a rule are leftmost and do not overlap; those of different rules may. Null and
    empty texts have no spans. Repeated rows and ids each keep their own row; other columns
    are ignored.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = sorted({gram for query in queries for clause in query for grams in clause for gram in grams})
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, secrets {SPANS}"
    out = to_arrow_schema(rows.select("doc_id", F.lit(None).cast(SPANS).alias("secrets")).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, patterns = SegmentIndex(wanted), [rule.compiled() for rule in rules]
        for batch in batches:
            found = [[] for _ in range(batch.num_rows)]
            for first, end, raw, starts in _segments(batch.column(1)):
                index.post(raw, starts)
                texts = batch.column(1).slice(first, end - first).to_pylist()
                for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                    for i in np.flatnonzero(index.candidates(query)).tolist():
                        found[first + i] += [(m.start(), order, m.end()) for m in pattern.finditer(texts[i])
                                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
            spans = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(x)] if x else [] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, out.field(1).type)], schema=out)

    return rows.mapInArrow(run, schema)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda m: F.concat_ws(
        ":", m["kind"], m["start"].cast("string"), m["end"].cast("string"))))


def report_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Count and place the secrets of every document."""
    found = scan_secrets(read_table(spark, root, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    return found.select(
        "doc_id", *[F.size(F.filter("secrets", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(F.filter("secrets", lambda m: m["kind"].isin(kinds))), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"))
