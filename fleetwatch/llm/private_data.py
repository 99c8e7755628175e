"""Personal data: fixed formats, and identifiers found by the contexts that known ones stand in.

Base spans come from the formats of e-mail addresses, IP addresses, card and phone numbers.
From there extraction bootstraps itself. Known entities (the base spans and keys of fixed
lengths) vote for the contexts they stand in, and contexts vote for the other values that stand
there. Values that trusted contexts agree on count as known from then on and vote for further
contexts, until nothing new is found. They are reported as further spans, wherever they stand.
All of it is DataFrame and SQL work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .common import materialize

# A match may start where the last one ended or where its first run of signs starts. Without
# that guard and the possessive quantifiers (++), long runs of signs would be tried again from
# each of their places.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"  # words with a digit
KEY = r"^(?:[0-9a-f]{32}|[0-9a-f]{40})$"  # known entities of kind "key": digests of the usual lengths
LEAST_LENGTH = 6  # of a value found by its context
SPAN = "struct<s:int,e:int,v:string>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches as (start, end, value), in code points. Splitting at the same pattern gives
    the text between them, so the lengths of both add up to the places."""
    empty = F.array().cast(f"array<{SPAN}>")

    def place(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), lambda p: F.length(p))
        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

        def step(done: Column, pair: Column) -> Column:
            s = done["at"] + pair["gap"]
            e = s + F.length(pair["value"])
            return F.struct(e.alias("at"), F.concat(done["spans"], F.array(F.struct(
                s.alias("s"), e.alias("e"), pair["value"].alias("v")))).alias("spans"))

        pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                           lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        return F.aggregate(pairs, start, step, lambda done: done["spans"])

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: F.when(F.size(found) == 0, empty).otherwise(place(found)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _small(part: Column) -> Column:
    """A run of digits that is at most 255, however many zeros lead it."""
    bare = F.regexp_replace(part, "^0+", "")
    return (F.length(bare) < 3) | (F.length(bare) == 3) & (bare <= "255")


VALID = {
    "email": None,
    "ip": lambda v: F.forall(F.split(v, r"\."), _small),
    "card": lambda v: _let(_digits(v), lambda d: F.when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(False)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def base_spans(text: Column, kind: str) -> Column:
    """Valid spans of one base kind; a cheap look at the text spares most of them the search."""
    hint = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}.get(kind, text.rlike("[0-9]"))
    found = matches(text, KINDS[kind])
    if VALID[kind]:
        found = F.filter(found, lambda m: VALID[kind](m["v"]))
    return F.when(hint, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_base(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, one array of spans per kind, candidates) of every row; null texts count
    as empty. Candidates are words with a digit: value, known kind, place, the words before it and
    its shape."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.select("doc_id", "text", *[base_spans(F.col("text"), k).alias(k) for k in KINDS])

    def candidate(m: Column) -> Column:
        lead = F.length(F.regexp_extract(m["v"], r"^[^\p{L}0-9+]*", 0))
        value = F.regexp_extract(m["v"], r"^[^\p{L}0-9+]*+(.*?)[^\p{L}0-9]*$", 1)
        start = m["s"] + lead
        end = start + F.length(value)
        known = F.coalesce(*[F.when(F.exists(k, lambda b: (b["s"] < end) & (b["e"] > start)), k) for k in KINDS],
                           F.when(value.rlike(KEY), "key"))
        left = F.lower(F.substring(F.col("text"), F.greatest(m["s"] - 39, F.lit(1)), F.least(m["s"], F.lit(40))))
        words = F.regexp_extract(left, r"(\S+\s+\S+)\s*$", 1)
        shape = F.when(value.rlike("^[0-9]+$"), "digits").when(value.rlike("^[0-9a-fA-F]+$"), "hex").otherwise("mixed")
        return F.struct(start.alias("s"), end.alias("e"), value.alias("v"), known.alias("kind"),
                        F.regexp_replace(words, r"[^\p{L}0-9=:\s]", "").alias("words"), shape.alias("shape"))

    found = F.when(F.col("text").rlike("[0-9]"), F.filter(
        F.transform(matches(F.col("text"), CANDIDATE), candidate), lambda c: F.length(c["v"]) >= LEAST_LENGTH))
    return rows.select("doc_id", F.xxhash64("text").alias("text_hash"), *KINDS, found.alias("candidates"))


def learn_values(found: DataFrame, rounds: int = 3, confidence: float = 0.8, least_values: int = 3) -> DataFrame:
    """(value, kind) of unknown values that trusted contexts agree on.

    A value stands in two contexts: the words before it, and these words together with its shape.
    So values of a new shape are found after words that known ones follow, and words that many
    kinds of values follow can still be telling for one shape. The graph has an edge for each
    distinct pair of context and value.

    Known values have belief 1 in their kind. In each round a context's trust in a kind is the
    summed belief of its values over their number plus one, and the belief in an unknown value is
    the trust of its best context. The rounds of a pass are few, as unknown values hand a context's
    own trust back to it: without an end, a few known values would vouch for any number of others.
    Values that reach ``confidence`` are known in the next pass, and passes end when no value is
    new. A context needs at least ``least_values`` distinct values, so that one known value does
    not vouch for its neighbours.
    """
    # "|" is never part of the words; without any words, only the shape can tell
    contexts = F.array_compact(F.array(F.concat_ws("|", "c.words", "c.shape"), F.when(F.trim("c.words") != "", F.col("c.words"))))
    edges = materialize(
        found.select(F.explode("candidates").alias("c")).select(F.explode(contexts).alias("context"), F.col("c.v").alias("value"), "c.kind")
        .groupBy("context", "value").agg(F.max("kind").alias("kind")), "context-graph")
    sizes = edges.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= least_values)
    edges = materialize(edges.join(sizes, "context"), "context-graph")
    known = materialize(edges.where("kind is not null").select(
        "value", "kind", F.lit(1.0).alias("belief"), F.lit(False).alias("learned")).distinct(), "beliefs")
    while True:
        beliefs = seeds = known.drop("learned")
        for _ in range(rounds):
            trust = (edges.drop("kind").join(beliefs, "value").groupBy("context", "kind")
                     .agg((F.sum("belief") / (F.first("n") + 1)).alias("trust")).where(F.col("trust") > 0.1))
            voted = (edges.where("kind is null").drop("kind").join(trust, "context").groupBy("value", "kind")
                     .agg(F.max("trust").alias("belief")).join(seeds.select("value"), "value", "left_anti"))
            beliefs = materialize(seeds.unionByName(voted), "beliefs")
        new = (beliefs.join(seeds.select("value"), "value", "left_anti").groupBy("value")
               .agg(F.max_by("kind", F.struct("belief", "kind")).alias("kind"), F.max("belief").alias("belief"))
               .where(F.col("belief") >= confidence).select("value", "kind", F.lit(1.0).alias("belief"), F.lit(True).alias("learned")))
        new = materialize(new, "beliefs")
        if new.isEmpty():
            return known.where("learned").select("value", "kind")
        known = materialize(known.unionByName(new), "beliefs")


def find_private_data(docs: DataFrame, **learning: float) -> DataFrame:
    """Spans of every row of ``docs`` (doc_id, text): the base kinds as arrays of (s, e, v), and
    ``learned``, an array of (s, e, kind) with known keys and values found by context. Places are
    code points, ends are exclusive. Rows without personal data have empty arrays; repeated
    rows each get a row, told apart from others with the same id by ``text_hash``."""
    found = materialize(find_base(docs), "personal-data")
    values = learn_values(found, **learning)
    placed = found.where(F.size("candidates") > 0).select("doc_id", "text_hash", F.explode("candidates").alias("c")).where(
        F.col("c.kind").isNull() | (F.col("c.kind") == "key")).distinct()
    new = (placed.join(values, F.col("c.v") == F.col("value"), "left")
           .withColumn("to", F.coalesce("c.kind", "kind")).where("to is not null")
           .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
           .agg(F.sort_array(F.collect_list(F.struct("c.s", "c.e", F.col("to").alias("kind")))).alias("learned")))
    return found.join(new, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        "doc_id", "text_hash", *KINDS, F.coalesce("learned", F.array().cast("array<struct<s:int,e:int,kind:string>>")).alias("learned"))


def all_spans(with_learned: bool = True) -> Column:
    """Spans of a row of ``find_private_data`` as (kind, s, e), by kind and then place: the base
    kinds in their order, each with the spans learned for it, then keys."""
    as_span = lambda kind: lambda m: F.struct(kind(m).alias("kind"), m["s"].alias("s"), m["e"].alias("e"))
    learned = lambda wanted: F.transform(F.filter("learned", lambda m: wanted(m["kind"])), as_span(lambda m: m["kind"]))
    base = {k: F.transform(k, as_span(lambda m, k=k: F.lit(k))) for k in KINDS}
    if not with_learned:
        return F.concat(*base.values())
    kinds = [F.array_sort(F.concat(spans, learned(lambda kind, k=k: kind == k))) for k, spans in base.items()]
    return F.concat(*kinds, F.array_sort(learned(lambda kind: ~kind.isin(*KINDS))))


def report_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Count and place the personal data of every document."""
    found = find_private_data(read_table(spark, root, "documents"))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["s"].cast("string"), m["e"].cast("string"))))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(written(all_spans(False)), 256).alias("base_sha256"), written(all_spans()).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of its texts replaced by its kind in angle brackets; where spans
    overlap, the one that starts first counts. Other columns and texts without spans stay as
    they are."""
    spans = find_private_data(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"),
        F.sort_array(F.transform(all_spans(), lambda m: F.struct(m["s"].alias("s"), m["e"].alias("e"), m["kind"].alias("kind")))).alias("__spans"),
    ).where(F.size("__spans") > 0).dropDuplicates(["__id", "__hash"])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, m: Column) -> Column:
        kept = F.substring(F.col("text"), done["at"] + 1, m["s"] - done["at"])
        return F.when(m["s"] < done["at"], done).otherwise(F.struct(
            m["e"].alias("at"), F.concat(done["parts"], F.array(kept, F.concat(F.lit("<"), m["kind"], F.lit(">")))).alias("parts")))

    clean = F.aggregate("__spans", start, cut, lambda done: F.concat(
        F.concat_ws("", done["parts"]), F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    joined = docs.join(spans, docs.doc_id.eqNullSafe(F.col("__id")) & (F.xxhash64(docs.text) == F.col("__hash")), "left")
    return joined.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)
