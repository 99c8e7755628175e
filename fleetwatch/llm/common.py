"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

SLICE_ROWS = 500  # rows that Python turns into its own objects at a time


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local one where it is unset (one-machine use)."""
    try:
        path = spark.conf.get("spark.checkpoint.dir", None)
    except PySparkException:
        path = None
    return path or tempfile.mkdtemp(prefix="fleetwatch-shared-")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's files in the shared folder; never used before."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared table and read it back: later steps start from stored
    rows, so a lost executor costs one task and not the whole history."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, none empty. Whole texts are large, so Python holds
    only those of one slice, and what it makes of them, at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_rows(df: DataFrame, make: Callable[[], Callable[..., dict]], schema: str) -> DataFrame:
    """Run Python over the rows of ``df``, one slice of an Arrow batch at a time.

    ``make()`` is called once per task and returns a function that takes one list per column
    of ``df`` and returns one list or array per column of ``schema``.
    """
    out = to_arrow_schema(_struct(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in slices(batches):
            work = work or make()
            made = work(*(c.to_pylist() for c in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in out], schema=out)
        # the worker process waits for later tasks, and would hold the freed buffers meanwhile
        batch = made = None
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def _struct(schema: str) -> StructType:
    return StructType([f for f in _parse_datatype_string(schema)])


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, for a binary column."""
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), dtype)


def pack_numbers(values: np.ndarray) -> bytes:
    """Whole numbers of 64 bits, packed: lowest bytes first and then the higher ones, which are mostly equal."""
    return pack(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(unpack(packed, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """As ``pack_numbers``, by differences of neighbours: smaller where values are mostly in order."""
    return pack_numbers(np.diff(values.astype(np.int64), prepend=np.int64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(packed))


def label_fold(doc_id, parts: int):
    """crc32 of the decimal id modulo ``parts``: which part of the labelled rows a document is in."""
    return F.crc32(F.encode(doc_id.cast("string"), "utf-8")) % parts


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows chosen by a hash of ``key`` (all of them where there are fewer)."""
    count = rows.count()
    if count <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(limit / count * (1 << 30)))


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, text, label) of about ``limit`` labelled documents, to fit a model on.

    Ids whose label rows disagree, and null ids or labels, are left out. The sampled ids are
    few by construction, so they travel to the documents and no text is shuffled.
    """
    agreed = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id")
              .agg(F.min(label).alias("label"), F.max(label).alias("_other"))
              .where("label = _other").select("doc_id", F.col("label").cast("int").alias("label")))
    chosen = bounded_sample(agreed, "doc_id", limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def rows_with_ids(rows: DataFrame, ids: DataFrame, key: str, bits: int = 1 << 23) -> DataFrame:
    """The ``rows`` whose ``key`` is in the table ``ids``, which may have any size.

    Before the exact join, a bitmap of hashed ids drops most other rows where they are read, so
    their texts are not exchanged. It has at most ``bits`` / 64 rows, whatever the number of ids.
    """
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    hashed = lambda df: df.withColumn("_word", F.floor(place / 64)).withColumn("_bit", F.expr("shiftleft(1L, CAST(_place % 64 AS INT))"))
    bitmap = hashed(ids.select(key).withColumn("_place", place)).groupBy("_word").agg(F.bit_or("_bit").alias("_mask"))
    likely = hashed(rows.withColumn("_place", place)).join(F.broadcast(bitmap), "_word").where(
        F.col("_mask").bitwiseAND(F.col("_bit")) != 0).select(*rows.columns)
    return likely.join(ids.select(key).hint("merge"), key, "left_semi")


def join_hot(rows: DataFrame, small: DataFrame, key: str, spread: str, how: str = "inner", salts: int = 16) -> DataFrame:
    """Join ``rows``, where one ``key`` may hold a large share, with ``small``, where it is unique.
    Rows of a key are dealt over ``salts`` tasks by the column ``spread``; ``small`` goes to each."""
    salted = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int")).join(
        salted, [key, "_salt"], how).drop("_salt")


def spread_labels(members: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node reaches through shared groups.

    ``members`` is a stored table of (grp, node) rows. Each round takes the smallest label of a
    group, hands it to the group's nodes, and then follows each label to that node's own label,
    so the reach doubles. Rounds end when nothing changes.
    """
    labels = materialize(members.select("node").distinct().withColumn("label", F.col("node")), "labels")
    while True:
        lowest = members.join(labels, "node").groupBy("grp").agg(F.min("label").alias("low"))
        reached = join_hot(members, lowest, "grp", "node").groupBy("node").agg(F.min("low").alias("low"))
        step = materialize(labels.join(reached, "node").select(
            "node", F.least("label", "low").alias("low"), "label"), "labels")
        if step.where("low < label").isEmpty():
            return labels
        further = step.select(F.col("node").alias("low"), F.col("low").alias("label"))
        labels = materialize(join_hot(step.select("node", "low"), further, "low", "node").select("node", "label"), "labels")
