"""Web archives: writing captures as WARC records, reading archives, and putting the records
of each fetch back together.

A fetch leaves a request, a response (or a revisit of an earlier one) and a metadata record,
in any order and in any file. ``WARC-Concurrent-To`` names the records that belong together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
RECORD = ("record_id string, type string, concurrent_to array<string>, target_uri string, date string, "
          "refers_to string, payload_digest string, status int, block_bytes long, payload_bytes long, "
          "payload_sha1 string, payload binary")
RECORDS_PER_FILE = 3000  # keeps an archive small enough to be read as a whole


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One WARC record as text, without the last line feed, which the text writer adds."""
    lines = [F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id)]
    # a header without a value is left out; control signs would end the line early
    lines += [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x1f\x7f]", " ")) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block, F.lit("\r\n\r"))


def write_archives(captures: DataFrame, folder: str, least_revisit_bytes: int = 1000) -> None:
    """Write each row of ``captures`` (capture_id, url, date, payload text) as three records.

    Of captures with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the
    largest id is stored as response and the others as revisits of it, without the payload.
    Null payloads count as empty. Rows with the same id and payload are all responses.
    Archives are gzip files of a bounded number of records.
    """
    salts = 32  # spreads the copies of one payload over several tasks
    body = F.coalesce("payload", F.lit(""))
    rows = (captures.select("capture_id", "url", "date", body.alias("payload"))
            .withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload")))
    first = (rows.where(F.col("size") >= least_revisit_bytes).groupBy("digest")
             .agg(F.max("capture_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
             .select("digest", "first_id", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    rows = rows.withColumn("salt", F.pmod(F.hash("capture_id"), F.lit(salts))).join(first, ["digest", "salt"], "left")
    name = lambda capture, kind: F.concat(F.lit("<urn:capture:"), F.coalesce(capture.cast("string"), F.lit("")), F.lit(f":{kind}>"))
    revisit = F.coalesce(F.col("capture_id") < F.col("first_id"), F.lit(False))
    digest = F.concat(F.lit("sha1:"), "digest")
    shared = [("WARC-Target-URI", F.col("url")), ("WARC-Date", F.col("date"))]
    main, to_main = name(F.col("capture_id"), "response"), [("WARC-Concurrent-To", name(F.col("capture_id"), "response"))]
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(CRLF * 2))
    response = _record(F.when(revisit, "revisit").otherwise("response"), main, shared + [
        ("WARC-Payload-Digest", digest),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, name(F.col("first_id"), "response"))),
        ("Content-Type", F.lit("application/http;msgtype=response"))],
        F.when(revisit, head).otherwise(F.concat(head, "payload")))
    path = F.coalesce(F.regexp_extract(F.regexp_replace("url", r"\s", "%20"), r"^[a-z]+://[^/]*(/.*)$", 1), F.lit("/"))
    request = _record("request", name(F.col("capture_id"), "request"), shared + to_main + [
        ("Content-Type", F.lit("application/http;msgtype=request"))],
        F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record("metadata", name(F.col("capture_id"), "metadata"), shared + to_main + [
        ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("payload-length: "), F.col("size").cast("string"), F.lit(CRLF)))
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value")).write
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _parse(data: bytes) -> Iterator[dict]:
    """Records of one archive, cut by their stated lengths, so payloads may hold anything."""
    from hashlib import sha1

    at = 0
    while True:
        at = data.find(b"WARC/", at)
        end = data.find(b"\r\n\r\n", at)
        if at < 0 or end < 0:
            return
        headers: dict[str, list[str]] = {}
        for line in data[at:end].decode("utf-8", "replace").split(CRLF)[1:]:
            key, _, value = line.partition(":")
            headers.setdefault(key.strip().lower(), []).append(value.strip())
        one = lambda key: headers.get(key, [None])[0]
        size = int(one("content-length") or 0)
        block = data[end + 4:end + 4 + size]
        at = end + 4 + size
        kind, payload, status = one("warc-type"), block, None
        if (one("content-type") or "").startswith("application/http"):
            head, _, payload = block.partition(CRLF.encode() * 2)
            words = head.split(None, 2)
            status = int(words[1]) if kind != "request" and len(words) > 1 and words[1].isdigit() else None
        digest = one("warc-payload-digest")
        yield {"record_id": one("warc-record-id"), "type": kind, "concurrent_to": headers.get("warc-concurrent-to", []),
               "target_uri": one("warc-target-uri"), "date": one("warc-date"), "refers_to": one("warc-refers-to"),
               "payload_digest": digest and digest.partition(":")[2], "status": status, "block_bytes": size,
               "payload_bytes": len(payload), "payload_sha1": sha1(payload).hexdigest(), "payload": payload}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the WARC files in ``folder`` (gzip or plain). Without the payload,
    ``payload`` is null, while its size and SHA-1 are still taken from it."""
    from pyspark.sql.pandas.types import to_arrow_schema

    files = spark.read.format("binaryFile").load(folder).select("content")
    schema = to_arrow_schema(spark.createDataFrame([], RECORD).schema)

    def run(batches):
        for batch in batches:
            for cell in batch.column(0):
                data, rest = cell.as_py(), b""
                if data[:2] == b"\x1f\x8b":
                    parts, rest = [], data
                    while rest[:2] == b"\x1f\x8b":  # an archive may be one gzip member or one per record
                        member = zlib.decompressobj(31)
                        parts.append(member.decompress(rest))
                        rest = member.unused_data
                    data = b"".join(parts)
                rows = []
                for row in _parse(data):
                    rows.append(row if with_payload or row["type"] == "metadata" else row | {"payload": None})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id``, ``response``, ``request``, ``metadata``.

    A capture is a response or revisit record. The others join it through the identifiers in
    ``concurrent_to``, whichever side names the other; metadata may also name the capture's
    request. Where several requests or metadata records name one capture, the one with the
    largest id is taken; a missing one is null. Repeated response records each give a row.
    Records that name no capture are left out.
    """
    inner = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    is_capture = F.col("type").isin("response", "revisit")
    captures = records.where(is_capture)
    others = records.where(F.col("type").isin("request", "metadata"))
    named = captures.select(F.explode("concurrent_to").alias("other_id"), F.col("record_id").alias("capture")).distinct()
    # records that captures name carry the capture's id from here on, next to those they name themselves
    tied = (others.join(named, others.record_id == named.other_id, "left")
            .select("type", "record_id", inner.alias("record"), F.explode(F.when(
                F.col("capture").isNotNull(), F.array_union("concurrent_to", F.array("capture")))
                .otherwise(F.col("concurrent_to"))).alias("capture")))
    groups = tied.groupBy("capture").agg(
        F.max_by(F.when(F.col("type") == "request", F.col("record")), F.when(F.col("type") == "request", F.col("record_id"))).alias("request"),
        F.max_by(F.when(F.col("type") == "metadata", F.col("record")), F.when(F.col("type") == "metadata", F.col("record_id"))).alias("metadata"))
    # metadata that names the request instead of the capture: groups without a capture, keyed by a request's id
    through = groups.where("metadata is not null").select(F.col("capture").alias("request_id"), F.col("metadata").alias("_metadata"))
    joined = captures.select("record_id", inner.alias("response")).join(
        groups.withColumnRenamed("capture", "record_id"), "record_id", "left")
    return (joined.join(through, F.col("request.record_id") == F.col("request_id"), "left")
            .select("record_id", "response", "request", F.coalesce("metadata", "_metadata").alias("metadata")))
