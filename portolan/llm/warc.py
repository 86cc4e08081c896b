"""WARC archives as chunked record tables.

A payload is cut into chunks, and each chunk is one WARC record: the first a
``response``, the rest its ``continuation`` records with segment numbers, as
the format provides for long payloads. Each chunk carries the SHA-256 of the
payload up to its end, so a reader checks a long payload step by step and
never holds it whole.

Records are text separated by ``DELIMITER``. The writer ends a chunk early
where the payload itself contains that text, so Spark can split and read the
archives in parallel without misreading a payload.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.common import map_batches, slices, type_of
from portolan.operators.relational import broadcast_if_bounded
from portolan.sources.files import scratch_folder

CHUNK_BYTES = 1 << 16
#: Shorter payloads are always stored in full.
REVISIT_BYTES = 100
#: Records in one archive file; each file is compressed as a whole.
FILE_RECORDS = 20_000
#: Records that a task holds at a time while it writes, beside the payload they are cut from.
BATCH_BYTES = 1 << 20

DELIMITER = "WARC/1.1\r\nWARC-Type: "
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunks(payload: memoryview, size: int = CHUNK_BYTES) -> Iterator[tuple[memoryview, str]]:
    """Views of consecutive parts of ``payload``, each with the digest of everything up to its end.

    No part is longer than ``size`` or holds ``DELIMITER``. An empty payload is one empty part.
    """
    running, at = hashlib.sha256(), 0
    cuts = [m.start() + 4 for m in re.finditer(re.escape(DELIMITER.encode()), payload)]
    while True:
        cuts = [c for c in cuts if c > at]
        end = min([at + size, len(payload), *cuts[:1]])
        running.update(payload[at:end])
        yield payload[at:end], running.hexdigest()
        at = end
        if at >= len(payload):
            return


def _record(kind: str, headers: list[tuple[str, object]], block: list[bytes | memoryview]) -> bytes:
    """One WARC record without the last of the two line ends that follow it."""
    lines = [f"{name}: {value}\r\n" for name, value in headers if value is not None]
    size = sum(len(b) for b in block)
    return b"".join([f"{DELIMITER}{kind}\r\n{''.join(lines)}Content-Length: {size}\r\n\r\n".encode(), *block, b"\r\n"])


def records_of(page_id, url: str | None, payload: memoryview, refers_to, date: str,
               chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """The WARC records that hold one page; one without an id gets a random record name."""
    group = uuid4()
    name = f"urn:uuid:{group}" if page_id is None else f"urn:page:{quote(str(page_id), safe='')}"
    target = None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    common = [("WARC-Date", date), ("WARC-Target-URI", target)]
    if refers_to is not None:
        yield _record("revisit", [
            ("WARC-Record-ID", f"<{name}>"), *common, ("WARC-Profile", _REVISIT),
            ("WARC-Refers-To", f"<urn:page:{quote(str(refers_to), safe='')}>"),
            ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
            ("Content-Type", "application/http; msgtype=response")], [http])
        return
    parts = list(chunks(payload, chunk_bytes))
    for number, (data, so_far) in enumerate(parts, 1):
        first, last = number == 1, number == len(parts)
        yield _record("response" if first else "continuation", [
            ("WARC-Record-ID", f"<{name}>" if first else f"<{name}:{number}>"), *common,
            ("WARC-Payload-Digest", f"sha256:{parts[-1][1]}" if first else None),
            ("WARC-Segment-Number", number if len(parts) > 1 else None),
            ("WARC-Segment-Origin-ID", None if first else f"<{name}>"),
            ("WARC-Segment-Total-Length", len(payload) + len(http) if last and not first else None),
            ("X-Segment-Group", group if len(parts) > 1 else None),
            ("X-Digest-So-Far", f"sha256:{so_far}"),
            ("Content-Type", "application/http; msgtype=response" if first else None)],
            [http, data] if first else [data])


def assign_records(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``(page_id, text_hash, refers_to)`` for the pages whose payload another page already holds.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id stays in full and the others refer to it.
    """
    payload = F.encode("html", "UTF-8")
    digests = pages.where(F.octet_length(payload) >= revisit_bytes).select(
        "page_id", F.xxhash64("html").alias("text_hash"), F.sha2(payload, 256).alias("digest"))
    first = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").drop("copies"))
    return digests.join(first, "digest").where(F.col("page_id") != F.col("refers_to")).select(
        "page_id", "text_hash", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES,
                   revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as compressed WARC files in the new folder ``path``.

    A NULL ``html`` is an empty payload. A page without an id is stored in full.
    Rows that repeat an id are stored one by one, each with its own payload.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    repeats = broadcast_if_bounded(assign_records(pages, revisit_bytes))
    full = pages.select("page_id", "url", "html", F.xxhash64("html").alias("text_hash")).join(
        repeats, ["page_id", "text_hash"], "left").select(
        "page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"), "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "payload"):
            rows = zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(), batch["payload"],
                       batch["refers_to"].to_pylist())
            for part in bounded(record for page_id, url, payload, refers_to in rows for record in
                                records_of(page_id, url, memoryview(payload.as_buffer()), refers_to, date, chunk_bytes)):
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary())], names=["record"])

    (full.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def bounded(records: Iterable[bytes], most: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """Lists of consecutive records, each ended by the record that brings it to ``most`` bytes."""
    part, size = [], 0
    for record in records:
        part.append(record)
        size += len(record)
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def parse_record(value: bytes) -> dict:
    """A record, without its leading ``DELIMITER``, as a row of the chunk table."""
    head, _, rest = value.partition(b"\r\n\r\n")
    kind, *lines = head.decode().split("\r\n")
    field = dict(line.split(": ", 1) for line in lines)
    size = int(field["Content-Length"])
    if len(rest) < size:
        raise ValueError(f"{field['WARC-Record-ID']} holds {len(rest)} of {size} bytes")
    data, total = rest[:size], None
    if kind != "continuation":
        http, _, data = data.partition(b"\r\n\r\n")
        total = int(http.rpartition(b" ")[2])

    def page(name: str) -> str | None:
        value = field.get(name, "")
        return unquote(value.removeprefix("<urn:page:").removesuffix(">")) if value.startswith("<urn:page:") else None

    number = int(field.get("WARC-Segment-Number", 1))
    name = "WARC-Segment-Origin-ID" if kind == "continuation" else "WARC-Record-ID"
    return {"page": page(name), "segments": field.get("X-Segment-Group"), "kind": kind, "chunk": number,
            "last": "WARC-Segment-Number" not in field or "WARC-Segment-Total-Length" in field, "data": data,
            "total": total, "refers_to": page("WARC-Refers-To"), "so_far": field.get("X-Digest-So-Far"),
            "digest": field.get("WARC-Payload-Digest")}


_CHUNK_TABLE = ("page string, segments string, kind string, chunk int, last boolean, data binary, total bigint, refers_to string, "
                "so_far string, digest string")


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives under ``path`` as a table with one row per page and chunk number."""
    def make():
        def work(batch: pa.RecordBatch) -> list:
            rows = [parse_record(v) for v in batch["value"].to_pylist()]
            return [[r[name.split()[0]] for r in rows] for name in _CHUNK_TABLE.split(", ")]
        return work

    lines = spark.read.text(path, lineSep=DELIMITER).where("value != ''").select(F.col("value").cast("binary"))
    return map_batches(lines, _CHUNK_TABLE, make, text="value")


def check_payloads(chunk_rows: DataFrame, id_type: str = "bigint") -> DataFrame:
    """One row per page, after its chunks were read in order against their digests.

    Chunks are sorted by payload and number, and only the running digest is kept
    from one to the next. A missing chunk or a digest that differs is an error.
    """
    def make():
        state = {"sum": hashlib.sha256(), "size": 0, "next": 1, "first": None}

        def work(batch: pa.RecordBatch) -> list:
            done = []
            for r in batch.to_pylist():
                if r["chunk"] == 1:
                    state.update(sum=hashlib.sha256(), size=0, next=1, first=r)
                first = state["first"]
                if first is None or r["chunk"] != state["next"] or r["segments"] != first["segments"]:
                    raise ValueError(f"page {r['page']}: chunk {r['chunk']} does not follow the one before")
                state["sum"].update(r["data"])
                state["size"] += len(r["data"])
                state["next"] += 1
                found = f"sha256:{state['sum'].hexdigest()}"
                if r["kind"] != "revisit" and (found != r["so_far"] or r["last"] and (found, state["size"]) != (
                        first["digest"], first["total"])):
                    raise ValueError(f"page {r['page']}: chunk {r['chunk']} does not match its digest")
                if r["last"]:
                    done.append(first)
            return [[r["page"] for r in done], [r["total"] for r in done],
                    [r["digest"].removeprefix("sha256:") for r in done], [r["kind"] for r in done],
                    [r["refers_to"] for r in done]]
        return work

    schema = "page string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
    whole, cut = F.col("last") & (F.col("chunk") == 1), ["segments", "chunk"]
    # Payloads of one chunk are checked where they are read; only longer ones move.
    rows = map_batches(chunk_rows.where(whole), schema, make).unionByName(
        map_batches(chunk_rows.where(~whole).repartition("segments").sortWithinPartitions(*cut), schema, make))
    return rows.select(F.col("page").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast(id_type).alias("refers_to"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives in the shared folder, read them back and report every page as read."""
    path = scratch_folder(pages.sparkSession, "archives")
    write_archives(pages, path)
    return check_payloads(read_chunks(pages.sparkSession, path), type_of(pages, "page_id"))
