"""Web pages written to sharded WARC files and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.llm.store import stored

# A file is closed once its compressed size passes this.
ROLL_BYTES = 1 << 28
# Page text, about, that one task writes, and page ids that set where its part begins, at most about.
SHARD_BYTES = 1 << 26
BOUND_IDS = 1 << 16

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_HEADER = "X-Page-ID"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _line(value: str) -> str:
    """A header value: characters that would end the line are percent-encoded."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member that holds a WARC record, the same bytes for the same page.

    A page that refers to another with an equal payload becomes a revisit
    record, which holds no payload.
    """
    digest = _digest(payload)
    body = b"" if refers_to is not None else payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + body
    names = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page}/{digest}')}>"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": names(page_id if refers_to is None else f"{page_id}>{refers_to}"),
        "WARC-Date": date,
        "WARC-Target-URI": _line(url) if url else None,
        PAGE_HEADER: page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "WARC-Refers-To": None if refers_to is None else names(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


MANIFEST = "written string, file string, records long, bytes long, digest string"


def _write(batches: Iterator[pa.RecordBatch], folder: str, scratch: str, date: str, roll: int) -> Iterator[pa.RecordBatch]:
    """Write the sorted records of some shards; each file gets a name made from its contents.

    Every attempt of a task writes under a name of its own, so that a lost or
    repeated attempt disturbs nothing.
    """
    store, root = _open(folder)
    out, closed, shard, files = None, [], None, 0

    def close() -> None:
        stream, written, first, digest, records, size = out
        stream.close()
        closed.append((written, f"{first}-{digest.hexdigest()[:16]}.warc.gz", records, size, digest.hexdigest()))

    store.create_dir(f"{root}/{scratch}", recursive=True)
    linked, links = None, {}  # links of the page linked; they stand before its record
    for batch in batches:
        for row in batch.to_pylist():
            page, digest = row["page_id"], row["digest"]
            if row["is_link"]:
                links = links if linked == page else {}
                linked, links[digest] = page, row["refers_to"]
                continue
            if row["shard"] != shard:
                if out is not None:
                    close()
                    out = None
                shard, files = row["shard"], 0
            refers_to = links.get(digest) if linked == page else None
            data = record(page, row["url"], (row["html"] or "").encode(), refers_to, date)
            if out is None:
                written = f"{root}/{scratch}/{uuid.uuid4().hex}"
                out = [store.open_output_stream(written, compression=None), written, f"{shard:06d}-{files:04d}", hashlib.sha256(), 0, 0]
                files += 1
            out[0].write(data)
            out[3].update(data)
            out[4] += 1
            out[5] += len(data)
            if out[5] >= roll:
                close()
                out = None
    if out is not None:
        close()
    yield pa.RecordBatch.from_pylist([dict(zip(("written", "file", "records", "bytes", "digest"), x, strict=True)) for x in closed], _MANIFEST)


_MANIFEST = pa.schema([("written", pa.string()), ("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("digest", pa.string())])


def _commit(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Move files to their final names; a repeated move finds them there."""
    store, root = _open(folder)
    for batch in batches:
        for row in batch.to_pylist():
            final = f"{root}/{row['file']}"
            if store.get_file_info(final).type == pafs.FileType.NotFound:
                store.move(row["written"], final)
        yield batch


def links_to_first(pages: DataFrame, least_bytes: int) -> DataFrame:
    """For each page whose payload stood on a page before, the first one: page_id, digest, refers_to."""
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(F.col("size") >= least_bytes)
    first = hashed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    return hashed.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def shard_bounds(pages: DataFrame) -> np.ndarray:
    """First page ids of all shards but the first, the same for the same pages.

    The ids that a hash picks stand for all others; how many it picks depends
    on the number of pages alone.
    """
    total, size = pages.agg(F.count("page_id"), F.sum(F.octet_length("html"))).first()
    shards = -(-(size or 0) // SHARD_BYTES)
    if shards < 2:
        return np.zeros(0, np.int64)
    picked = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(-(-total // BOUND_IDS))) == 0).select("page_id").distinct()
    ids = np.sort(picked.toArrow().column(0).to_numpy())
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids


def write(pages: DataFrame, folder: str, least_bytes: int = 0, roll: int = ROLL_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record for every row of ``pages`` (page_id, url, html) to a new folder.

    Records are sorted by page_id over all files, and the same pages give the
    same files, however Spark deals out the work. Of pages with equal payloads
    of at least ``least_bytes`` bytes, the one with the smallest page_id is a
    response, the others revisit it. Files are moved to their final names when
    all are written; the manifest, written last, lists those that count.

    A null html is an empty payload, a null url leaves its header out, and a
    page without a page_id is a response without that header. Rows that repeat
    a page_id and payload are responses alike. Other columns are not written.
    An empty table gives a manifest without files.
    """
    pages = pages.select("page_id", "url", "html")
    digest = F.sha1(F.coalesce("html", F.lit("")))
    links = links_to_first(pages, least_bytes)
    rows = pages.select("page_id", "url", "html", digest.alias("digest"), F.lit(None).cast("long").alias("refers_to"), F.lit(False).alias("is_link")).unionByName(
        links.withColumn("is_link", F.lit(True)), allowMissingColumns=True
    )
    bounds = shard_bounds(pages)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right"))

    # Rows without an id stand first.
    shard = F.when(F.col("page_id").isNull(), F.lit(0)).otherwise(shard_of(F.coalesce("page_id", F.lit(0))))
    ordered = (
        rows.withColumn("shard", shard)
        .repartition(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", F.desc("is_link"), "digest", "url")
    )
    scratch = f"writing-{uuid.uuid4().hex}"
    written = ordered.mapInArrow(partial(_write, folder=folder, scratch=scratch, date=date, roll=roll), MANIFEST).checkpoint()
    written.repartition("file").mapInArrow(partial(_commit, folder=folder), MANIFEST).drop("written").write.json(f"{folder}/manifest")
    store, root = _open(folder)
    if store.get_file_info(f"{root}/{scratch}").type == pafs.FileType.Directory:
        store.delete_dir(f"{root}/{scratch}")  # what attempts that failed have left


def _members(stream) -> Iterator[bytes]:
    """Records of a WARC file: the contents of one gzip member after the other."""
    left = b""
    while True:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            data = left or stream.read(1 << 20)
            if not data:
                return
            parts.append(member.decompress(data))
            left = member.unused_data
        yield b"".join(parts)


RECORDS = "file string, record_type string, record_id string, refers_to_id string, page_id long, url string, payload_digest string, payload binary"


def _read(batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    store, root = _open(folder)
    for batch in batches:
        for name in batch.column("file").to_pylist():
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for data in _members(stream):
                    head, _, rest = data.partition(b"\r\n\r\n")
                    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                    block = rest[: int(fields["Content-Length"])]
                    if f"sha1:{_digest(block)}" != fields["WARC-Block-Digest"]:
                        raise ValueError(f"{name}: record {fields['WARC-Record-ID']} is damaged")
                    kind, page = fields["WARC-Type"], fields.get(PAGE_HEADER)
                    row = {
                        "file": name,
                        "record_type": kind,
                        "record_id": fields["WARC-Record-ID"],
                        "refers_to_id": fields.get("WARC-Refers-To"),
                        "page_id": None if page is None else int(page),
                        "url": fields.get("WARC-Target-URI"),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "payload": block.partition(b"\r\n\r\n")[2] if kind == "response" else None,
                    }
                    yield pa.RecordBatch.from_pylist([row], schema)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: one row each, payload null for revisits."""
    schema = pa.schema([(f.name, {"long": pa.int64(), "binary": pa.binary()}.get(f.dataType.typeName(), pa.string())) for f in T._parse_datatype_string(RECORDS)])
    files = spark.read.schema(MANIFEST).json(f"{folder}/manifest").select("file")
    # A number of partitions, so that Spark does not join these few short rows into one task.
    return files.repartition(max(1, files.count())).mapInArrow(partial(_read, folder=folder, schema=schema), RECORDS)


def resolve(records: DataFrame) -> DataFrame:
    """Records by page, with what a revisit takes from the response that it refers to.

    What the join needs is written first: the archives are read once, and Spark
    knows how large the two sides are.
    """
    size = F.octet_length("payload").alias("payload_bytes")
    own = stored(records.select("page_id", "record_type", "record_id", "refers_to_id", "payload_digest", size), "warc_records")
    first = own.where("record_type = 'response'").groupBy(F.col("record_id").alias("first_id")).agg(
        F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("first_bytes")
    )
    return own.join(first, own["refers_to_id"] == first["first_id"], "left").select(
        "page_id",
        F.coalesce("payload_bytes", "first_bytes").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
