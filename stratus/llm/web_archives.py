"""Write web pages as WARC archives and read them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Compressed size from which a file is closed and the next one begun.
ROLL_BYTES = 256 << 20

#: Payload bytes of a shard, which one task writes.
SHARD_BYTES = 64 << 20

_MANIFEST = "file string, temporary string, records long, bytes long, sha256 string"
_RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)
_READ_BYTES = 8 << 20


def _header(lines: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, size: int, sha1: bytes, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit with the headers alone."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + (html or "").encode()
    target = re.sub(r"[\s\x00-\x1f\x7f]", lambda m: "".join(f"%{byte:02X}" for byte in m[0].encode()), url or "")
    lines = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": target or "about:blank",
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Page-Id": page_id,
        "Refers-To-Page-Id": refers_to,
    }
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # no time stamp: equal records give equal bytes
    return packer.compress(_header(lines, block)) + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, date: str, roll_bytes: int = ROLL_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one WARC record per page into ``folder`` and return the manifest of its files.

    Of pages with equal payloads the one with the largest ``page_id`` is a response
    and the others revisit it.  Records are spread over shards by equal ranges of a
    hash of page and payload and sorted by it within a shard, so equal tables give equal
    files however many executors write them, and copies of one page spread evenly.  A
    shard's files are closed once their compressed size reaches ``roll_bytes``.

    Tasks write under temporary names.  Once all have ended, files move to their final names
    and the manifest is written last: a folder without one is not complete.  A
    repeated task leaves nothing but a temporary file, and those are removed at the end.

    A null ``html`` is an empty payload; a page without id never revisits and is
    revisited only by none.  Rows that repeat the largest id are all responses.  An
    empty table gives a manifest without files.  Other columns are not archived.
    """
    spark = pages.sparkSession
    folder = folder.rstrip("/")
    staging = f"{folder}/_temporary-{uuid.uuid4().hex}"
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", "html", F.octet_length(html).cast("long").alias("size"), F.unhex(F.sha1(html)).alias("sha1"))
    shards = max(1, -(-(sized.agg(F.sum("size")).first()[0] or 0) // shard_bytes))
    chosen = sized.groupBy(F.col("sha1").alias("same")).agg(F.max("page_id").alias("response"))
    refers_to = F.when(F.col("page_id") < F.col("response"), F.col("response"))
    key = F.xxhash64("page_id", "url", "sha1")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                records = [_record(row["page_id"], row["url"], row["html"], None, row["size"], row["sha1"], date) for row in part.to_pylist()]
                columns = [part["page_id"], part["url"], part["size"], part["sha1"], pa.array(records, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "size", "sha1", "packed"])

    # Responses are compressed before they are shuffled.
    packed = sized.mapInArrow(pack, "page_id long, url string, size long, sha1 binary, packed binary")
    rows = (
        packed.join(chosen, F.col("sha1") == F.col("same"), "left")
        .select("page_id", "url", F.when(refers_to.isNull(), F.col("packed")).alias("packed"), refers_to.alias("refers_to"), "size", "sha1", key.alias("key"))
        .withColumn("shard", F.floor((F.shiftrightunsigned("key", 32) * shards) / F.lit(float(1 << 32))).cast("int"))
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "key", "page_id", "url")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(staging)
        store.create_dir(path, recursive=True)
        out, shard, part, name, temporary, records, size, digest = None, None, 0, "", "", 0, 0, None

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist(
                [{"file": name, "temporary": temporary, "records": records, "bytes": size, "sha256": digest.hexdigest()}], schema
            )

        schema = pa.schema([("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page_id, url, packed, refers_to, length, sha1, _, at = (value.as_py() for value in row)
                if out and (at != shard or size >= roll_bytes):
                    yield done()
                    out = None
                if not out:
                    shard, part = at, part + 1 if at == shard else 0
                    name, temporary, records, size = f"{shard:06d}-{part:04d}.warc.gz", f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out, digest = store.open_output_stream(f"{path}/{temporary}", compression=None), hashlib.sha256()
                packed = packed or _record(page_id, url, None, refers_to, length, sha1, date)
                out.write(packed)
                digest.update(packed)
                records, size = records + 1, size + len(packed)
        if out:
            yield done()

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                source, target = f"{path}/{staging.rpartition('/')[2]}/{row['temporary']}", f"{path}/{row['file']}"
                if store.get_file_info(source).type == fs.FileType.File:
                    store.move(source, target)
                elif store.get_file_info(target).type != fs.FileType.File:
                    raise FileNotFoundError(source)
            yield batch

    rows.mapInArrow(write, _MANIFEST).write.parquet(f"{staging}/manifest")
    written = spark.read.parquet(f"{staging}/manifest")
    written.mapInArrow(publish, _MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    store, path = fs.FileSystem.from_uri(staging)
    store.delete_dir(path)
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that the manifest of ``folder`` lists, one row each.

    Payload digests are computed anew and must match the headers.  A revisit has
    no payload of its own; its size and digest are those of the full payload.
    """
    manifest = spark.read.parquet(f"{folder.rstrip('/')}/manifest").select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder.rstrip("/"))
        names = [name.partition(" ")[0] for name in _RECORDS.split(", ")]
        schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()], strict=True)))
        for file in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{path}/{file}", compression=None) as raw, gzip.open(raw) as archive:
                while archive.readline():
                    rows.append(_parse(archive))
                    size += len(rows[-1]["payload"] or b"")
                    if size >= _READ_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, _RECORDS)


def _parse(archive: gzip.GzipFile) -> dict:
    lines = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(archive.readline, b"\r\n"))
    block = archive.read(int(lines["Content-Length"]))
    archive.read(4)
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, revisit = lines["WARC-Payload-Digest"].removeprefix("sha1:"), lines["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {lines['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(lines[name]) if name in lines else None
    return {
        "page_id": number("Page-Id"), "url": lines["WARC-Target-URI"], "record_type": lines["WARC-Type"],
        "refers_to": number("Refers-To-Page-Id"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest, "payload": None if revisit else payload,
    }
