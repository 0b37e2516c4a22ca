"""Writing pages as WARC archives and reading them back.

Records are sorted into ranges of their id, and every task writes the archives
of its range: gzip members, one per record, in files that are closed once they
reach a size.  Of records with equal payloads the one with the smallest id
holds the payload, and the others are revisits that refer to it.  Headers and
digests follow from the rows alone, so a repeated task writes the same files.
A file gets its name only when it is complete, and the manifest, written last,
names the files that belong to the archive; files that a lost task left are in
no manifest.

A null payload counts as empty, a record without a URL has no target header.
Ids are 64-bit integers, one per record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.session import reliable_checkpoint

#: Compressed bytes after which a file is closed.
FILE_BYTES = 64 << 20
#: Payloads below this size are stored each time.
SMALLEST_SHARED_PAYLOAD = 100
COMPRESSION_LEVEL = 4
CHUNK = 1 << 20
# The first half of every record's UUID; the second half is its id.
NAMESPACE = 0x8F1D4C0A_5B7E_4D21
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a URI or local path, and the path in it."""
    return arrow_fs.FileSystem.from_uri("file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def record_name(key: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=NAMESPACE << 64 | key & (1 << 64) - 1)}>"


def record_key(name: str) -> int:
    low = uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int & (1 << 64) - 1
    return low - (1 << 64) if low >> 63 else low


def record_bytes(key: int, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One record: WARC headers, the HTTP response's headers and, unless it is a revisit, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_name(key)}", f"WARC-Date: {date}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + "".join(f"%{ord(c):02X}" if c <= " " else c for c in url))
    headers += ["Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if refers_to is not None:
        headers += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_name(refers_to)}"]
    return "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n"


class Archive:
    """Files of one task; ``done`` lists (name, records, bytes) of the complete ones."""

    def __init__(self, folder: str, task: int, file_bytes: int):
        self.fs, self.folder = filesystem(folder)
        self.task, self.file_bytes = task, file_bytes
        self.done: list[tuple[str, int, int]] = []
        self.out = None

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.folder}/.{uuid.uuid4().hex}.tmp"
            self.out, self.records, self.bytes = self.fs.open_output_stream(self.temporary), 0, 0
        packer = zlib.compressobj(COMPRESSION_LEVEL, wbits=31)
        member = packer.compress(record) + packer.flush()
        self.out.write(member)
        self.records += 1
        self.bytes += len(member)
        if self.bytes >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"part-{self.task:06d}-{len(self.done):05d}.warc.gz"
            self.fs.move(self.temporary, f"{self.folder}/{name}")
            self.done.append((name, self.records, self.bytes))
            self.out = None


def revisits(pages: DataFrame, key: str, payload: str, smallest: int = SMALLEST_SHARED_PAYLOAD) -> DataFrame:
    """``key`` and ``refers_to`` of the records whose payload is stored with a smaller key."""
    digests = pages.select(F.col(key).alias("key"), F.sha2(payload, 256).alias("digest")).filter(F.octet_length(pages[payload]) >= smallest)
    first = digests.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return digests.join(first, "digest").filter("key != refers_to").select("key", "refers_to")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", content: str = "html",
                   file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row as a record below ``folder``; returns the manifest (file, records, bytes).

    ``folder`` is a URI or path that all executors reach.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.coalesce(F.col(content), F.lit("")).cast("binary").alias("payload"))
    # A mark for each revisit travels to the place of its record, so the payloads are shuffled once.
    marks = reliable_checkpoint(revisits(rows, "key", "payload"))
    marked = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(marks, allowMissingColumns=True)
    sorted_rows = marked.repartitionByRange(F.col("key")).sortWithinPartitions("key", F.col("refers_to").asc_nulls_last(), "url")
    disk, path = filesystem(folder)
    disk.create_dir(path, recursive=True)

    def run(batches):
        archive = Archive(folder, TaskContext.get().partitionId(), file_bytes)
        mark = None
        for batch in batches:
            for k, u, payload, refers_to in zip(*(batch.column(c) for c in ("key", "url", "payload", "refers_to"))):
                k, refers_to = k.as_py(), refers_to.as_py()
                if refers_to is not None:
                    mark = k, refers_to
                    continue
                body = payload.as_py()
                archive.add(record_bytes(k, u.as_py(), body, hashlib.sha256(body).hexdigest(), len(body), mark[1] if mark and mark[0] == k else None, date))
        archive.close()
        if archive.done:
            names, records, sizes = zip(*archive.done)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(records, pa.int64()), pa.array(sizes, pa.int64())], ["file", "records", "bytes"])

    manifest = sorted_rows.mapInArrow(run, "file string, records long, bytes long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def members(stream):
    """Unpacked gzip members of a stream, one after the other."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    while data := stream.read(CHUNK):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(wbits=31), []
    if parts and any(parts):
        raise ValueError("the archive ends within a record")


def parse_record(record: bytes) -> dict:
    """Columns of a response or revisit record; the digest of a stored payload is taken from its bytes."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:])}
    block = rest[: int(fields["content-length"])]
    if f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["warc-block-digest"]:
        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    stored = fields["warc-type"] == "response"
    return {
        "key": record_key(fields["warc-record-id"]), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
        "payload": payload if stored else None, "payload_bytes": size,
        "payload_digest": hashlib.sha256(payload).hexdigest() if stored else fields["warc-payload-digest"].partition(":")[2],
        "refers_to": None if stored else record_key(fields["warc-refers-to"]),
    }


RECORD = pa.schema([("key", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all files in the manifest of ``folder``; revisits have no payload."""
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    schema = RECORD if with_payload else pa.schema([f for f in RECORD if f.name != "payload"])

    def run(batches):
        disk, path = filesystem(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with disk.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for record in members(stream):
                        rows.append(parse_record(record))
                        held += len(record) if with_payload else 200
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    # A task for each file: names are so small that a split by them would be merged into one.
    return files.repartition(max(files.count(), 1)).mapInArrow(run, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema))
