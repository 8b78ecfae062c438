"""Deterministic sharded WARC archives of web pages.

Records are sorted by page id over shards of bounded size, files are rolled by their
compressed size, and headers and digests are made anew. Tasks write under temporary
names; the manifest then names the files of successful attempts, and only those get
their final names. A retried or doubled task therefore never shows in the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.shards import even_cuts, piece_of
from feedlake.llm.tables import stored, table
from feedlake.session import work_dir

#: Compressed size from which a file is closed and the next one begun.
FILE_BYTES = 32 << 20
#: Payload bytes sorted and written by one task.
SHARD_BYTES = 64 << 20
#: Date stamped on records that have none of their own, so that reruns give equal files.
RECORD_DATE = "1970-01-01T00:00:00Z"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = RECORD_DATE) -> bytes:
    """One WARC/1.1 record: the response, or a revisit without body if another page holds it."""
    digest, revisit = base32_sha1(payload), refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {record_id(page_id, digest)}", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{base32_sha1(block)}",
            *([f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {record_id(refers_to, digest)}"] if revisit else []),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, digest, refers_to) of every page whose payload a later page also has.

    Payloads under ``least_bytes`` are always written in full.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digests = pages.where(F.octet_length(html) >= least_bytes).select("page_id", F.sha1(html).alias("digest"))
    latest = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
              .where("first < refers_to").drop("first"))
    return digests.join(latest, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to")


class _Roller:
    """Writes records to temporary files and closes each at its compressed size."""

    def __init__(self, folder: str, file_bytes: int):
        self.fs, self.folder = FileSystem.from_uri(folder)
        self.file_bytes, self.shard, self.number, self.out = file_bytes, None, 0, None

    def add(self, shard: int, data: bytes) -> Iterator[tuple]:
        if shard != self.shard:
            yield from self.close()
            self.shard, self.number = shard, 0
        if self.out is None:
            self.temporary = f"{uuid.uuid4().hex}.tmp"
            self.fs.create_dir(f"{self.folder}/open", recursive=True)
            self.out = self.fs.open_output_stream(f"{self.folder}/open/{self.temporary}", compression=None)
            self.size = self.records = 0
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = pack.compress(data) + pack.flush()
        self.out.write(packed)
        self.size, self.records = self.size + len(packed), self.records + 1
        if self.size >= self.file_bytes:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            self.out = None
            yield self.temporary, f"pages-{self.shard:06d}-{self.number:06d}.warc.gz", self.records, self.size
            self.number += 1


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES,
                  least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files below ``folder`` and return the manifest.

    ``folder`` is a new folder on storage that all executors share. Null html is an
    empty payload, a null page id sorts first and never refers to another page, and
    repeated rows become records of their own. An empty table gives an empty archive.
    """
    pages = pages.select("page_id", "url", "html")
    sizes = pages.select(F.coalesce("page_id", F.lit(-2 ** 63)).alias("key"),
                         F.coalesce(F.octet_length("html"), F.lit(0)).cast("bigint").alias("size"))
    cuts = even_cuts(sizes, shard_bytes)
    # A revisit's note sorts right before its page, so the pages are shuffled only once.
    notes = revisits(pages, least_bytes).selectExpr(
        "page_id", "string(null) AS url", "string(null) AS html", "digest", "refers_to", "0 AS kind")
    rows = pages.selectExpr("*", "string(null) AS digest", "bigint(null) AS refers_to", "1 AS kind").unionByName(notes)
    dealt = (rows.withColumn("shard", piece_of(F.col("page_id"), cuts)).repartitionByRange(len(cuts) + 1, "shard")
             .sortWithinPartitions("shard", "page_id", "kind", "url", "html"))

    def write(batches):
        files, at, known = _Roller(folder, file_bytes), None, {}
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if (row["shard"], row["page_id"]) != at:
                    at, known = (row["shard"], row["page_id"]), {}
                if row["kind"] == 0:
                    known[row["digest"]] = row["refers_to"]
                    continue
                payload = (row["html"] or "").encode()
                refers_to = known.get(hashlib.sha1(payload).hexdigest()) if known else None
                done += files.add(row["shard"], record(row["page_id"], row["url"], payload, refers_to))
            yield _manifest(done)
        yield _manifest([*files.close()])

    def commit(batches):
        for batch in batches:
            fs, path = FileSystem.from_uri(folder)
            fs.create_dir(f"{path}/files", recursive=True)
            for row in batch.to_pylist():
                source = f"{path}/open/{row['temporary']}"
                if fs.get_file_info(source).type != FileType.NotFound:  # else an earlier attempt moved it
                    fs.move(source, f"{path}/files/{row['file']}")
            yield batch

    kind = "temporary string, file string, records bigint, bytes bigint"
    manifest = stored(dealt.mapInArrow(write, kind), "warc-written")
    return stored(manifest.mapInArrow(commit, kind), "warc-manifest").drop("temporary")


def _manifest(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                                      names=["temporary", "file", "records", "bytes"])


def parse_records(content: bytes) -> Iterator[dict]:
    """Records of one compressed WARC file. Raises ValueError if a digest does not match."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while version := file.readline():
            if not version.strip():
                continue
            head = {}
            while line := file.readline().strip():
                name, _, value = line.decode().partition(": ")
                head[name] = value
            http, _, payload = file.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
            if head["WARC-Type"] == "response" and base32_sha1(payload) != digest:
                raise ValueError(f"the payload of {head['WARC-Record-ID']} does not match its digest")
            page, refers_to = (re.match(r"<urn:page:(-?\d*):", head.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
            yield {"page_id": int(page[1]) if page[1] else None, "url": head["WARC-Target-URI"],
                   "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
                   "record_type": head["WARC-Type"], "refers_to": int(refers_to[1]) if refers_to else None,
                   "payload": payload if head["WARC-Type"] == "response" else None}


def read_archive(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Records of an archive; the payload of a revisit is null."""
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
              ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())][:7 if payload else 6]

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for r in parse_records(content.as_py()):
                    rows.append(r)
                    size += len(r["payload"] or b"") if payload else 0
                    if len(rows) == 5000 or size > 8 << 20:
                        yield pa.RecordBatch.from_pylist([{k: x[k] for k, _ in fields} for x in rows], pa.schema(fields))
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist([{k: x[k] for k, _ in fields} for x in rows], pa.schema(fields))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(f"{folder}/files").select("content")
    kind = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return files.mapInArrow(parse, kind + ", payload binary" * payload)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then list the records as read back from the archive."""
    folder = work_dir(spark, "warc")
    write_archive(table(spark, source_dir, "pages"), folder)
    return read_archive(spark, folder, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
