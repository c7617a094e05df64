"""Web archives: write pages as WARC, and turn whole-file gzip streams into files with one member per record.

Crawlers and careless recompression leave archives that are one gzip stream
from end to end, so no record can be read without all before it. The
normaliser inflates such a file once, rewrites every record as a gzip member
of its own, turns repeated payloads into revisit records, and writes an index
of offsets beside the archive. Readers then fetch single records.

Files go to a folder that all executors share, through ``pyarrow.fs``. Every
attempt of a task writes files of its own names; only names that a finished
task has reported are read, so a lost executor leaves no half-written record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.common import written
from lectern.session import work_path
from lectern.sources.tables import read_table

#: Payload bytes after which a task starts another archive.
ARCHIVE_BYTES = 64 << 20
#: Shorter payloads are stored again; a revisit record would be no smaller.
LEAST_REVISIT = 100
CAPTURED = "2026-01-01T00:00:00Z"


def make_record(kind: str, key: str | None, url: str | None, payload: bytes, size: int, digest: str, original: str | None = None) -> bytes:
    """A response record, or a revisit record that has the HTTP headers of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": CAPTURED,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Source-Key": key, "WARC-Refers-To-Source-Key": original, "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(payload)),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None).encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of an uncompressed stream."""
    while line := stream.readline():
        if line.strip():
            head = _headers(stream)
            http, _, payload = stream.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
            fields = dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])
            yield head, fields, payload


def _headers(stream: BinaryIO) -> dict[str, str]:
    out = {}
    while (line := stream.readline().decode().rstrip("\r\n")):
        name, _, value = line.partition(": ")
        out[name] = value
    return out


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


def _write_streams(folder: str):
    """Write the rows of a task as archives of one gzip stream each; report every record's file, place, size and digest."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        out, sink, name, size, nth = None, None, "", 0, 0
        for b in batches:
            rows = []
            for key, url, html in zip(*(b.column(c).to_pylist() for c in ("key", "url", "html")), strict=True):
                if out is None or size > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                        sink.close()
                    name, size, nth = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    sink = fs.open_output_stream(f"{root}/{name}", compression=None)
                    out = gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=4, mtime=0)
                payload = (html or "").encode()
                digest = hashlib.sha256(payload).hexdigest()
                out.write(make_record("response", key, url, payload, len(payload), digest))
                rows.append({"file": name, "nth": nth, "key": key, "size": len(payload), "digest": digest})
                size, nth = size + len(payload), nth + 1
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema({"file": pa.string(), "nth": pa.int64(), "key": pa.string(), "size": pa.int64(), "digest": pa.string()}))
        if out is not None:
            out.close()
            sink.close()

    return write


def _normalise(source: str, target: str):
    """Rewrite archives member by member; report the names of the new files."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), (to, folder) = _open(source), _open(target)
        for b in batches:
            names = []
            for row in b.to_pylist():
                originals = {r["nth"]: r["original"] for r in row["revisits"] or []}
                name, offset = uuid.uuid4().hex, 0
                with (
                    fs.open_input_stream(f"{root}/{row['file']}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as records,
                    to.open_output_stream(f"{folder}/{name}.warc.gz", compression=None) as out, to.open_output_stream(f"{folder}/{name}.index") as index,
                ):
                    for nth, (head, http, payload) in enumerate(read_records(records)):
                        again = nth in originals
                        record = make_record(
                            "revisit" if again else "response", head.get("WARC-Source-Key"), head["WARC-Target-URI"], b"" if again else payload,
                            int(http["Content-Length"]), head["WARC-Payload-Digest"].removeprefix("sha256:"), originals.get(nth),
                        )
                        member = gzip.compress(record, compresslevel=6, mtime=0)
                        out.write(member)
                        index.write(json.dumps({"offset": offset, "length": len(member), "url": head["WARC-Target-URI"]}).encode() + b"\n")
                        offset += len(member)
                names.append(name)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])

    return rewrite


def _read_back(folder: str):
    """Every record of the archives, fetched by the offsets of the index, with its payload checked against its digest."""
    schema = pa.schema({"key": pa.string(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "original": pa.string()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        for name in (x for b in batches for x in b.column("archive").to_pylist()):
            rows = []
            with fs.open_input_file(f"{root}/{name}.warc.gz") as archive, fs.open_input_stream(f"{root}/{name}.index") as index:
                for entry in map(json.loads, index.read().splitlines()):
                    archive.seek(entry["offset"])
                    ((head, http, payload),) = read_records(BytesIO(gzip.decompress(archive.read(entry["length"]))))
                    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                    if head["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}.warc.gz: the record at {entry['offset']} does not match its digest")
                    rows.append((head.get("WARC-Source-Key"), head["WARC-Target-URI"], int(http["Content-Length"]), digest, head["WARC-Type"], head.get("WARC-Refers-To-Source-Key")))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return read


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write key, url and html as archives of one gzip stream each, and return file, nth, key, size and digest of every record."""
    _make_folder(folder)
    return written(pages.select("key", "url", "html").mapInArrow(_write_streams(folder), "file string, nth long, key string, size long, digest string"), "captures")


def _make_folder(folder: str) -> None:
    fs, root = _open(folder)
    fs.create_dir(root, recursive=True)


def normalise_archives(captures: DataFrame, source: str, target: str, order: Column) -> DataFrame:
    """Rewrite archives with a member per record and an index, and return the names of the new ones.

    Of records with equal payloads of at least LEAST_REVISIT bytes, the first
    by ``order`` (then file and place) stays a response; the others revisit it.
    """
    _make_folder(target)
    place = F.struct(order.isNull().alias("none"), order.alias("order"), "file", "nth")
    large = captures.where(F.col("size") >= LEAST_REVISIT)
    first = large.groupBy("digest").agg(F.min_by(F.struct("key", "file", "nth"), place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = large.join(first, "digest").where((F.col("file") != F.col("first.file")) | (F.col("nth") != F.col("first.nth")))
    # An archive has a bounded size, and so has its list of revisits.
    revisits = again.groupBy("file").agg(F.collect_list(F.struct("nth", F.coalesce("first.key", F.lit("")).alias("original"))).alias("revisits"))
    files = captures.select("file").distinct().join(revisits, "file", "left")
    # The list of archives is short, but each of them is work for a task of its own.
    files = files.repartition(max(1, captures.select("file").distinct().count()))
    return written(files.mapInArrow(_normalise(source, target), "archive string"), "archives")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and read every record back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page whose payload a revisit repeats). A null html is an empty
    payload; repeated rows have records of their own.
    """
    streams, members = work_path(spark, "warc-streams"), work_path(spark, "warc")
    pages = read_table(spark, source_dir, "pages").withColumn("key", F.col("page_id").cast("string"))
    archives = normalise_archives(write_archives(pages, streams), streams, members, F.col("key").cast("long"))
    schema = "key string, url string, payload_bytes long, payload_digest string, record_type string, original string"
    records = archives.repartition(max(1, archives.count())).mapInArrow(_read_back(members), schema)
    original = F.nullif("original", F.lit("")).cast("long").alias("refers_to")
    return records.select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", original)
