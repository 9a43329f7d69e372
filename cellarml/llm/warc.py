"""Write pages as WARC archives, and read such archives.

The same pages always give the same files, whatever the cluster: records are
sorted by page, compressed one by one, and a new file begins whenever the compressed
records before it fill another `roll_bytes`.  Pages whose payload an earlier page has
become revisit records that point to it.

Files are written under a temporary name.  The manifest comes last, and readers open
only what it lists, so an archive that a failure cut short is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.ordered import look_up

VERSION = "WARC/1.1\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long"
PIECE = 8 << 20


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    """A record as a gzip member of its own."""
    headers |= {"WARC-Block-Digest": f"sha1:{base32_sha1(block)}", "Content-Length": str(len(block))}
    # A line break or blank inside a value would end the header; in addresses both are written as codes.
    clean = lambda v: re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", v)
    lines = [f"{k}: {v if k == 'Content-Type' else clean(v)}\r\n" for k, v in headers.items() if v is not None]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = "".join([VERSION, *lines, "\r\n"]).encode() + block + b"\r\n\r\n"
    return packer.compress(data) + packer.flush()


def page_record(
    name: str, date: str, url: str | None, digest: str, size: int, payload: bytes | None, first: str | None = None, first_url: str | None = None
) -> bytes:
    """The record of a page with `size` bytes of payload: a response with its payload, or
    without one a revisit of the record `first`."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first:
        headers |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<{first}>", "WARC-Refers-To-Target-URI": first_url}
    data = _record(headers, block + (payload or b""))
    if data[-1]:  # Only records of 16 MB and more end in another byte than zero, which the writer relies on.
        note = {"WARC-Type": "metadata", "WARC-Record-ID": f"<{name}:size>", "WARC-Date": date, "WARC-Concurrent-To": f"<{name}>"}
        data += _record(note | {"Content-Type": "application/warc-fields"}, f"size: {size}\r\n".encode())
    return data


def _payload(record: bytes) -> bytes:
    """The payload of a compressed response."""
    data = zlib.decompressobj(31).decompress(record)
    return data.split(b"\r\n\r\n", 2)[2][:-4]


def _page_name(page: int | None, digest: str) -> str:
    return f"urn:page:{'' if page is None else page}:{digest}"


def _in_pieces(rows: Iterable[tuple], kinds: Mapping[str, pa.DataType], size: int) -> Iterator[pa.RecordBatch]:
    """Batches of rows whose column number `size` adds up to about `PIECE` bytes."""

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], names=list(kinds))

    out, held = [], 0
    for row in rows:
        out.append(row)
        held += row[size]
        if held >= PIECE:
            yield pack(out)
            out, held = [], 0
    yield pack(out)


def _first_pages(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, first, first_url) of the pages whose payload a smaller page_id has."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    light = pages.where("page_id is not null").where(F.octet_length(payload) >= least_bytes)
    light = light.select("page_id", "url", F.sha1(payload).alias("sha1")).checkpoint()
    same = light.groupBy("sha1").agg(F.min(F.struct("page_id", "url")).alias("own"), F.count("*").alias("n")).where("n > 1")
    same = same.select("sha1", "n", F.col("own.page_id").alias("first"), F.col("own.url").alias("first_url"))
    found = look_up(light.select("page_id", "sha1"), same, ["sha1"], "n").where("first <> page_id").distinct()

    @F.arrow_udf("string")
    def base32(digests: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(bytes.fromhex(x)).decode() for x in digests.to_pylist()], pa.string())

    return found.select("page_id", base32("sha1").alias("digest"), "first", "first_url")


def _responses(pages: DataFrame, date: str) -> DataFrame:
    """(page_id, digest, url, size, packed, record): every page as a compressed response."""
    kinds = {"page_id": pa.int64(), "digest": pa.string(), "url": pa.string(), "size": pa.int64(), "packed": pa.int64(), "record": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for page, url, html in zip(*batch.columns, strict=True):
                    page, url, payload = page.as_py(), url.as_py(), (html.as_py() or "").encode()
                    digest = base32_sha1(payload)
                    record = page_record(_page_name(page, digest), date, url, digest, len(payload), payload)
                    yield page, digest, url, len(payload), len(record), record

        yield from _in_pieces(rows(), kinds, 4)

    plain = pages.select(F.col("page_id").cast("long"), "url", "html")
    return plain.mapInArrow(run, "page_id long, digest string, url string, size long, packed long, record binary")


def _compressed(pages: DataFrame, date: str, least_bytes: int) -> DataFrame:
    """(part, at, bytes, record): the records in order of page_id, with the compressed
    bytes before them in their part of the table."""
    key = [F.col("page_id").asc_nulls_first(), "digest"]
    # What a page refers to is sorted right before it, so records are moved only once, and compressed.
    both = _first_pages(pages, least_bytes).withColumn("kind", F.lit(0)).unionByName(
        _responses(pages, date).withColumn("kind", F.lit(1)), allowMissingColumns=True
    )
    dealt = both.repartitionByRange(*key).sortWithinPartitions(*key, "kind", "url").withColumn("part", F.spark_partition_id())
    kinds = {"part": pa.int32(), "at": pa.int64(), "bytes": pa.int64(), "record": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            at, own, copies, refers = 0, None, 0, (None, None)
            for batch in batches:
                columns = (batch[c] for c in ("page_id", "digest", "kind", "url", "size", "record", "first", "first_url", "part"))
                for row in zip(*columns, strict=True):
                    page, digest, kind, url, size, record, first, first_url, part = (x.as_py() for x in row)
                    if own != (page, digest):
                        own, copies, refers = (page, digest), 0, (None, None)
                    if kind == 0:
                        refers = _page_name(first, digest), first_url
                        continue
                    name = _page_name(page, digest)
                    if refers[0] or copies:
                        payload = None if refers[0] else _payload(record)
                        record = page_record(f"{name}:{copies}" if copies else name, date, url, digest, size, payload, *refers)
                    if page is not None and refers[0] is None and size >= least_bytes:
                        refers = name, url  # repeated rows revisit the first of them
                    copies += 1
                    yield part, at, len(record), record
                    at += len(record)

        yield from _in_pieces(rows(), kinds, 2)

    return dealt.mapInArrow(run, "part int, at long, bytes long, record binary").checkpoint()


def write_archive(
    pages: DataFrame, path: str, roll_bytes: int = 64 << 20, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0
) -> None:
    """Write a record for each row of `pages` (page_id, url, html) to files of about
    `roll_bytes` under `path`, which must be new.

    Of equal payloads of at least `least_bytes`, the one with the smallest page_id is a
    response and the others revisit it; smaller ones are all responses.  A null html
    is an empty payload.  Rows without a page_id come first, as responses that nothing refers
    to.  Rows that repeat a page_id are all written, and repeat its payload as revisits.
    Other columns are ignored; an empty table gives a manifest of no files.
    """
    spark = pages.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(hadoop.Path(path)):
        raise FileExistsError(path)
    records = _compressed(pages, date, least_bytes)
    sizes = sorted(tuple(r) for r in records.groupBy("part").agg(F.sum("bytes")).collect())  # one row per partition
    before = zip([p for p, _ in sizes], accumulate([0, *(n for _, n in sizes)]), strict=False)
    start = spark.createDataFrame(list(before), "part int, before long")
    placed = records.join(F.broadcast(start), "part").withColumn("at", F.col("before") + F.col("at"))
    placed = placed.withColumn("shard", F.floor(F.col("at") / roll_bytes))

    # The text writer copies a value's bytes as they are and ends it with the line separator, here
    # the zero byte that ends each record.
    value = F.expr("substring(record, 1, bytes - 1)").cast("string").alias("value")
    ordered = placed.repartition("shard").sortWithinPartitions("shard", "at").select(value, "shard")
    temporary = f"{path}/_writing-{uuid.uuid4().hex}"
    ordered.write.partitionBy("shard").option("lineSep", "\0").text(temporary)
    name = lambda shard: f"records-{shard:06d}.warc.gz"
    for found in files.globStatus(hadoop.Path(f"{temporary}/shard=*/part-*")) or []:
        shard = int(found.getPath().getParent().getName().split("=")[1])
        if not files.rename(found.getPath(), hadoop.Path(f"{path}/{name(shard)}")):
            raise OSError(f"could not publish {found.getPath()}")
    file = F.format_string("records-%06d.warc.gz", "shard").alias("file")
    listed = placed.groupBy("shard").agg(F.count("*").alias("records"), F.sum("bytes").alias("bytes"))
    listed.select(file, "records", "bytes").coalesce(1).write.json(f"{path}/manifest")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per page record under `path`: page_id, url, record_type (response or revisit),
    refers_to (the page_id that a revisit points to), payload_digest, payload_bytes,
    payload (null for revisits) and intact, false if the record's block has another digest
    than its header says.  An archive without a manifest fails, as it was never finished."""
    listed = spark.read.schema(MANIFEST).json(f"{path}/manifest").select("file").collect()
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_digest string, "
        "payload_bytes long, payload binary, intact boolean"
    )
    if not listed:
        return spark.createDataFrame([], schema)
    # Files are read as a stream of pieces that begin after each version line.
    pieces = spark.read.option("lineSep", VERSION).text([f"{path}/{r['file']}" for r in listed])

    def page_of(name: str | None) -> int | None:
        found = re.match(r"<urn:page:(-?\d+):", name or "")
        return int(found[1]) if found else None

    def parse(data: bytes) -> tuple | None:
        """The record's columns; None if a version line inside its block has cut it."""
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
        size = int(headers["Content-Length"])
        if len(rest) < size + 4:
            return None
        block = rest[:size]
        http, _, payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"Content-Length: (\d+)", http)
        kind = headers["WARC-Type"]
        return (
            page_of(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), kind, page_of(headers.get("WARC-Refers-To")),
            headers.get("WARC-Payload-Digest", "").removeprefix("sha1:"), int(length[1]) if length else None,
            payload if kind == "response" else None, headers["WARC-Block-Digest"] == f"sha1:{base32_sha1(block)}",
        )

    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.bool_()]
    kinds = dict(zip((c.split()[0] for c in schema.split(", ")), types, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            cut = b""
            for batch in batches:
                for piece in batch.column(0):
                    data = cut + VERSION.encode() + piece.as_py() if cut else piece.as_py()
                    if not data:
                        continue  # what stands before a file's first record
                    row = parse(data)
                    cut = b"" if row else data
                    if row and row[2] in ("response", "revisit"):
                        yield *row, len(data)
            if cut:
                raise ValueError("an archive file ends inside a record")

        yield from _in_pieces(rows(), kinds, len(kinds))

    return pieces.select(F.col("value").cast("binary")).mapInArrow(run, schema)
