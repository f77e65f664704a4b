"""Web archives (WARC) with an index of captures in two levels.

Records are written as gzip members of archive files.  The index sorts captures
by reversed host and path into compressed blocks; a sparse directory holds the
first capture of each block.  A lookup searches the directory, reads one block,
and then only the record itself.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

#: Equal payloads of this many bytes or more are stored once.
REVISIT_BYTES = 1000
#: Captures in a block of the index.
BLOCK = 3000
#: An archive file is closed once it has this many bytes, and a task reads about so many back.
ARCHIVE_BYTES, READ_BYTES = 1 << 30, 8 << 20

#: Stands for a NULL id in the index, which sorts by (key, id).
_NO_ID = -(1 << 63)
_NAMED = uuid.UUID("6f0b6a54-3c1e-4a52-0000-000000000000").int


@dataclass(frozen=True)
class Index:
    """The shards of an index, in order: the first (key, id) and the file of each."""

    first: tuple[tuple[str, int], ...]
    paths: tuple[str, ...]


def _record_id(page: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_NAMED | ((_NO_ID if page is None else page) & (1 << 64) - 1))}>"


def _page_of(record_id: str) -> int | None:
    page = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int & (1 << 64) - 1
    page -= (page >> 63) << 64
    return None if page == _NO_ID else page


def record(page: int | None, url: str | None, payload: bytes, date: str, original: int | None = None,
           revisit: bool = False) -> bytes:
    """One WARC record; a revisit names the page that holds the payload and leaves it out."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page), "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c.isprintable() and c != " " else "%20" for c in url or ""),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": _record_id(original)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The fields of one record, its page id, and the payload (None in a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    return {"page": _page_of(fields["WARC-Record-ID"]), "type": fields["WARC-Type"], "bytes": length,
            "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": _page_of(fields["WARC-Refers-To"]) if revisit else None, "payload": None if revisit else payload}


def key_of(url: Column) -> Column:
    """``com,example,www)/path?query`` for http://www.example.com/path?query; other URLs as they are."""
    host = F.lower(F.regexp_extract(url, r"(?s)^[^:/?#]*://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^[^:/?#]*://[^/?#]*(.*)$", 1)
    return F.when(host != "", F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)).otherwise(
        F.coalesce(url, F.lit("")))


def shared_uri(spark: SparkSession, folder: str) -> str:
    """The folder as a URI in the file system that Spark means by it, which may not be the local disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; s3a and s3n are other names of s3."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write one record per row and return the captures: (key, id, path, offset, length).

    Of rows with equal payloads of REVISIT_BYTES or more, the one with the largest
    id holds the payload and the others refer to it.  NULL payloads and URLs count
    as empty; the id must be a whole number or NULL.  Every row has a record of its
    own, repeated ones too.  A task that runs again writes
    new files, and only those of the attempt that succeeded are in the result.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    # Stored before it is joined: then Spark splits the pages of a payload that very many have.  Of several rows
    # with the largest id, one holds the payload.
    held = stored(rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                  .agg(F.max("id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"), "payloads")
    folder = shared_uri(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, at = None, "", 0
        try:
            for batch in batches:
                places = []
                for row in batch.select(["id", "url", "payload", "original"]).to_pylist():
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        path, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                        store, name = _opened(path)
                        store.create_dir(name.rpartition("/")[0])
                        out = store.open_output_stream(name, compression=None)
                    original = row["original"]
                    member = gzip.compress(record(row["id"], row["url"], row["payload"].encode(), date, original,
                                                  original is not None and row["id"] != original), 5, mtime=0)
                    out.write(member)
                    places.append((path, at, len(member)))
                    at += len(member)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("id"), pa.array([p[0] for p in places], pa.string()),
                     *(pa.array([p[i] for p in places], pa.int64()) for i in (1, 2))],
                    ["key", "id", "path", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    located = (rows.join(held, "digest", "left").select("id", "url", "payload", "original", key_of(F.col("url")).alias("key"))
               .mapInArrow(write, "key string, id long, path string, offset long, length long"))
    return stored(located, "captures")


def write_index(captures: DataFrame, folder: str) -> Index:
    """Sort the captures into shards of compressed blocks, each with its directory at the end."""
    by, folder = ["key", "sort_id"], shared_uri(captures.sparkSession, folder)
    ordered = captures.withColumn("sort_id", F.coalesce("id", F.lit(_NO_ID)))
    ordered = ordered.repartitionByRange(*by).sortWithinPartitions(*by).select(*by, "path", "offset", "length")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        if (row := next(rows, None)) is None:
            return
        path, first, directory, at = f"{folder}/{uuid.uuid4().hex}.idx", row, [], 0
        store, name = _opened(path)
        store.create_dir(name.rpartition("/")[0])
        with store.open_output_stream(name, compression=None) as out:
            while row is not None:
                block = [row]
                while (row := next(rows, None)) is not None and len(block) < BLOCK:
                    block.append(row)
                data = zlib.compress(json.dumps(block).encode())
                directory.append((block[0][:2], at, len(data)))
                out.write(data)
                at += len(data)
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + struct.pack("<Q", len(data)))
        yield pa.RecordBatch.from_arrays([pa.array([first[0]]), pa.array([first[1]], pa.int64()), pa.array([path])],
                                         ["key", "id", "path"])

    # One row per shard, of which there are as many as shuffle partitions.
    shards = sorted(tuple(r) for r in ordered.mapInArrow(write, "key string, id long, path string").collect())
    return Index(tuple((key, page) for key, page, _ in shards), tuple(path for *_, path in shards))


class _Reader:
    """Looks captures up, keeping the last directory and block at hand."""

    def __init__(self, index: Index):
        self.index, self.shard, self.block_at = index, -1, (-1, -1)

    def _directory(self, shard: int) -> list:
        if shard != self.shard:
            store, name = _opened(self.index.paths[shard])
            self.file, self.shard = store.open_input_file(name), shard
            size = self.file.size()
            length, = struct.unpack("<Q", self.file.read_at(8, size - 8))
            self.directory = json.loads(zlib.decompress(self.file.read_at(length, size - 8 - length)))
        return self.directory

    def _block(self, block: int) -> list:
        if (self.shard, block) != self.block_at:
            _, at, length = self.directory[block]
            self.block, self.block_at = json.loads(zlib.decompress(self.file.read_at(length, at))), (self.shard, block)
        return self.block

    def find(self, key: str, page: int) -> Iterator[list]:
        """The places of all captures of a key and id, which may go on in later blocks and shards."""
        wanted = [key, page]
        for shard in range(max(0, bisect_left(self.index.first, (key, page)) - 1), len(self.index.first)):
            if self.index.first[shard] > (key, page):
                return
            firsts = self._directory(shard)
            for block in range(max(0, bisect_left(firsts, wanted, key=lambda entry: entry[0]) - 1), len(firsts)):
                if firsts[block][0] > wanted:
                    return
                rows = self._block(block)
                for row in rows[bisect_left(rows, wanted, key=lambda row: row[:2]):]:
                    if row[:2] != wanted:
                        return
                    yield row[2:]


def located(wanted: DataFrame, index: Index, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(path, offset, length) of all captures of each distinct (id, url); those that the index lacks give no row."""
    shared = wanted.sparkSession.sparkContext.broadcast(index)
    keys = (wanted.select(key_of(F.col(url_col)).alias("key"),
                          F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id")).distinct()
            .repartitionByRange("key", "id").sortWithinPartitions("key", "id"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(shared.value)
        for batch in batches:
            found = [place for row in batch.to_pylist() for place in reader.find(*row.values())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))],
                ["path", "offset", "length"])

    return stored(keys.mapInArrow(look, "path string, offset long, length long"), "places")


def read_records(places: DataFrame) -> DataFrame:
    """Read the records at (path, offset, length), in the order in which they lie in the archives."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        kinds = {"page": pa.int64(), "type": pa.string(), "bytes": pa.int64(), "digest": pa.string(),
                 "refers_to": pa.int64(), "payload": pa.binary()}
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = []
                for place in batch.slice(at, 1000).to_pylist():
                    if place["path"] != path:
                        path = place["path"]
                        store, name = _opened(path)
                        file = store.open_input_file(name)
                    rows.append(parsed(gzip.decompress(file.read_at(place["length"], place["offset"]))))
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in kinds.items()], list(kinds))

    held = places.agg(F.sum("length")).first()[0] or 0
    return (places.repartitionByRange(-(-held // READ_BYTES) or 1, "path", "offset").sortWithinPartitions("path", "offset")
            .mapInArrow(read, "page long, type string, bytes long, digest string, refers_to long, payload binary"))
