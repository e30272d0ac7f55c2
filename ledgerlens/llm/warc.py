"""WARC archives written and read as tables of record chunks.

A page becomes rows (record identifier, chunk number, bytes).  Writer and reader handle
one chunk at a time and carry the SHA-1 digest along, so no task holds a whole large
record beyond its input row.  Every record is a gzip member of its own.

Of pages with equal payloads of at least ``least_bytes``, the one with the largest
identifier is stored as a response and the others as revisits that refer to it; rows
that repeat that page are responses too.  Null payloads count as empty.  An empty table
gives archives without records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.files import open_folder
from ledgerlens.runtime import written

CHUNK_BYTES = 1 << 20
CHUNKS = ("page_id long, record_type string, refers_to long, uri string, chunk_no int, data binary, "
          "bytes_so_far long, digest_so_far string, is_last boolean")
URN = "urn:page:"


def record_chunks(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                  least_bytes: int = 1000, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Pages as chunk rows in record order; a revisit has one chunk without bytes."""
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(uri_col).cast("string").alias("uri"),
                        payload.alias("payload")).withColumns(
        {"n_bytes": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    stored = (rows.where(F.col("n_bytes") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.join(stored, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")))
    sent = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    count = F.greatest(F.ceil(F.octet_length(sent) / chunk_bytes), F.lit(1)).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), count - 1), lambda i: sent.substr(i * chunk_bytes + 1, F.lit(chunk_bytes)))
    return rows.withColumns({"chunks": chunks, "n_chunks": count}).select(
        "page_id", "uri", "refers_to", "n_bytes", "digest", "n_chunks", F.posexplode("chunks").alias("chunk_no", "data"))


def _headers(r: dict, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {r['n_bytes']}\r\n\r\n"
    revisit, name = r["refers_to"] is not None, "" if r["page_id"] is None else r["page_id"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{URN}{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(r["uri"] or f"{URN}{name}", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(r["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else r["n_bytes"]),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<{URN}{r['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per partition; return the written catalog (``file``, ``records``).

    A file left by a lost task is in no catalog.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}") as out:
            member = digest = None
            for batch in batches:
                for i in range(batch.num_rows):
                    r = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                    if r["chunk_no"] == 0:
                        member, digest = zlib.compressobj(1, wbits=31), hashlib.sha1()
                        out.write(member.compress(_headers(r, date)))
                    digest.update(r["data"])
                    out.write(member.compress(r["data"]))
                    if r["chunk_no"] == r["n_chunks"] - 1:
                        if r["refers_to"] is None and digest.hexdigest() != r["digest"]:
                            raise ValueError(f"chunks of page {r['page_id']} don't make up its payload")
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                        records += 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records])], ["file", "records"])

    return written(chunks.mapInArrow(write, "file string, records long"), "archives")


def _fields(stream) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name; {} at the end of the stream."""
    out = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        key, _, value = line.decode().partition(": ")
        out[key.lower()] = value
    return out


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(URN)
    return int(number) if number else None


def _records(stream, chunk_bytes: int) -> Iterator[tuple]:
    """Chunk rows of the records of one archive."""
    while (head := _fields(stream)):
        begin = stream.tell()
        http = _fields(stream)
        left = int(head["content-length"]) - (stream.tell() - begin)
        who = (_page_id(head["warc-record-id"]), head["warc-type"], _page_id(head.get("warc-refers-to")), head["warc-target-uri"])
        if head["warc-type"] == "revisit":
            digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield *who, 0, b"", int(http["content-length"]), digest, True
        else:
            digest, size, k = hashlib.sha1(), 0, 0
            while k == 0 or left:
                data = stream.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError("an archive ends inside a record")
                digest.update(data)
                size, left = size + len(data), left - len(data)
                yield *who, k, data, size, digest.hexdigest(), left == 0
                k += 1
        stream.readline()
        stream.readline()


def read_archives(catalog: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """All records as chunk rows; the last chunk carries the size and digest of the full payload."""
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}") as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in _records(stream, chunk_bytes):
                        rows.append(row)
                        held += len(row[5])
                        if held >= 4 * chunk_bytes or len(rows) == 2000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    parts = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return catalog.select("file").repartition(parts).mapInArrow(read, CHUNKS)
