"""Web archives of individually compressed records with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary; every record follows
as a frame of its own, so that one record can be read without the others.  The dictionary
is built from records of that archive.  A payload that occurs again is not stored again:
its record is a revisit that names the record with the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Magic number of the skippable frame that carries an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: The profile of a revisit whose payload equals the payload it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_ID = -(1 << 63)

RECORDS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("record_type", T.StringType()), T.StructField("refers_to", T.LongType()),
    T.StructField("payload", T.BinaryType())])
INDEX = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("archive", T.StringType()),
    T.StructField("position", T.LongType()), T.StructField("length", T.LongType())])


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``original``: the largest page id with the same payload, or null where the page is stored in full.

    Payloads below ``least_bytes`` are always stored in full.  Only digests and ids are
    grouped, after a map-side maximum; pages meet the short list of repeated digests.
    """
    body = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha1(body.cast("binary")).alias("digest"))
    repeated = (keyed.where(F.octet_length(body) >= F.lit(least_bytes)).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1).drop("copies"))
    original = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return keyed.join(repeated, "digest", "left").select("page_id", "url", "html", original.alias("original"))


def _record_id(sha1: bytes, page_id: int | None) -> str:
    """A record's URN: eight bytes of its payload digest, then its page id."""
    return uuid.UUID(bytes=sha1[:8] + struct.pack(">q", _NO_ID if page_id is None else page_id)).urn


def _page_of(record_id: str) -> int | None:
    page_id = struct.unpack(">q", uuid.UUID(record_id.strip("<>")).bytes[8:])[0]
    return None if page_id == _NO_ID else page_id


def format_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    sha1 = hashlib.sha1(payload).digest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http + payload if original is None else http
    headers = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
               f"WARC-Record-ID: <{_record_id(sha1, page_id)}>", f"WARC-Date: {date}",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1).decode()}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if original is not None:
        headers += [f"WARC-Refers-To: <{_record_id(sha1, original)}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(content)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of :data:`RECORDS`; a revisit has no payload of its own, but its length and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    revisit = fields["WARC-Type"] == "revisit"
    return (_page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"],
            _page_of(fields["WARC-Refers-To"]) if revisit else None, None if revisit else payload)


def build_dictionary(records: list[bytes], size: int) -> bytes:
    """A dictionary from evenly spaced records, a hundred times its size at most; empty when there is too little."""
    step = max(1, sum(map(len, records)) // (100 * size))
    try:
        return zstandard.train_dictionary(size, records[::step], k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def pack_archive(records: list[bytes], dictionary_bytes: int = 1 << 16, level: int = 3) -> tuple[bytes, list[int]]:
    """The archive's bytes, and where each record's frame begins and the last one ends."""
    dictionary = build_dictionary(records, dictionary_bytes)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    press = zstandard.ZstdCompressor(level=level, dict_data=shared)
    parts = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary]
    ends = [len(parts[0])]
    for record in records:
        parts.append(press.compress(record))
        ends.append(ends[-1] + len(parts[-1]))
    return b"".join(parts), ends


def unpack_archive(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    shared = zstandard.ZstdCompressionDict(archive[8:8 + size]) if size else None
    plain, rest = zstandard.ZstdDecompressor(dict_data=shared), memoryview(archive)[8 + size:]
    while len(rest):
        frame = plain.decompressobj()
        record = frame.decompress(rest)
        yield record
        rest = rest[len(rest) - len(frame.unused_data):]


def arrow_address(folder: str) -> str:
    """A folder's address as Arrow writes it: Hadoop's schemes for S3 are its ``s3``."""
    scheme, colon, rest = folder.partition("://")
    return f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else folder


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = 1 << 24,
                   least_bytes: int = 0) -> DataFrame:
    """Write all ``pages(page_id, url, html)`` as archives in ``folder`` and return their index.

    Every task writes archives of about ``archive_bytes`` of records; a longer record is
    an archive of its own.  A file gets its name only when it is whole, and a repeated
    task writes the same names again.  A null html is an empty payload; a null url has no
    target header; repeated pages are repeated records.  The index, also kept as Parquet
    beside the archives, gives each record's archive, position and length.
    """
    spark = pages.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(arrow_address(folder))
        files.create_dir(root, recursive=True)
        task, number, held, ids, records = TaskContext.get(), 0, 0, [], []

        def close() -> pa.RecordBatch:
            name = f"part-{task.partitionId():05d}-{number:05d}.warc.zst"
            content, ends = pack_archive(records)
            unfinished = f"{root}/_{name}.{task.taskAttemptId()}"
            with files.open_output_stream(unfinished) as out:
                out.write(content)
            if files.get_file_info(f"{root}/{name}").type != pafs.FileType.NotFound:
                files.delete_file(f"{root}/{name}")  # from an attempt of this task that was lost
            files.move(unfinished, f"{root}/{name}")
            lengths = [b - a for a, b in zip(ends[:-1], ends[1:], strict=True)]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([name] * len(ids), pa.string()), pa.array(ends[:-1], pa.int64()),
                 pa.array(lengths, pa.int64())], INDEX.names)

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "original")), strict=True):
                page_id, url, html, original = (value.as_py() for value in row)
                records.append(format_record(page_id, url, (html or "").encode(), original, date))
                ids.append(page_id)
                held += len(records[-1])
                if held >= archive_bytes:
                    yield close()
                    number, held, ids, records = number + 1, 0, [], []
        if records:
            yield close()

    index = f"{folder}/_index"
    mark_revisits(pages, least_bytes).mapInArrow(write, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, as :data:`RECORDS`."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("content"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in unpack_archive(content.as_py()):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held > 1 << 22:
                        yield _as_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _as_batch(rows)

    return files.mapInArrow(read, RECORDS)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], RECORDS.names)
