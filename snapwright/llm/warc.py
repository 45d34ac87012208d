"""Web archives (WARC) in seekable Zstandard files.

Records are grouped into frames that decompress on their own; the table of
frame sizes at the end of each file follows the seekable Zstandard format, so
any Zstandard reader can read a file from its start, too. An index maps each record to its
file, its frame and its place in the frame.

A page whose content equals that of an earlier page is stored as a ``revisit`` that
refers to it, without the content.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.session import run_dir

FRAME_BYTES = 1 << 20
#: Contents shorter than this are never replaced by a reference.
LEAST_SHARED = 100
_SPREAD = 16
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, archive string, frame long, offset long, length long"
_RECORDS = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"
_RECORDS_ARROW = pa.schema(
    [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record with its headers; the length in the HTTP header is that of the full content, stored or not."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {''.join((url or '').splitlines())}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    """The fields of a record; the digest of a stored content is computed anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">"))
    stored = fields["WARC-Type"] == "response"
    return {
        "page_id": number("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": None if stored else number("WARC-Refers-To"),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": len(payload) if stored else int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if stored else None,
    }


def _open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder) if ":/" in folder else (pafs.LocalFileSystem(), folder)


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        # A retried task writes a new file; the index names only those of tasks that succeeded.
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        store, path = _open_folder(folder)
        packer, sizes, places, frame, out = zstandard.ZstdCompressor(level=3), [], [], bytearray(), None

        def flush() -> pa.RecordBatch:
            packed = packer.compress(bytes(frame))
            out.write(packed)
            sizes.append((len(packed), len(frame)))
            done = pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in places], pa.int64()), pa.array([name] * len(places)), pa.array([len(sizes) - 1] * len(places), pa.int64()), pa.array([p[1] for p in places], pa.int64()), pa.array([p[2] for p in places], pa.int64())],
                ["page_id", "archive", "frame", "offset", "length"],
            )
            frame.clear()
            places.clear()
            return done

        for batch in batches:
            for row in map(dict, zip(*[[(c, v) for v in batch.column(c).to_pylist()] for c in batch.schema.names], strict=True)):
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                payload = (row["html"] or "").encode()
                record = _record(row["page_id"], row["url"], payload, row["digest"], row["refers_to"], date)
                places.append((row["page_id"], len(frame), len(record)))
                frame += record
                if len(frame) >= FRAME_BYTES:
                    yield flush()
        if places:
            yield flush()
        if out:
            entries = b"".join(struct.pack("<II", *size) for size in sizes)
            out.write(struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(sizes), 0, _SEEKABLE))
            out.close()

    return run


def frame_table(file) -> list[tuple[int, int]]:
    """(offset, compressed size) of each frame, from the seek table at the end of an open file."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    file.seek(end - 9 - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read(8 * count))]
    out, at = [], 0
    for size in sizes:
        out.append((at, size))
        at += size
    return out


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        store, path = _open_folder(folder)
        name = place = file = frame = None
        unpacker, records, held = zstandard.ZstdDecompressor(), [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["archive"] != name:
                    if file:
                        file.close()
                    name, place = row["archive"], None
                    file = store.open_input_file(f"{path}/{name}")
                    frames = frame_table(file)
                if row["frame"] != place:
                    place = row["frame"]
                    file.seek(frames[place][0])
                    frame = unpacker.decompress(file.read(frames[place][1]))
                records.append(_parse(frame[row["offset"] : row["offset"] + row["length"]]))
                held += row["length"]
                if held >= 8 * FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema=_RECORDS_ARROW)
                    records, held = [], 0
        if file:
            file.close()
        yield pa.RecordBatch.from_pylist(records, schema=_RECORDS_ARROW)

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page (page_id, url, html) into archives under ``folder``, and return their index.

    Of pages with equal content of at least LEAST_SHARED bytes, the one with the smallest id holds it
    and the others refer to it. A null html is an empty content; page_id is unique. ``folder`` must be
    new and shared by all executors: a path, or a URI that pyarrow can write to.
    Returns (page_id, archive, frame, offset, length), also kept as Parquet under ``folder``/index.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"))
    shared = pages.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    # Copies of one content are spread over several keys, each with its own row to join.
    slots = F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1)))
    shared = shared.where("copies > 1").select("digest", "first", slots.alias("slot"))
    rows = pages.withColumn("slot", F.pmod(F.xxhash64("page_id"), F.lit(_SPREAD)).cast("int")).join(shared, ["digest", "slot"], "left")
    refers = F.when((F.col("first") != F.col("page_id")) & (F.col("bytes") >= LEAST_SHARED), F.col("first"))
    store, path = _open_folder(folder)
    store.create_dir(path)
    index = rows.select("page_id", "url", "html", "digest", refers.alias("refers_to")).mapInArrow(_write(folder, date), _INDEX)
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (or a part of it) names: ids, type, url, content and its size and digest.

    A revisit has the size and digest of the full content and a null ``payload``.
    """
    by_frame = index.repartition("archive", F.floor(F.col("frame") / 8)).sortWithinPartitions("archive", "frame", "offset")
    return by_frame.mapInArrow(_read(folder), _RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and read the archives back: type, size and digest of every record."""
    archives = run_dir(spark, "archives")
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(index, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
