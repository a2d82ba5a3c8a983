"""WARC archives as seekable Zstandard files.

Records are grouped into frames that decompress on their own.  A table of
frame sizes closes each file, in the public seekable format, so one record is
read by fetching one frame.  The index maps each record to its file, frame and
offset within the frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import written

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_RECORD_ID = "urn:page:"
INDEX = "page_id long, archive string, frame int, offset long, length long"


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 1000) -> DataFrame:
    """``page_id, url, payload, digest, original``: what to write for each page.

    ``original`` is the largest id among pages with an equal payload of at
    least ``least_bytes``; null for smaller payloads and those without a copy.
    Null payloads are empty; copies with the same id are each an original.  A
    page without an id can be a copy of another one, but never an original.
    """
    table = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = table.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return table.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", "original")


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One response record, or a revisit record without payload if ``original`` is another page."""
    revisit = original is not None and original != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(c if c.isprintable() and c != " " else "%20" for c in url or f"{_RECORD_ID}{page_id}")
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_RECORD_ID}{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{_RECORD_ID}{original}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str | None = None, frame_bytes: int = 1 << 18, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write ``plan_records`` rows as ``.warc.zst`` files into ``folder``; return their index.

    ``folder`` must be shared by all executors.  Every attempt of a task writes
    files of its own names and the index lists only those of finished tasks, so
    a lost executor leaves at most a file that nothing refers to.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        coder, rows = zstandard.ZstdCompressor(level=3), []
        out, name, frames, frame, filled = None, "", [], [], 0

        def end_frame():
            nonlocal frame, filled
            if frame:
                data = coder.compress(b"".join(frame))
                out.write(data)
                frames.append((len(data), filled))
                frame, filled = [], 0

        def end_archive():
            nonlocal out
            if out is not None:
                end_frame()
                table = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
                out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
                out.close()
                out = None

        for batch in batches:
            for page_id, url, payload, digest, original in zip(*(batch.column(i) for i in range(5))):
                record = warc_record(page_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), original.as_py(), date)
                if out is None:
                    name, frames = f"{folder}/{uuid.uuid4().hex}.warc.zst", []
                    out = fs.open_output_stream(f"{root}/{name.rpartition('/')[2]}", compression=None)
                rows.append((page_id.as_py(), name, len(frames), filled, len(record)))
                frame.append(record)
                filled += len(record)
                if filled >= frame_bytes:
                    end_frame()
                    if sum(f[0] for f in frames) >= archive_bytes:
                        end_archive()
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))], names=["page_id", "archive", "frame", "offset", "length"])
                rows = []
        end_archive()

    return written(records.select("page_id", "url", "payload", "digest", "original").mapInArrow(write, INDEX), "warc_index")


def seek_table(file) -> list[tuple[int, int, int]]:
    """Start, compressed and plain size of every frame of an open archive, from its last bytes."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    file.seek(size - 9 - 8 * count)
    data, start, out = file.read(8 * count), 0, []
    for packed, plain in struct.iter_unpack("<II", data):
        out.append((start, packed, plain))
        start += packed
    return out


def _page_id(record_id: str) -> int | None:
    """The page in a bracketed record id; pages without an id are written as ``None``."""
    page = record_id[1:-1].removeprefix(_RECORD_ID)
    return None if page == "None" else int(page)


def parse_record(data: bytes) -> dict:
    """Headers and payload of one record."""
    head, _, block = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    return {
        "page_id": _page_id(headers["WARC-Record-ID"]),
        "record_type": headers["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:") if headers["WARC-Type"] == "revisit" else hashlib.sha1(payload).hexdigest(),
        "refers_to": _page_id(headers["WARC-Refers-To"]) if "WARC-Refers-To" in headers else None,
        "payload": payload,
    }


def read_records(index: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the indexed records, fetching only the frames that hold them.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``
    and, if asked for, the payload; a revisit has none.  Digests of responses
    are computed from what was read.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + (", payload binary" if with_payload else "")
    names = [c.split()[0] for c in schema.split(", ")]
    types = {"payload_digest": pa.string(), "record_type": pa.string(), "payload": pa.binary()}

    def read(batches):
        coder, at, file, frames, plain = zstandard.ZstdDecompressor(), (None, None), None, [], b""
        for batch in batches:
            rows = []
            for archive, frame, offset, length in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if at[0] != archive:
                    fs, path = pyarrow.fs.FileSystem.from_uri(archive)
                    file = fs.open_input_file(path)
                    frames = seek_table(file)
                if at != (archive, frame):
                    start, packed, size = frames[frame]
                    file.seek(start)
                    plain, at = coder.decompress(file.read(packed), max_output_size=size), (archive, frame)
                rows.append(parse_record(plain[offset : offset + length]))
            yield pa.record_batch([pa.array([r[n] for r in rows], types.get(n, pa.int64())) for n in names], names=names)

    # Records of a frame stay together, so each frame is fetched once.
    return index.select("archive", "frame", "offset", "length").repartition("archive", "frame").sortWithinPartitions("archive", "frame", "offset").mapInArrow(read, schema)
