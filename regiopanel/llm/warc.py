"""WARC archives as seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each holding whole WARC
records, and ends with the seek table of the Zstandard seekable format in a
skippable frame. The index says for each record in which frame of which file it
lies and where in that frame, so one record is read without the rest.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.sources import workspace

#: Skippable frame and seek table footer of the Zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

INDEX_TYPE = "page_id long, file string, frame int, start long, length long"
RECORD_TYPE = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
URL_SAFE = "%/:=&?~#+!$,;'@()*[]|"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class BundleWriter:
    """Writes records to one file, a frame for every ``frame_bytes`` of them."""

    def __init__(self, path: str, frame_bytes: int):
        system, inner = _open(path)
        self.path, self.frame_bytes, self.written = path, frame_bytes, 0
        self.out = system.open_output_stream(inner, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.pending, self.size = [], 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame number, start in the frame, length."""
        place = len(self.frames), self.size, len(record)
        self.pending.append(record)
        self.size += len(record)
        if self.size >= self.frame_bytes:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        if self.pending:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.pending))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.written += len(packed)
            self.pending, self.size = [], 0

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        system, inner = _open(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.places, at = [], 0
        for packed, plain in struct.iter_unpack("<II", table):
            self.places.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)


def _urn(page_id) -> str:
    return f"<urn:x-page:{'none' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "none>").rpartition(":")[2].rstrip(">")
    return None if number == "none" else int(number)


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit carries the HTTP header of the response but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = quote(url, safe=URL_SAFE) if url else _urn(page_id)[1:-1]
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _urn(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", target), ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode())]
    if revisit:
        fields += [("WARC-Refers-To", _urn(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of a frame as ``RECORD_TYPE`` rows; a response whose digest does not fit its payload is an error."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        warc = _fields(data[at:end])
        block = data[end + 4:end + 4 + int(warc["Content-Length"])]
        at = end + 4 + len(block) + 4
        head, _, payload = block.partition(b"\r\n\r\n")
        revisit = warc["WARC-Type"] == "revisit"
        digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {warc['WARC-Record-ID']} does not fit its digest")
        yield (_page_id(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], warc["WARC-Type"], _page_id(warc.get("WARC-Refers-To")),
               digest, int(_fields(head)["Content-Length"]), None if revisit else payload)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 20,
    file_bytes: int = 1 << 28,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into ``folder``; returns the index.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, that with the largest
    ``page_id`` is a response and the others revisit it; rows that repeat that id are responses too,
    and so are all rows of a payload without any id. Null html is an empty payload.

    ``folder`` must be reachable from all executors by a URI that ``pyarrow.fs`` opens. A task that
    is run again writes a new file; the index, stored beside the files, names only those of the
    tasks that finished, so files left by lost executors are never read.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    large = pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    same = large.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        for batch in batches:
            index = []
            for page_id, url, text, first_id in zip(*(batch[c] for c in ("page_id", "url", "html", "first_id"))):
                page_id, first_id = (None if pd.isna(x) else int(x) for x in (page_id, first_id))
                if writer is None:
                    writer = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst", frame_bytes)
                revisit = first_id is not None and first_id != page_id
                record = make_record(page_id, url, text.encode("utf-8"), first_id, revisit, date)
                index.append((page_id, writer.path, *writer.add(record)))
                if writer.written >= file_bytes:
                    writer.close()
                    writer = None
            yield pd.DataFrame(index, columns=["page_id", "file", "frame", "start", "length"]).astype({"page_id": "Int64"})
        if writer is not None:
            writer.close()

    system, inner = _open(folder)
    system.create_dir(inner)
    # Ids travel as text: pandas would turn longs beside nulls into doubles and round them.
    joined = rows.join(same, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html", F.col("first_id").cast("string"))
    joined.mapInPandas(write, INDEX_TYPE).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the indexed files, read a frame at a time."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, reader = None, None
        for batch in batches:
            for file, frame in zip(batch["file"], batch["frame"]):
                if file != path:
                    path, reader = file, BundleReader(file)
                yield _table(parse_records(reader.frame(frame)))

    frames = index.select("file", "frame").distinct()
    return frames.sortWithinPartitions("file", "frame").mapInPandas(read, RECORD_TYPE)


def read_records(index: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Only the records of the given ``page_id`` values, cut from their frames by the index."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (file, frame), wanted in batch.groupby(["file", "frame"]):
                data = BundleReader(file).frame(int(frame))
                for start, length in zip(wanted["start"], wanted["length"]):
                    yield _table(parse_records(data[start:start + length]))

    found = index.join(page_ids.select("page_id").distinct(), "page_id", "left_semi")
    return found.select("file", "frame", "start", "length").mapInPandas(read, RECORD_TYPE)


def _table(records: Iterator[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in RECORD_TYPE.split(", ")]
    return pd.DataFrame(list(records), columns=names, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})


def new_folder(spark) -> str:
    """A fresh folder for archives in the cluster's shared folder."""
    return workspace.new_dir(spark, "warc")
