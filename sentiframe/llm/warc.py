"""Writing pages to WARC archives and reading them back.

Every record is a gzip member of its own.  The reader goes through an archive
once, decompresses in pieces, takes each record's block by its content length
and checks its digests, so it never holds more than one record.

Odd input: a null html is an empty payload; a null url leaves out the target
address; repeated ids give repeated records; an empty table writes no archive
and reads back as an empty table; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.sources.storage import materialize, new_folder
from sentiframe.sources.tables import read_table, spread

#: Payloads shorter than this are always stored in full.
MIN_REVISIT_BYTES = 100
#: An archive is closed and a new one begun at this many compressed bytes.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_SPACE = 1 << 64

ARCHIVE_SCHEMA = "path string, n_records long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
    " payload_digest string, intact boolean, payload binary"
)


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def record_id(page_id: int) -> str:
    """A record's identifier; it holds the page's id."""
    return f"<urn:uuid:{uuid.UUID(int=page_id % ID_SPACE)}>"


def page_of(identifier: str) -> int:
    """The page id inside a record identifier."""
    number = uuid.UUID(identifier.strip("<>").removeprefix("urn:uuid:")).int
    return number - ID_SPACE if number >= ID_SPACE // 2 else number


def _sha256(data: bytes) -> str:
    return "sha256:" + hashlib.sha256(data).hexdigest()


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of ``refers_to`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": _sha256(payload),
        "WARC-Block-Digest": _sha256(block),
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, read piece by piece."""
    waiting = b""
    while waiting := waiting or stream.read(READ_BYTES):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not waiting and not (waiting := stream.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(waiting))
            waiting = member.unused_data
        yield b"".join(parts)


def read_records(stream) -> Iterator[Record]:
    """The records of an open archive in order; a broken frame raises ValueError."""
    for member in _members(stream):
        head, found, rest = member.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        if not found or not version.startswith("WARC/"):
            raise ValueError("a record does not begin with a WARC header")
        headers = {name: value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(headers["Content-Length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is not as long as it says")
        yield Record(headers, rest[:length])


def decode_page(record: Record) -> tuple:
    """A record as a row of ``RECORD_SCHEMA``; ``intact`` tells whether its digests hold."""
    headers = record.headers
    http, _, payload = record.block.partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)^content-length:\s*(\d+)", http, re.MULTILINE).group(1))
    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"]
    intact = _sha256(record.block) == headers["WARC-Block-Digest"]
    if kind == "response":
        intact = intact and len(payload) == length and _sha256(payload) == digest
    refers = headers.get("WARC-Refers-To")
    return (
        page_of(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), kind,
        None if refers is None else page_of(refers), length, digest.removeprefix("sha256:"), intact, payload,
    )


def _open(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_partition(batches: Iterable[pd.DataFrame], folder: str, date: str) -> Iterator[pd.DataFrame]:
    """Write a partition's pages to archives of its own; yield a row per finished archive."""
    archive, path, count, size = None, "", 0, 0
    for batch in batches:
        for page_id, url, payload, refers_to in batch.itertuples(index=False, name=None):
            if archive is None:
                path, count, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                store, inside = _open(path)
                store.create_dir(inside.rpartition("/")[0], recursive=True)
                archive = store.open_output_stream(inside, compression=None)
            first = None if refers_to is None or pd.isna(refers_to) else int(refers_to)
            member = encode_record(int(page_id), url, payload or b"", first, date)
            archive.write(member)
            count, size = count + 1, size + len(member)
            if size >= ARCHIVE_BYTES:
                archive.close()
                archive = None
                yield pd.DataFrame({"path": [path], "n_records": [count]})
    if archive is not None:
        archive.close()
        yield pd.DataFrame({"path": [path], "n_records": [count]})


def _read_archives(batches: Iterable[pd.DataFrame], payloads: bool) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(",")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=names)
        return out.astype({"refers_to": "Int64"})

    for batch in batches:
        for path in batch["path"]:
            store, inside = _open(path)
            rows, size = [], 0
            with store.open_input_stream(inside, compression=None) as stream:
                for record in read_records(stream):
                    row = decode_page(record)
                    rows.append(row if payloads else (*row[:-1], None))
                    size += 200 + len(record.block) * payloads
                    if size >= BATCH_BYTES:
                        yield frame(rows)
                        rows, size = [], 0
            if rows:
                yield frame(rows)


def find_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Rows (page_id, url, payload, refers_to): copies of a payload refer to its smallest page id.

    Only digests are grouped.  The join back may meet one payload on very many
    pages; adaptive execution splits such a digest over tasks.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(
        "page_id", "url", payload.alias("payload"),
        F.when(F.octet_length(payload) >= min_bytes, F.sha2(payload, 256)).alias("digest"),
    )
    first = (
        rows.where("digest IS NOT NULL").groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    return rows.join(first, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages to ``.warc.gz`` files under a shared folder and return the list of archives.

    Each task attempt writes files under new names and only finished attempts
    enter the returned list, so a lost executor leaves no half archive in it.
    """
    listed = find_revisits(pages).mapInPandas(lambda it: _write_partition(it, folder, date), ARCHIVE_SCHEMA)
    return materialize(listed, "warc-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read listed archives (column ``path``), one archive after another in each task."""
    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks).mapInPandas(
        lambda it: _read_archives(it, payloads), RECORD_SCHEMA
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to an archive, read the archives back and describe each record."""
    pages = spread(read_table(spark, data_dir, "pages"))
    archives = write_archives(pages, new_folder(spark, "warc"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact"
    )
