"""Write pages as WARC archives, index them in two levels, and read captures back by URL.

An archive is a set of WARC files whose records are compressed one by one, so
each can be read alone. The index lists the captures sorted by reversed host and
path, which keeps a site together. Its lines are cut into compressed blocks, and
a sparse directory has the first key of each block. A look-up finds the index
part, then the block in the directory, then the line in the block, each by
binary search, and reads only the bytes of that record. Equal payloads are
stored once; later records refer to the one that holds them.
"""

from __future__ import annotations

import base64
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.tables import Workspace, map_arrow
from tillstream.session import run_folder
from tillstream.sources.tables import read_table

# Index lines per compressed block.
BLOCK_LINES = 1000
LEVEL = 1


def url_key(url: Column) -> Column:
    """A URL with its host reversed (``https://a.example.com/x`` gives ``com,example,a)/x``), as capture indexes sort it."""
    text = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(text, r"^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(text, r"^[^/?#]*", ""))


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record(page: int | None, url: str, date: str, kind: str, digest: str, size: int, refers_to: int | None, payload: bytes) -> bytes:
    """One compressed WARC record; a revisit has headers only."""
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Capture: {json.dumps([page, refers_to])}",
        f"X-Payload-Length: {size}", "Content-Type: text/html; charset=utf-8",
    ]
    if kind == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = "\r\n".join([*lines, f"Content-Length: {len(payload)}"]).encode()
    squeeze = zlib.compressobj(LEVEL, wbits=31)
    return squeeze.compress(head + b"\r\n\r\n" + payload + b"\r\n\r\n") + squeeze.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a compressed record."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.partition(": ")[::2] for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def one_line(text: str | None) -> str:
    """A URL as a header can hold it: control characters are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in text or "")


def write_archive(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0,
    date: str = "2025-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record per page and return the captures: (url_key, page, file, offset, length).

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest key is stored whole and the others refer to it. The payload is the
    page's text in UTF-8; null is empty. Every repeated row has a record; copies
    of the stored page are stored whole too.
    """
    space = Workspace(pages.sparkSession, "warc")
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(key).cast("long").alias("page"), F.col(url).alias("url"), url_key(F.col(url)).alias("url_key"), F.col(html).alias("html"),
        F.unhex(F.sha1(body)).alias("digest"), F.octet_length(body).alias("size"),
    )
    # One row per payload that occurs more than once; pages with other payloads need no partner.
    held = rows.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.max("page").alias("holder"), F.count("*").alias("n"))
    held = space.save(held.where("n > 1").drop("n"), "holders")
    typed = rows.join(space.hint(held, "holders"), "digest", "left").withColumn(
        "refers_to", F.expr("if(holder is null or page <=> holder, null, holder)")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                spots = []
                for page, link, text, digest, size, refers_to in zip(*(batch[c] for c in ("page", "url", "html", "digest", "size", "refers_to")), strict=True):
                    refers_to = refers_to.as_py()
                    payload = b"" if refers_to is not None or not text.is_valid else text.as_buffer().to_pybytes()
                    kind = "response" if refers_to is None else "revisit"
                    data = record(page.as_py(), one_line(link.as_py()), date, kind, base32_digest(digest.as_py()), size.as_py(), refers_to, payload)
                    out.write(data)
                    spots.append((at, len(data)))
                    at += len(data)
                yield pa.RecordBatch.from_pydict({
                    "url_key": batch["url_key"], "page": batch["page"], "file": [name] * len(spots),
                    "offset": pa.array([x for x, _ in spots], pa.int64()), "length": pa.array([x for _, x in spots], pa.int64()),
                })

    typed = typed.select("page", "url", "url_key", "html", "digest", "size", "refers_to")
    return space.save(map_arrow(typed, write, "url_key string, page long, file string, offset long, length long"), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into compressed blocks; return the index parts as (first, path).

    Each part is a file of blocks and a directory with the first key, offset and
    length of each block. Captures of one URL are also sorted by page, so a URL
    with very many captures can lie in several parts.
    """
    ordered = captures.repartitionByRange("url_key", "page").sortWithinPartitions("url_key", "page", "file", "offset")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        path, at, directory, lines = uuid.uuid4().hex, 0, [], []

        with system.open_output_stream(f"{root}/{path}.blocks") as out:

            def close_block() -> None:
                nonlocal at
                data = zlib.compress(json.dumps(lines).encode(), LEVEL)
                out.write(data)
                directory.append((lines[0][:2], at, len(data)))
                at += len(data)
                lines.clear()

            for batch in batches:
                for row in zip(*(batch[c].to_pylist() for c in ("url_key", "page", "file", "offset", "length")), strict=True):
                    lines.append((row[0], sort_page(row[1]), *row[2:]))
                    if len(lines) == BLOCK_LINES:
                        close_block()
            if lines:
                close_block()
        if directory:
            with system.open_output_stream(f"{root}/{path}.directory") as out:
                out.write(json.dumps(directory).encode())
            first = directory[0][0]
            yield pa.RecordBatch.from_pydict({"url_key": [first[0]], "page": [first[1]], "path": [path]})
        else:
            system.delete_file(f"{root}/{path}.blocks")

    return map_arrow(ordered, write, "url_key string, page long, path string")


def sort_page(page: int | None) -> int:
    """A page's place among captures of one URL; null comes first, as Spark sorts it."""
    return -(1 << 63) if page is None else page


def bytes_order(place: tuple[str, int]) -> tuple[bytes, int]:
    """Spark sorts text by its UTF-8 bytes."""
    return place[0].encode(), place[1]


class CaptureIndex:
    """Looks up captures; keeps the directory and the block used last, as look-ups come in key order."""

    def __init__(self, folder: str, parts: list[tuple[str, int, str]]):
        self.system, self.root = fs.FileSystem.from_uri(folder)
        self.paths = [x[2] for x in parts]
        self.firsts = [bytes_order((x[0], x[1])) for x in parts]
        self.part = self.block = None

    def find(self, url_key: str, page: int | None) -> list[tuple[str, int, int]]:
        """(file, offset, length) of each capture of this URL and page."""
        place = bytes_order((url_key, sort_page(page)))
        found, part = [], max(0, bisect_left(self.firsts, place) - 1)
        while part < len(self.paths) and self.firsts[part] <= place:
            self._open(part)
            block = max(0, bisect_left(self.starts, place) - 1)
            while block < len(self.starts) and self.starts[block] <= place:
                self._load(block)
                found += [tuple(x[2:]) for x in self.lines[bisect_left(self.keys, place) : bisect_right(self.keys, place)]]
                block += 1
            part += 1
        return found

    def _open(self, part: int) -> None:
        if part != self.part:
            with self.system.open_input_file(f"{self.root}/{self.paths[part]}.directory") as file:
                self.directory = json.loads(file.read())
            self.starts = [bytes_order(x[0]) for x in self.directory]
            self.blocks = self.system.open_input_file(f"{self.root}/{self.paths[part]}.blocks")
            self.part, self.block = part, None

    def _load(self, block: int) -> None:
        if block != self.block:
            _, offset, length = self.directory[block]
            self.lines = json.loads(zlib.decompress(self.blocks.read_at(length, offset)))
            self.keys, self.block = [bytes_order(x[:2]) for x in self.lines], block


def read_captures(wanted: DataFrame, parts: DataFrame, index: str, archive: str) -> DataFrame:
    """Read the records of wanted (url_key, page) captures.

    Returns (page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    payload). A capture that is not in the index gives no row. The list of index
    parts is on the driver: one row per part.
    """
    listed = sorted(map(tuple, parts.collect()), key=lambda x: bytes_order(x[:2]))
    ordered = wanted.select("url_key", "page").distinct().repartitionByRange("url_key", "page").sortWithinPartitions("url_key", "page")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = CaptureIndex(index, listed)
        for batch in batches:
            spots = [x for row in zip(batch["url_key"].to_pylist(), batch["page"].to_pylist(), strict=True) for x in captures.find(*row)]
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([x[0] for x in spots], pa.string()), "offset": pa.array([x[1] for x in spots], pa.int64()),
                "length": pa.array([x[2] for x in spots], pa.int64()),
            })

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(archive)
        name, file = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length")), strict=True):
                if path != name:
                    name, file = path, system.open_input_file(f"{root}/{path}")
                headers, payload = parse_record(file.read_at(length, offset))
                page, refers_to = json.loads(headers["X-Capture"])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                rows.append((page, headers["WARC-Target-URI"], int(headers["X-Payload-Length"]), digest, headers["WARC-Type"], refers_to, payload))
            for at in range(0, len(rows), 1000):
                columns = list(zip(*rows[at : at + 1000], strict=True))
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], RECORD_COLUMNS)

    # Records are read file by file and in order, so that one pass over each file serves all its captures.
    spots = map_arrow(ordered, find, "file string, offset long, length long")
    # The places are few bytes but the records are not, so they stay in as many parts as shuffles have.
    spots = spots.repartition(int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file").sortWithinPartitions("file", "offset")
    return map_arrow(
        spots, read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


RECORD_COLUMNS = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of ``pages``, look each up by its URL, and return what its record says."""
    pages = read_table(spark, folder, "pages")
    root = run_folder(spark, "page-archive")
    captures = write_archive(pages, f"{root}/archive")
    parts = Workspace(spark, "page-index").save(write_index(captures, f"{root}/index"), "parts")
    wanted = pages.select(url_key(F.col("url")).alias("url_key"), F.col("page_id").cast("long").alias("page"))
    return read_captures(wanted, parts, f"{root}/index", f"{root}/archive").drop("url", "payload")
