"""Web archives (WARC) with a two-level capture index.

Pages are written as gzip members of WARC files; a payload that another page already has
becomes a revisit record. The index lists all captures by reversed-host URL key in
compressed blocks and ends with a sparse directory of the blocks' first keys. A lookup
finds the index file, then the block by binary search, and reads only that block and the
record's own bytes.
"""

from __future__ import annotations

import bisect
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.ordering import settled
from wardline.session import fresh_folder, ship_to_executors
from wardline.sources.tables import table_path

MIN_SHARED_BYTES = 100
BLOCK_LINES = 1_000
CAPTURED_AT = "2000-01-01T00:00:00Z"
_GZIP = 31
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_OPEN_FILES = 32


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts reversed, then path and query, without scheme, port and fragment.

    Null, empty and unreadable URLs share the empty key.
    """
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return ""
    path = (parts.path or "/") + ("?" + parts.query if parts.query else "")
    return f"{host}){path}".replace("\n", "%0A").replace("\t", "%09") if host else ""


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page_id))}>"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without the payload if ``refers_to`` is given."""
    revisit = refers_to is not None
    body = _HTTP if revisit else _HTTP + payload
    target = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target or 'about:blank'}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if revisit:
        lines[3:3] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_record_id(refers_to)}",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one compressed record."""
    head, _, rest = zlib.decompress(data, _GZIP).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _new_file(folder: str, kind: str):
    """A file of this task attempt alone: a repeated task writes another one, and results name the right one."""
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    name = f"{kind}-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.gz"
    return name, files.open_output_stream(f"{root}/{name}", compression=None)


def _write_records(folder: str, date: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, at = None, None, 0
        for frame in frames:
            if out is None:
                name, out = _new_file(folder, "pages")
            captures = []
            for page in frame.itertuples():
                refers_to = None if pd.isna(page.refers_to) else int(page.refers_to)
                packer = zlib.compressobj(wbits=_GZIP)
                record = warc_record(page.page_id, page.url, page.payload, page.digest, refers_to, date)
                data = packer.compress(record) + packer.flush()
                out.write(data)
                captures.append((url_key(page.url), page.page_id, name, at, len(data)))
                at += len(data)
            yield pd.DataFrame(captures, columns=["key", "page_id", "file", "start", "length"])
        if out is not None:
            out.close()

    return run


def _write_index(folder: str, block_lines: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, at, held, directory = None, None, 0, [], []

        def write(lines: list) -> None:
            nonlocal at
            data = zlib.compress(json.dumps(lines).encode())
            out.write(data)
            directory.append([lines[0][:2], at, len(data)])
            at += len(data)

        for frame in frames:
            if out is None and len(frame):
                name, out = _new_file(folder, "index")
            held += frame.values.tolist()
            while len(held) >= block_lines:
                write(held[:block_lines])
                held = held[block_lines:]
        if out is not None:
            if held:
                write(held)
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data)
            out.close()
            first = directory[0][0]
            yield pd.DataFrame([(first[0], first[1], name, at, len(data))], columns=["key", "page_id", "file", "start", "length"])

    return run


_CAPTURE = "key string, page_id long, file string, start long, length long"


def write_archive(pages: DataFrame, folder: str, date: str = CAPTURED_AT, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Write pages as WARC files with their capture index; returns one row per index file.

    ``pages`` has ``page_id`` (unique), ``url``, ``payload`` (binary), ``digest`` (hex
    SHA-256) and ``refers_to`` (null for a response). ``folder`` is one that all executors
    share, as a path or a URI that pyarrow opens. No pages give no files and no rows.
    """
    captures = settled(
        pages.select("page_id", "url", "payload", "digest", "refers_to").mapInPandas(_write_records(folder, date), _CAPTURE)
    )
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return settled(ordered.mapInPandas(_write_index(folder, block_lines), _CAPTURE))


class _Ranges:
    """Reads byte ranges of the files in a folder, with a bounded number of them open."""

    def __init__(self, folder: str):
        self.files, self.root = pyarrow.fs.FileSystem.from_uri(folder)
        self.open: dict = {}

    def read(self, name: str, start: int, length: int) -> bytes:
        if name not in self.open:
            if len(self.open) >= _OPEN_FILES:
                self.open.pop(next(iter(self.open))).close()
            self.open[name] = self.files.open_input_file(f"{self.root}/{name}")
        self.open[name].seek(start)
        return self.open[name].read(length)


def _look_up(folder: str, index_files: list):
    firsts = [(r.key, r.page_id) for r in index_files]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranges = _Ranges(folder)
        shard = block = None
        directory, starts, lines, keys = [], [], [], []
        for frame in frames:
            found = []
            for key, page_id in zip(frame.key, frame.page_id):
                wanted = (key, page_id)
                at = bisect.bisect_right(firsts, wanted) - 1
                if at < 0:
                    continue
                if at != shard:
                    shard, block, row = at, None, index_files[at]
                    directory = json.loads(zlib.decompress(ranges.read(row.file, row.start, row.length)))
                    starts = [tuple(d[0]) for d in directory]
                at = bisect.bisect_right(starts, wanted) - 1
                if at != block:
                    block = at
                    lines = json.loads(zlib.decompress(ranges.read(index_files[shard].file, *directory[at][1:])))
                    keys = [tuple(line[:2]) for line in lines]
                at = bisect.bisect_left(keys, wanted)
                if at < len(keys) and keys[at] == wanted:
                    fields, payload = read_record(ranges.read(*lines[at][2:]))
                    found.append((page_id, fields["WARC-Type"], fields["WARC-Payload-Digest"].partition(":")[2], payload))
            yield pd.DataFrame(found, columns=["page_id", "record_type", "digest", "payload"])

    return run


def read_captures(requests: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """``page_id, record_type, digest, payload`` of each requested capture that the archive has.

    ``requests`` has ``url`` and ``page_id``; ``index`` is what ``write_archive`` returned.
    """
    files = index.orderBy("key", "page_id").collect()  # a row per index file
    keys = F.pandas_udf(lambda urls: urls.map(url_key), "string")
    wanted = requests.select(keys("url").alias("key"), "page_id")
    ordered = wanted.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return ordered.mapInPandas(_look_up(folder, files), "page_id long, record_type string, digest string, payload binary")


def with_payloads(pages: DataFrame, min_shared: int = MIN_SHARED_BYTES) -> DataFrame:
    """Pages ready for ``write_archive``: of equal payloads of ``min_shared`` bytes or more, all but the first refer to it.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    read = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long = read.where(F.octet_length("payload") >= min_shared).select("page_id", "digest")
    shared = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = long.join(shared, "digest").where("page_id != refers_to").select("page_id", "refers_to")
    return read.join(revisits, "page_id", "left")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive gives it back: payload size and digest, and the record it refers to."""
    ship_to_executors(spark)
    pages = spark.read.parquet(table_path(folder, "pages"))
    store = fresh_folder(spark, "archive")
    prepared = with_payloads(pages)
    index = write_archive(prepared, store)
    records = settled(
        read_captures(pages, index, store).select(
            "page_id", "record_type", "digest",
            F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("read_digest"),
        )
    )
    # Revisits name the payload by its digest; the response with it is the smallest page of that digest.
    responses = records.where("record_type = 'response'").groupBy(F.col("read_digest").alias("response_digest")).agg(
        F.min("page_id").alias("response_id"), F.first("bytes").alias("response_bytes")
    )
    revisit = F.col("record_type") == "revisit"
    return records.join(responses, F.col("digest") == F.col("response_digest"), "left").select(
        "page_id",
        F.when(revisit, F.col("response_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("response_digest")).otherwise(F.col("read_digest")).alias("payload_digest"),
        "record_type",
        F.when(revisit, F.col("response_id")).alias("refers_to"),
    )
