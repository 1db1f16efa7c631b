"""Web archives: writing pages as gzip-compressed WARC records and reading archives in byte ranges.

A record is one gzip member, so a reader can start at any member.  Tasks read byte ranges of the
files: each looks for the gzip magic number, decodes a candidate member's start to see whether a
WARC header follows, and then owns every record that starts inside its range, also when the record
ends beyond it.  No index and no pass over whole files is needed.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.files import opened, write_whole

#: The first three bytes of a gzip member that holds deflated data.
MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
SPLIT_BYTES = 64 << 20
#: Smaller payloads are always stored whole: a revisit record would save nothing.
REVISIT_BYTES = 1000

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def with_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Mark repeated payloads.  Input: record_id long, target_uri string, payload binary.

    Adds payload_digest, payload_bytes and refers_to: the largest record_id among equal payloads
    of at least ``least`` bytes, null on that record itself and on smaller payloads.  A null payload is
    empty.  Rows that repeat the largest record_id stay whole too, and so do rows without an id.
    """
    rows = pages.select(
        "record_id", "target_uri", F.coalesce("payload", F.lit(b"")).alias("payload")
    ).withColumn("payload_digest", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    last = (
        rows.where(F.col("payload_bytes") >= least)
        .groupBy("payload_digest").agg(F.max("record_id").alias("last_id"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    return rows.join(last, "payload_digest", "left").select(
        *rows.columns, F.when(F.col("record_id") < F.col("last_id"), F.col("last_id")).alias("refers_to")
    )


def _member(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', v)}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", *lines, f"Content-Length: {len(block)}", "", ""])
    packed = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packed.compress(head.encode() + block + b"\r\n\r\n") + packed.flush()


def _record(row) -> bytes:
    """One response or revisit record.  A revisit keeps the HTTP header, and with it the payload's length, but no payload."""
    revisit = isinstance(row.refers_to, str)
    name = lambda n: f"<urn:page:{n}>" if isinstance(n, str) else None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    return _member("revisit" if revisit else "response", {
        "WARC-Record-ID": name(row.record_id) or "<urn:page:none>",
        "WARC-Target-URI": row.target_uri if isinstance(row.target_uri, str) else None,
        "WARC-Refers-To": name(row.refers_to),
        "WARC-Payload-Digest": f"sha1:{row.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }, block if revisit else block + row.payload)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``with_revisits`` as a record, one archive a task, below ``folder``.

    Returns (file, bytes, records), a row for each archive, which is computed, and the archives written, when it is read.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, count = TaskContext.get(), 0
        name = f"{folder}/pages-{task.partitionId():06d}.warc.gz"

        def fill(stream) -> None:
            nonlocal count
            stream.write(_member("warcinfo", {"WARC-Record-ID": f"<urn:archive:{task.partitionId()}>", "Content-Type": "application/warc-fields"}, b"format: WARC/1.1\r\n"))
            for frame in frames:
                for row in frame.itertuples(index=False):
                    stream.write(_record(row))
                count += len(frame)

        write_whole(name, str(task.taskAttemptId()), fill)
        store, path = opened(name)
        yield pd.DataFrame({"file": [name], "bytes": [store.get_file_info(path).size], "records": [count]})

    ids = pages.withColumns({c: F.col(c).cast("string") for c in ("record_id", "refers_to")})  # pandas would round them
    return ids.mapInPandas(write, "file string, bytes long, records long")


class _Window:
    """A file read forwards in pieces, with what has been read and not yet used."""

    def __init__(self, stream, start: int):
        self.stream, self.start, self.held = stream, start, b""
        stream.seek(start)

    def more(self) -> bool:
        piece = self.stream.read(READ_BYTES)
        self.held += piece
        return bool(piece)

    def skip(self, n: int) -> None:
        self.held, self.start = self.held[n:], self.start + n


def _starts_record(window: _Window, at: int) -> bool:
    """Whether the bytes at ``at`` decode as a gzip member whose text begins with a WARC header."""
    decoder, text, used = zlib.decompressobj(31), b"", at
    while len(text) < 5:
        if used >= len(window.held) and not window.more():
            return False
        try:
            text += decoder.decompress(window.held[used:used + 4096], 64)
        except zlib.error:
            return False
        used += 4096
        if decoder.eof:
            break
    return text[:5] == b"WARC/"


def _find_record(window: _Window, end: int) -> bool:
    """Move to the first record that starts before ``end``; false if there is none."""
    while True:
        at = window.held.find(MAGIC)
        if at < 0:
            keep = len(MAGIC) - 1
            window.skip(max(0, len(window.held) - keep))
            if window.start >= end or not window.more():
                return False
        elif window.start + at >= end:
            return False
        elif _starts_record(window, at):
            window.skip(at)
            return True
        else:
            window.skip(at + 1)


def _next_member(window: _Window) -> bytes | None:
    """The next member's text, or null at the end of the file."""
    if not window.held and not window.more():
        return None
    decoder, parts = zlib.decompressobj(31), []
    while True:
        size = len(window.held)
        parts.append(decoder.decompress(window.held))
        window.skip(size - len(decoder.unused_data))
        if decoder.eof:
            return b"".join(parts)
        if not window.more():
            raise EOFError(f"the archive ends inside the record before byte {window.start}")


def _false_chain(stream, start: int, end: int) -> int | None:
    """Where to search on if the record at ``start`` belongs to an archive stored inside a record; else null.

    Records follow one another up to the end of a range.  Those of a stored archive end where the record that holds them goes on.
    """
    window = _Window(stream, start)
    while window.start < end:
        at = window.start
        try:
            if _next_member(window) is None:
                return None
        except zlib.error:
            return at + 1
        except EOFError:
            return None  # a cut-off archive, which reading reports
    return None


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs if k}


def _parsed(file: str, offset: int, text: bytes, payloads: bool) -> tuple | None:
    head, _, rest = text.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    if kind == "revisit":
        length = _fields(http).get("content-length")
        size, digest, payload = int(length) if length else None, fields.get("warc-payload-digest", "").removeprefix("sha1:"), None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return (file, offset, kind, fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"), size, digest, payload if payloads else None)


def read_archives(spark: SparkSession, archives: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records of archives given as (file string, bytes long).

    Each file is cut into ranges of ``split_bytes``, which tasks read side by side.  Records of an archive that is itself the payload of a
    record are not returned, as long as it is shorter than a range.  The digest and the
    length are those of the payload that was read; a revisit carries those of the payload it repeats.
    Without ``payloads`` the payload column is null and is never sent to Spark.  Columns: RECORD_SCHEMA.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for frame in frames:
            for file, start, end in zip(frame.file, frame.start, frame.end):
                store, path = opened(file)
                with store.open_input_file(path) as stream:
                    window, rows, held = _Window(stream, int(start)), [], 0
                    found = _find_record(window, end)
                    while found and start and (onward := _false_chain(stream, window.start, end)):
                        window = _Window(stream, onward)
                        found = _find_record(window, end)
                    if found and start:
                        window = _Window(stream, window.start)
                    while found and window.start < end:
                        offset = window.start
                        text = _next_member(window)
                        if text is None:
                            break
                        if row := _parsed(file, offset, text, payloads):
                            rows.append(row)
                            held += len(text) if payloads else 200
                        if held > READ_BYTES * 8:
                            yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = archives.select("file", "bytes", starts.alias("start")).select(
        "file", "start", F.least("bytes", F.col("start") + split_bytes).alias("end")
    )
    tasks = ranges.count()  # with a fixed number, Spark doesn't merge ranges, whose rows are tiny, into one task
    return ranges.repartition(max(1, tasks)).mapInPandas(read, RECORD_SCHEMA)


def page_id(record_name: str):
    """The number in a record name that ``write_archives`` made."""
    return F.regexp_extract(record_name, r"^<urn:page:(-?\d+)>$", 1)
