"""Web archives whose records can be read one by one.

Many archives are one gzip stream over the whole file, so that a record can only
be reached by inflating all before it. The normaliser inflates such a file once,
rewrites each record as a gzip member of its own, and writes an index of where
the members lie beside it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.llm import text as tx
from galley.llm.files import create, located
from galley.llm.storage import written
from galley.session import new_run_dir
from galley.sources.tables import read_table

# Equal payloads are stored once from this size on.
MIN_REVISIT = 1000
# A new archive is begun beyond this many bytes of records.
ARCHIVE_BYTES = 256 << 20
# Bytes read from an archive at a time, and compressed bytes that a reading task takes.
READ_BYTES = 1 << 20
TASK_BYTES = 32 << 20
GZIP = 31  # zlib's window setting for streams with a gzip header
GAP = b"\r\n\r\n"
LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MEMBERS = "file string, at long, size long, record_id string"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def record(fields: dict[str, object], payload: bytes) -> bytes:
    """A WARC record; fields that are None are left out."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, f"Content-Length: {len(payload)}"]).encode() + GAP + payload + GAP


def fields_of(data: bytes) -> dict[str, str]:
    """The fields of one record by their names in lower case, in whatever order they come."""
    lines = data[:data.index(GAP)].decode().split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """The fields and the payload of one record."""
    fields, start = fields_of(data), data.index(GAP) + len(GAP)
    return fields, data[start:start + int(fields["content-length"])]


def with_originals(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, its SHA-1 ``digest``, and ``original``: the
    largest ``page_id`` with the same payload, where that is large and repeated.

    Payloads are counted by digest before anything is joined, so one that very
    many pages share costs no more than others.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    repeated = (pages.where(F.octet_length("html") >= MIN_REVISIT).groupBy("digest")
                     .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return pages.join(written(repeated, "repeated-payloads"), "digest", "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages to archives of one gzip stream each; returns their paths
    as ``file``. A page with a larger twin becomes a revisit of it, without payload."""
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        name, size, file, stream = f"pages-{TaskContext.get().partitionId():05d}.warc.gz", 0, None, None
        for chunk in tx.chunks(batches, "html"):
            if file is None:
                path, file = create(folder, name)
                stream = zlib.compressobj(6, zlib.DEFLATED, GZIP)
            for page in chunk.to_pylist():
                revisit = page["original"] not in (None, page["page_id"])
                data = record({
                    "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<page:{page['page_id']}>",
                    "WARC-Date": date, "WARC-Profile": SAME_PAYLOAD if revisit else None,
                    "WARC-Refers-To": f"<page:{page['original']}>" if revisit else None,
                    "WARC-Target-URI": None if page["url"] is None else " ".join(page["url"].split()),
                    "WARC-Payload-Digest": f"sha1:{page['digest']}", "X-Payload-Length": len(page["html"]),
                }, b"" if revisit else page["html"])
                file.write(stream.compress(data))
                size += len(data)
            if size >= ARCHIVE_BYTES:
                file.write(stream.flush())
                file.close()
                yield pa.RecordBatch.from_pydict({"file": [path]})
                size, file = 0, None
        if file is not None:
            file.write(stream.flush())
            file.close()
            yield pa.RecordBatch.from_pydict({"file": [path]})

    return written(pages.mapInArrow(write, "file string"), "archives")


def records_in(path: str) -> Iterator[bytes]:
    """The records of an archive, inflated in one pass with bounded memory."""
    system, local = located(path)
    inflate, held = zlib.decompressobj(GZIP), bytearray()
    with system.open_input_stream(local, compression=None) as file:
        while data := file.read(READ_BYTES):
            while data:
                held += inflate.decompress(data)
                data = inflate.unused_data
                if data:
                    inflate = zlib.decompressobj(GZIP)
            at = 0
            while (gap := held.find(GAP, at)) >= 0:
                end = gap + len(GAP) + int(LENGTH.search(held, at, gap)[1]) + len(GAP)
                if end > len(held):
                    break
                yield bytes(held[at:end])
                at = end
            del held[:at]
    if held or not inflate.eof:
        raise EOFError(f"{path} ends within a record")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (``file``) with one gzip member per record.

    Returns the members' ``file``, offset ``at``, ``size`` and ``record_id``. The
    same index is written as a text file beside each new archive.
    """
    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (path for batch in batches for path in batch.column("file").to_pylist()):
            path, file = create(folder, "records.warc.gz")
            at, rows = 0, []
            with file:
                for data in records_in(source):
                    stream = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                    member = stream.compress(data) + stream.flush()
                    file.write(member)
                    rows.append((path, at, len(member), fields_of(data).get("warc-record-id")))
                    at += len(member)
            system, local = located(f"{path}.index")
            with system.open_output_stream(local) as index:
                index.write("".join(f"{at} {size} {name}\n" for _, at, size, name in rows).encode())
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(("file", "at", "size", "record_id"), zip(*rows))))

    # One archive a task: a stream can't be entered in the middle.
    spread = archives.repartition(max(1, archives.count()))
    return written(spread.mapInArrow(rewrite, MEMBERS), "members")


def read_records(members: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per member, read from its place in its archive.

    Digest and length are those of the full payload, also for a revisit, whose
    own payload is empty. A payload that doesn't match its digest raises. Records
    of other archives have no ``page_id``, and the digest of what they hold.
    ``payload`` is null if ``payloads`` is false.
    """
    tasks = 1 + (members.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES
    spread = members.repartitionByRange(tasks, "file", "at").sortWithinPartitions("file", "at")
    return spread.mapInArrow(_reader(payloads), RECORDS)


def _reader(payloads: bool) -> Callable:
    page = lambda name: int(name[6:-1]) if re.fullmatch(r"<page:-?\d+>", name or "") else None

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (batch.slice(i, 500) for batch in batches for i in range(0, batch.num_rows, 500)):
            rows = []
            for path, members in groupby(chunk.to_pylist(), lambda row: row["file"]):
                system, local = located(path)
                with system.open_input_file(local) as file:
                    for row in members:
                        fields, payload = parse(zlib.decompress(file.read_at(row["size"], row["at"]), GZIP))
                        digest, kind, found = fields.get("warc-payload-digest", ""), fields["warc-type"], hashlib.sha1(payload)
                        own = "x-payload-length" in fields
                        digest = digest.removeprefix("sha1:") if own else found.hexdigest()
                        if kind == "response" and found.hexdigest() != digest:
                            raise ValueError(f"damaged record {row['record_id']} in {path}")
                        rows.append((page(fields["warc-record-id"]), fields.get("warc-target-uri"),
                                     int(fields.get("x-payload-length", len(payload))), digest, kind, page(fields.get("warc-refers-to")),
                                     payload if payloads else None))
            columns = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                                 ("payload_digest", pa.string()), ("record_type", pa.string()),
                                 ("refers_to", pa.int64()), ("payload", pa.binary())])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), columns)], schema=columns)
    return read


def archived(pages: DataFrame) -> DataFrame:
    """Archive pages, normalise the archives, and return the index of members.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null page has an empty payload. Repeated rows give a record each; an empty
    table gives none.
    """
    folder = new_run_dir(pages.sparkSession, "warc")
    return normalise(write_archives(with_originals(pages), folder), folder)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """The records of the whole ``pages`` table, written to archives and read back."""
    return read_records(archived(read_table(spark, root, "pages")), payloads=False).drop("payload", "url")
