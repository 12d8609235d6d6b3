"""WARC archives compressed with a Zstandard dictionary.

An archive begins with a skippable frame that holds the dictionary, and every record
is a frame of its own, so single records can be read and archives joined.  Records
are so alike that a dictionary built from some of them shrinks each by far more than
compressing it alone would.

Spark's text writer stores the bytes: it reaches every file system, and a task that is
run again replaces its own archive.  It writes a separator after each value; here that
is an empty skippable frame, which readers of Zstandard pass over.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.llm.tables import Scratch, measured
from oenoml.llm.words import blocks
from oenoml.session import work_path
from oenoml.sources.tables import read_table

# The least payload that a later copy refers to instead of repeating it.
LEAST_COPY = 100
DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
# An empty skippable frame; all of its bytes are ASCII.
SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 112_640
SAMPLE_ROWS = 1_000
SAMPLE_CHARS = 32_768
# Bytes of pages that are written together, and how often until the next archive begins.
BUNDLE_BYTES = 4 << 20
BUNDLES = 32
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_dictionary(pages: DataFrame, size: int = DICTIONARY_BYTES, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> bytes:
    """A dictionary of at most ``size`` bytes from records of about ``rows`` pages, drawn at
    random, each with up to ``chars`` characters of its page.

    Where these are too few to train on, the dictionary is their own text.
    """
    import zstandard

    pages = pages.where("html != ''")
    drawn = pages.sample(min(1.0, 2 * rows / max(1, pages.count())), seed=0)
    picked = drawn.select("page_id", "url", F.left("html", F.lit(chars)).alias("html")).limit(rows).collect()
    samples = [record(p.page_id, p.url, p.html.encode(), "", None, datetime.now(timezone.utc)) for p in picked]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def record_id(page_id) -> str:
    """The id of a page's record: the same whenever it is written."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: datetime) -> bytes:
    """A response record, or a revisit record of the page ``refers_to``."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id),
            "WARC-Date": f"{date:%Y-%m-%dT%H:%M:%SZ}", "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if page_id is not None:
        head["Page-ID"] = page_id
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": record_id(refers_to), "Refers-To-Page-ID": refers_to}
    head["Content-Length"] = len(block)
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _repeated(pages: DataFrame, least: int) -> DataFrame:
    """Payloads that several pages share: ``digest`` and the page that keeps it."""
    return (pages.where(F.octet_length("html") >= least).groupBy(F.unhex(F.sha2("html", 256)).alias("shared"))
            .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))


def write_archives(pages: DataFrame, folder: str, least: int = LEAST_COPY) -> None:
    """Archive ``page_id``, ``url`` and ``html`` of every page in a new folder.

    Pages with the same html of at least ``least`` bytes share one payload: the record
    of the smallest id has it and the others refer to that one.  Repeated rows of this
    id each have a full record, as do all pages if none of them has an id.  A null page
    is an empty one.
    """
    import zstandard

    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    dictionary, date = build_dictionary(pages), datetime.now(timezone.utc)
    frame = DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary
    scratch = Scratch(spark, "web_archive")
    repeated = scratch.store(_repeated(pages, least))
    joined = (pages.withColumn("digest", F.unhex(F.sha2("html", 256))).join(measured(repeated), F.col("digest") == F.col("shared"), "left")
              .select("page_id", "url", "html", "digest", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")).alias("refers_to")))

    def bundles(batches) -> Iterator[bytes]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True) if dictionary else zstandard.ZstdCompressor(write_checksum=True)
        held, size = [], 0
        for batch in blocks(batches, "html"):
            for page_id, url, html, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                held.append(compressor.compress(record(page_id, url, html.encode(), digest.hex(), refers_to, date)))
                size += len(html)
                if size >= BUNDLE_BYTES:
                    yield b"".join(held)
                    held, size = [], 0
        if held:
            yield b"".join(held)

    def write(batches):
        for number, bundle in enumerate(bundles(batches)):
            for value in [frame, bundle] if number % BUNDLES == 0 else [bundle]:
                yield pa.RecordBatch.from_arrays([pa.array([value], pa.binary())], names=["value"])

    (joined.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", BUNDLES + 1).text(folder))
    scratch.drop(repeated)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Headers, HTTP headers and payload of every record of an archive."""
    import zstandard

    at, dictionary = 0, b""
    if archive[:4] == DICTIONARY_FRAME:
        at = 8 + int.from_bytes(archive[4:8], "little")
        dictionary = archive[8:at]
    options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    decompressor, rest = zstandard.ZstdDecompressor(**options), memoryview(archive)
    fields = lambda head: dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    while at < len(archive):
        if archive[at + 1:at + 4] == DICTIONARY_FRAME[1:] and archive[at] >> 4 == 5:
            at += 8 + int.from_bytes(archive[at + 4:at + 8], "little")
            continue
        one, found = decompressor.decompressobj(), []
        while not one.eof:
            piece = rest[at:at + (1 << 16)]
            if not piece:
                raise ValueError("the archive ends within a record")
            found.append(one.decompress(piece))
            at += len(piece)
        at -= len(one.unused_data)
        head, block = b"".join(found).split(b"\r\n\r\n", 1)
        head = fields(head)
        http, payload = block[: int(head["Content-Length"])].split(b"\r\n\r\n", 1)
        yield head, fields(http), payload


def read_archives(spark: SparkSession, folder: str, id_type: str = "bigint", with_html: bool = False) -> DataFrame:
    """A row per record: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and, if asked for, the ``html`` it holds.

    Size and hash of a response are those of the payload itself, which must match the
    hash that was written; a revisit has them from its headers.
    """

    def read(batches):
        for batch in batches:
            for archive in batch.column("content"):
                for rows in _grouped(read_records(archive.as_py())):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    def _grouped(records):
        rows = []
        for head, http, payload in records:
            kind, digest, size = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha256:"), int(http["Content-Length"])
            if kind == "response" and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
                raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
            row = {"page_id": head.get("Page-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": kind, "refers_to": head.get("Refers-To-Page-ID")}
            rows.append(row | {"html": payload.decode() if kind == "response" else None} if with_html else row)
            if len(rows) == 1000:
                yield rows
                rows = []
        if rows:
            yield rows

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["html"] * with_html
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
    found = (spark.read.format("binaryFile").load(folder).select("content")
             .mapInArrow(read, ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names)))
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, and list what the archives hold."""
    folder = work_path(spark, "llm", "archives", fresh=True)
    pages = read_table(spark, data_dir, "pages")
    write_archives(pages, folder)
    return read_archives(spark, folder, pages.schema["page_id"].dataType.simpleString())
