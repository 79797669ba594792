"""Web archives (WARC) whose records are compressed one by one with a shared Zstandard dictionary.

Each task writes one archive. It builds a dictionary from the first records that reach it, stores it in a skippable
frame at the head of the file, and compresses every record as a frame of its own, so that a reader can start at any
record. Any Zstandard decoder that is given the dictionary reads the file from end to end.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.components import stored
from turnstile.llm.words import column
from turnstile.operators.pages import ensure_workers_can_import
from turnstile.sources.tables import new_folder, read_table

DICTIONARY_FRAME = 0x184D2A5D
#: Spark's text writer ends every row with a separator. This one is an empty skippable frame, which decoders pass over.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
#: Bytes of records that a dictionary is built from, and its own size.
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 64 << 10
#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 1000
#: Parts in which the pages of one payload look for its first record.
SALT = 32


def find_revisits(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """(id, refers_to) of the pages whose payload another page with a larger id has too.

    ``pages`` has id and html. Copies of one payload are spread over several tasks, however many there are.
    """
    keys = pages.where(F.octet_length("html") >= least).select("id", F.sha2("html", 256).alias("key"))
    keys = stored(keys, "payload-keys")
    best = keys.groupBy("key").agg(F.max("id").alias("refers_to"), F.min("id").alias("low")).where("low <> refers_to")
    best = best.select("key", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(SALT - 1))).alias("salt"))
    return (keys.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALT)).cast("int")).join(best, ["key", "salt"])
            .where("id <> refers_to").select("id", "refers_to").distinct())


def record(id: str, url: str | None, date: str, payload: bytes, size: int, digest: str, refers_to: str | None) -> bytes:
    """One WARC record of an HTTP response; a revisit keeps the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else f'urn:page:{id}'}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return b"".join(("\r\n".join(head).encode(), b"\r\n\r\n", http, payload, b"\r\n\r\n"))


def dictionary_of(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on records; from too few to train on, their plain content."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def compressed(records: Iterator[bytes], level: int) -> Iterator[bytes]:
    """The frames of one archive: its dictionary, then one for each record."""
    sample, held = [], 0
    for r in records:
        sample.append(r)
        held += len(r)
        if held >= SAMPLE_BYTES:
            break
    if not sample:
        return
    dictionary = dictionary_of(sample)
    content = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
    writer = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True)
    yield from map(writer.compress, sample)
    sample.clear()
    yield from map(writer.compress, records)


def write_archives(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", level: int = 6) -> None:
    """Write one record for each page into archives under the new folder ``path``.

    Pages with equal payloads of at least LEAST_REVISIT bytes are stored once, in the page with the largest id; the
    others become revisit records. Null html is an empty payload, a page without an address gets its record's. Ids
    must be unique integers: rows that repeat an id are written as often as they occur. ``date`` is the capture time.
    """
    spark = pages.sparkSession
    ensure_workers_can_import(spark)
    source = pages.select(column(pages, id).cast("bigint").alias("id"), column(pages, url).cast("string").alias("url"),
                          F.coalesce(column(pages, html).cast("string"), F.lit("")).alias("html")).where("id IS NOT NULL")
    revisits = stored(find_revisits(source), "revisits")  # small as a file, it is joined without moving the pages
    rows = source.join(revisits, "id", "left").select(
        F.col("id").cast("string").alias("id"), "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"),
        F.octet_length("html").alias("size"), F.sha1("html").alias("digest"), F.col("refers_to").cast("string").alias("refers_to"))

    def records(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 64):
                for r in batch.slice(lo, 64).to_pylist():
                    yield record(r["id"], r["url"], date, (r["html"] or "").encode(), r["size"], r["digest"], r["refers_to"])

    def run(batches):
        held, size = [], 0
        for frame in compressed(records(batches), level):
            held.append(frame)
            size += len(frame)
            if size >= 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])

    frames = rows.mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header (names in lower case) and payload of every record of one archive."""
    if not content:
        return
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(content[8:8 + size]) if magic == DICTIONARY_FRAME else None
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(content, read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 16)

    def header(lines) -> dict[str, str]:
        fields = {}
        for line in iter(lines.readline, b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        return fields

    while first := stream.readline():
        if first == b"\r\n":  # two of them end each record
            continue
        warc = header(stream)
        block = io.BytesIO(stream.read(int(warc["content-length"])))
        block.readline()
        yield warc, header(block), block.read()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder that :func:`write_archives` wrote.

    Columns: page_id, record_type, url, payload_bytes and payload_digest (of the full payload, also for revisits),
    refers_to (page_id, null for responses), payload (null for revisits).
    """
    ensure_workers_can_import(spark)
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def number(uri: str | None) -> int | None:
        return int(uri.strip("<>").rpartition(":")[2]) if uri else None

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for warc, http, payload in read_records(content.as_py()):
                    revisit = warc["warc-type"] == "revisit"
                    held.append((number(warc["warc-record-id"]), warc["warc-type"], warc["warc-target-uri"], int(http["content-length"]),
                                 warc["warc-payload-digest"].partition(":")[2], number(warc.get("warc-refers-to")), None if revisit else payload))
                    size += len(payload)
                    if size > 1 << 22 or len(held) >= 4096:
                        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held), schema)], schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held), schema)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, "page_id long, record_type string, url string, payload_bytes long, payload_digest string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record; payloads that were stored are measured anew."""
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    r = read_archives(spark, path)
    return r.select("page_id", F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
                    F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")
