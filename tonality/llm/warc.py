"""WARC archives of web pages, with every record in its own gzip member.

Archives are often gzipped as one stream, so that a record can only be reached by
inflating all before it.  The normaliser inflates such a file once, writes each
record as a gzip member of its own, and puts an index of offsets beside the new
file.  Any record can then be read by one seek.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.common import PAGES, shuffle_partitions, stored
from tonality.session import work_path
from tonality.sources.tables import read_table

END = b"\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNK = 1 << 20
ROWS = 256
GZIP = 31  # zlib's window setting for gzip members


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base32, as WARC headers have it."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record for each row of (page_id, url, html), each file as one gzip stream.

    Of pages with equal html, the one with the greatest page_id is a response, and
    the others are revisits that refer to it and leave the html out.  Null html
    counts as empty.  Rows with a null page_id are an error.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                         base32_sha1(html.cast("binary")).alias("digest"))
    repeated = stored(pages.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                      .where("n > 1").select("digest", "original"), "repeated-pages")
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("page_id"))
    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.lit(f"WARC-Date: {now}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("WARC-Payload-Length: "), F.octet_length("html").cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    # The writer adds the second of the two line ends that close a record.
    (pages.join(repeated, "digest", "left").select(F.concat(head, F.lit("\r\n\r\n"), block, F.lit("\r\n")).alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\r\n").text(folder))


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, piece by piece."""
    gunzip = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK):
        while data:
            yield gunzip.decompress(data)
            data = gunzip.unused_data
            if gunzip.eof:
                gunzip = zlib.decompressobj(GZIP)


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(headers, block, whole record) of each record in a stream; one record is held at a time."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        seen = 0
        while (head := held.find(END, seen)) < 0:
            seen = max(0, len(held) - len(END))
            if not fill(len(held) + 1):
                raise ValueError("archive ends inside a record's headers")
        headers = dict(line.split(": ", 1) for line in held[:head].decode().split("\r\n")[1:])
        start = head + len(END)
        end = start + int(headers["Content-Length"])
        if not fill(end + len(END)):
            raise ValueError("archive ends inside a record's block")
        yield headers, bytes(held[start:end]), bytes(held[:end + len(END)])
        del held[:end + len(END)]


def normalise_archives(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Rewrite every ``.gz`` archive in ``folder`` with one gzip member for each record.

    Returns (archive, index, records) of each new file in ``target``.  The index
    has a JSON line with id, offset and length for each record.  A task that runs
    again writes new files, and only those named in the result are complete.
    ``folder`` and ``target`` are URIs that all executors reach.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                source, name = fs.FileSystem.from_uri(path)
                store, root = fs.FileSystem.from_uri(target)
                store.create_dir(root)
                archive = f"{uuid.uuid4().hex}.warc.gz"
                offset = count = 0
                with (source.open_input_stream(name, compression=None) as stream,
                      store.open_output_stream(f"{root}/{archive}", compression=None) as out,
                      store.open_output_stream(f"{root}/{archive}.index") as index):
                    for headers, _, record in split_records(inflated(stream)):
                        gzip = zlib.compressobj(wbits=GZIP)
                        member = gzip.compress(record) + gzip.flush()
                        out.write(member)
                        entry = {"id": headers["WARC-Record-ID"], "offset": offset, "length": len(member)}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset, count = offset + len(member), count + 1
                yield pa.RecordBatch.from_pydict({"archive": [f"{target}/{archive}"],
                                                  "index": [f"{target}/{archive}.index"], "records": [count]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    return stored(files.repartition(shuffle_partitions(spark), "path")
                  .mapInArrow(rewrite, "archive string, index string, records bigint"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives that :func:`normalise_archives` lists, found by its offset.

    Columns: record_id, record_type, url, payload_digest (without its algorithm),
    payload_length, refers_to and payload (null for revisits).
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                        ("payload_digest", pa.string()), ("payload_length", pa.int64()), ("refers_to", pa.string()),
                        ("payload", pa.binary())])

    def records(archive: str, index: str) -> Iterator[dict]:
        store, name = fs.FileSystem.from_uri(archive)
        with (store.open_input_file(name) as data,
              store.open_input_stream(fs.FileSystem.from_uri(index)[1]) as entries):
            for line in entries.read().splitlines():
                entry = json.loads(line)
                data.seek(entry["offset"])
                member = zlib.decompress(data.read(entry["length"]), GZIP)
                (headers, block, _), = split_records(iter([member]))
                revisit = headers["WARC-Type"] == "revisit"
                yield {"record_id": headers["WARC-Record-ID"], "record_type": headers["WARC-Type"],
                       "url": headers["WARC-Target-URI"],
                       "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                       "payload_length": int(headers["WARC-Payload-Length"]),
                       "refers_to": headers.get("WARC-Refers-To"),
                       "payload": None if revisit else block.partition(END)[2]}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held = []
                for record in records(row["archive"], row["index"]):
                    held.append(record)
                    if len(held) == ROWS:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    return archives.select("archive", "index").mapInArrow(
        read, "record_id string, record_type string, url string, payload_digest string, payload_length bigint, "
              "refers_to string, payload binary")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, normalise these, and list the records read back."""
    folder = work_path(spark, "archives")
    write_archives(read_table(spark, data_dir, PAGES), f"{folder}/streams")
    records = read_archives(normalise_archives(spark, f"{folder}/streams", f"{folder}/records"))

    def page_id(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:page:(.*)>$", 1).cast("bigint")

    response = F.col("record_type") == "response"
    return records.select(
        page_id("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long")
        .alias("payload_bytes"),
        F.when(response, base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.when(~response, page_id("refers_to")).alias("refers_to"))
