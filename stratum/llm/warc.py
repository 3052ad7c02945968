"""Web archives whose records are Zstandard frames sharing a dictionary.

Each archive opens with a skippable frame that holds its dictionary, trained on the archive's own first records, and then
has one frame for each record, so a reader can start at any record once it knows the dictionary.  Spark's text writer puts
the frames into files, which gives archives the same commit protocol and storage as any table; an empty skippable
frame, which decompressors pass over, takes the place of its line separator.

Pages with equal payloads are stored once: the one with the smallest id is a response, the others are revisits of it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import new_run_dir

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame: magic number and length 0.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on the first records of an archive, up to so many bytes of them.
TRAINING_BYTES = 4 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict, date: str) -> bytes:
    """One record; a revisit has the HTTP head of its response, but not the payload."""
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = head if revisit else head + page["payload"]
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page['id'])}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if page["url"]:
        fields.append(f"WARC-Target-URI: {quote(page['url'], safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if revisit:
        fields += [f"WARC-Refers-To: {_urn(page['refers_to'])}", f"WARC-Profile: {IDENTICAL}"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _urn(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else quote(str(page_id), safe='')}>"


def _dictionary(records: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too few records to train on
        return b"".join(records)[-DICTIONARY_BYTES:]


def _frames(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """The frames of one archive."""
    waiting, size, compress = [], 0, None

    def start() -> tuple[bytes, zstandard.ZstdCompressor]:
        dictionary = _dictionary(waiting)
        frame = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        return frame, zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(dictionary))

    for batch in batches:
        frames = []
        for page in batch.to_pylist():
            record = _record(page, date)
            if compress:
                frames.append(compress.compress(record))
                continue
            waiting.append(record)
            size += len(record)
            if size >= TRAINING_BYTES:
                first, compress = start()
                frames = [first, *map(compress.compress, waiting)]
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
    if waiting and not compress:
        first, compress = start()
        yield pa.RecordBatch.from_arrays([pa.array([first, *map(compress.compress, waiting)], pa.binary())], ["frame"])


def write_archives(
    pages: DataFrame, folder: str, smallest_revisit: int = 0,
    id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> None:
    """Write a record for each page, its html in UTF-8 as payload, to archives in ``folder``, one for each partition.

    Of pages whose payloads are equal and have at least ``smallest_revisit`` bytes, that with the smallest id is a
    response and all others refer to it; smaller payloads are always responses.  NULL html is an empty payload, a NULL
    url is left out of the record, and rows that repeat an id have a record each.  Other columns are not read.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload")).withColumn(
        "digest", F.sha1("payload")
    )
    # Only payloads that recur need the join, so it moves pages only if very many of them do.
    recurring = (
        rows.where(F.octet_length("payload") >= smallest_revisit).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    )
    rows = rows.join(recurring, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("first") < F.col("id"), F.col("first")).alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.mapInArrow(lambda batches: _frames(batches, date), "frame binary").select(
        F.col("frame").cast("string")
    ).write.option("lineSep", SEPARATOR).text(folder)


def _records(archive: bytes) -> Iterator[tuple]:
    """(id, payload bytes, payload digest, type, referred id) of each record of an archive."""
    magic, length = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + length])
    source = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        io.BytesIO(memoryview(archive)[8 + length :]), read_across_frames=True
    )
    with io.BufferedReader(source, 1 << 20) as stream:
        while stream.readline():
            fields = dict(line.rstrip("\r\n").split(": ", 1) for line in iter(lambda: stream.readline().decode(), "\r\n"))
            head, _, payload = stream.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
            stream.read(4)
            digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(head.rsplit(b" ", 1)[1])
            if fields["WARC-Type"] == "response":
                found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if (found, len(payload)) != (digest, size):
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
            yield _page_id(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To"))


def _page_id(urn: str | None) -> str | None:
    return unquote(urn[len("<urn:page:") : -1]) or None if urn else None


def read_archives(spark: SparkSession, folder: str, id_type: str = "bigint", id_column: str = "page_id") -> DataFrame:
    """(id, payload_bytes, payload_digest, record_type, refers_to) of each record; payloads are checked against their digests."""
    columns = [id_column, "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        for batch in batches:
            for archive in batch.column(0):
                rows = list(_records(archive.as_py())) if len(archive.as_buffer()) else []
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], columns)

    found = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        read, f"{id_column} string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
    )
    return found.withColumns({c: F.col(c).cast(id_type) for c in (id_column, "refers_to")})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold, read back from them."""
    archives = new_run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives)
