"""Web archives of pages: WARC records in Zstandard frames that share one dictionary.

A dictionary built from a sample of the pages is embedded in a skippable frame at the head of every file, and each
record is a frame of its own, so that any record can be read without those before it. Between two frames lies an empty
skippable frame. Readers of Zstandard pass over it, and it lets Spark write the files, and read them back in splits, as lines
that end with these eight bytes; a file need not fit into memory.

Pages with the same payload are stored once: the one with the largest page_id is a response, the others are revisits
that refer to it. Very short payloads are cheaper to repeat and always stored.
"""

from __future__ import annotations

import re
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

LEAST_BYTES = 1000
BETWEEN = b"P*M\x18\0\0\0\0"  # an empty skippable frame
DICTIONARY = b"]*M\x18"  # begins the skippable frame that holds the dictionary
DICTIONARY_BYTES = 1 << 16
SAMPLE_PAGES = 1000
SAMPLE_CHARS = 1 << 14  # of each page
LEVEL = 3
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def build_dictionary(pages: DataFrame) -> bytes | None:
    """A compression dictionary from up to `SAMPLE_PAGES` pages drawn by hash, or None where there are too few to learn from."""
    draw = F.xxhash64("page_id", "url")
    share = min(1.0, 2.0 * SAMPLE_PAGES / max(1, pages.count()))
    near = pages.filter(F.pmod(draw, F.lit(1 << 31)) < int(share * (1 << 31)))
    drawn = near.select(F.substring("html", 1, SAMPLE_CHARS).alias("html"), draw.alias("draw")).orderBy("draw").limit(SAMPLE_PAGES)
    samples = [_record(0, "", r.html.encode(), len(r.html), sha1().digest(), None, "") for r in drawn.collect() if r.html]
    try:
        built = zstd.train_dictionary(DICTIONARY_BYTES, [s for s in samples if BETWEEN not in s]).as_bytes()
    except zstd.ZstdError:
        return None
    return built if BETWEEN not in built else None


def _record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit if it refers to another page; that one has no payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{b32encode(digest).decode()}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def compress(record: bytes, packer: zstd.ZstdCompressor) -> bytes:
    """One frame that does not contain the bytes between frames: where the record holds them, a new block begins inside."""
    frame = packer.compress(record)
    if BETWEEN in frame:
        half, out, writer = len(BETWEEN) // 2, [], packer.compressobj()
        first, *others = record.split(BETWEEN)
        out.append(writer.compress(first))
        for part in others:
            out += [writer.compress(BETWEEN[:half]), writer.flush(zstd.COMPRESSOBJ_FLUSH_BLOCK), writer.compress(BETWEEN[half:] + part)]
        frame = b"".join([*out, writer.flush()])
    return frame


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write `pages` (page_id, url, html) as archive files under `path`, which must not exist yet.

    Every row becomes a record with its html in UTF-8 as payload; null html is an empty payload, and a null url is left out.
    White space and control characters in a url are percent-encoded. Of equal payloads of `least_bytes` or more, the largest
    page_id is the response; rows that repeat it are responses too, and so are equal payloads that all lack an id. Other
    columns are ignored. An empty table gives no records.
    """
    built = build_dictionary(pages)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload"), "digest": F.unhex(F.sha1("payload")), "check": F.xxhash64("payload")}
    )
    same = ["digest", "check"]
    first = rows.filter(F.col("size") >= least_bytes).groupBy(*same).agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    planned = rows.join(first, same, "left").withColumn("refers_to", refers)
    stored = F.when(F.col("refers_to").isNull(), F.col("payload"))  # revisits carry none
    planned = planned.select("page_id", "url", stored.alias("payload"), "size", "digest", "refers_to")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstd.ZstdCompressor(LEVEL, dict_data=zstd.ZstdCompressionDict(built) if built else None, write_checksum=True)
        head = [DICTIONARY + len(built).to_bytes(4, "little") + built] if built else []
        for batch in batches:
            frames = [compress(_record(**row, date=date), packer) for row in batch.to_pylist()]
            if frames:
                yield pa.RecordBatch.from_arrays([pa.array(head + frames, pa.binary())], ["frame"])
                head = []

    frames = planned.mapInArrow(pack, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", BETWEEN.decode()).option("maxRecordsPerFile", 0).text(path)


def parse(record: bytes) -> dict:
    """The fields of a record of `write_archives`; fails if its payload does not match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    revisit = fields["warc-type"] == "revisit"
    if not revisit and sha1(payload).digest() != digest:
        raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
    page, refers_to = (fields.get(f"warc-{x}", "").removeprefix("<urn:page:").removesuffix(">") for x in ("record-id", "refers-to"))
    return {
        "page_id": int(page) if page else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "payload_bytes": int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1]),
        "payload_digest": b16encode(digest).decode().lower(),
        "refers_to": int(refers_to) if refers_to else None,
        "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record in the archives of `write_archives` under `path`, with the payload; revisits have none."""
    frames = spark.read.option("lineSep", BETWEEN.decode()).text(path).select(F.col("value").cast("binary").alias("frame"))
    leading = F.substring("frame", 1, 4) == F.lit(DICTIONARY)
    # One dictionary for each time that archives were written to the folder.
    known = [zstd.ZstdCompressionDict(bytes(r.frame)[8:]) for r in frames.filter(leading).distinct().collect()]
    dictionaries = {d.dict_id(): d.as_bytes() for d in known}

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {k: zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(d)) for k, d in dictionaries.items()}
        readers[0] = zstd.ZstdDecompressor()
        for batch in batches:
            records, held = [], 0
            for frame in batch.column(0).to_pylist():
                record = readers[zstd.get_frame_parameters(frame).dict_id].decompressobj().decompress(frame)
                records.append(parse(record))
                held += len(record)
                if held > 1 << 24:
                    yield pa.RecordBatch.from_pylist(records, RECORD)
                    records, held = [], 0
            if records:
                yield pa.RecordBatch.from_pylist(records, RECORD)

    return frames.filter(~leading).mapInArrow(unpack, from_arrow_schema(RECORD))
