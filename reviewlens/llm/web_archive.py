"""Web archives of individually Zstandard-compressed WARC records with a dictionary of their own.

Each archive starts with a skippable frame that holds a dictionary built from
its records; then follows one frame per record, so any record can be read
alone. A page whose payload an earlier page already has becomes a revisit
record, which names that page and holds no payload.

Spark's text writer puts the frames into files, so archives go to any store
Spark writes to and only finished tasks leave one. The separator that it adds
after each frame is itself an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import read_table, stored
from reviewlens.session import fresh_dir

DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
EMPTY_FRAME = "P*M\x18" + 4 * "\0"
SMALLEST_REVISITED = 100  # bytes; smaller payloads are always stored
DICTIONARY_BYTES, SAMPLE_BYTES = 32 << 10, 2 << 20
LEVEL = 3


def dictionary_frame(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressionDict | None]:
    """A dictionary built from records, and the skippable frame that carries it; none if there is too little to learn from."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:
        return DICTIONARY_MAGIC + bytes(4), None
    content = trained.as_bytes()
    return DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content, trained


def record(page: dict) -> bytes:
    """One WARC record; `first` names the page that has the payload already."""
    payload = (page["html"] or "").encode() if page["first"] is None else b""
    fields = {
        "WARC-Type": "response" if page["first"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Target-URI": "".join((page["url"] or "").splitlines()),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "X-Payload-Length": page["bytes"],
        "Content-Length": len(payload),
    }
    if page["first"] is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['first']}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + payload + b"\r\n\r\n"


def _frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = None
    for batch in batches:
        frames = []
        records = [record(page) for page in batch.to_pylist()]
        if compressor is None and records:
            samples, size = [], 0
            for one in records:
                if size < SAMPLE_BYTES:
                    samples.append(one[: SAMPLE_BYTES // 16])
                    size += len(samples[-1])
            frame, dictionary = dictionary_frame(samples)
            frames.append(frame)
            compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
        yield pa.record_batch({"frame": pa.array(frames + [compressor.compress(r) for r in records] if records else [], pa.binary())})


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record for each row of pages (page_id, url, html) to new archives in folder.

    Of the pages with equal payloads of at least SMALLEST_REVISITED bytes, that
    with the smallest page_id is stored and the others revisit it. A null
    html is an empty payload, and rows without an id are stored under `None`.
    """
    pages = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"),
                         F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("bytes"))
    repeated = stored(pages.where(F.col("bytes") >= SMALLEST_REVISITED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                      .where("n > 1").select("digest", "first"))
    records = pages.join(repeated, "digest", "left").withColumn("first", F.when(F.col("first") != F.col("page_id"), F.col("first")))
    frames = records.select("page_id", "url", "html", "digest", "bytes", "first").mapInArrow(_frames, "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME).text(folder)


def records_of(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, in order."""
    size = int.from_bytes(archive[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size]) if size else None
    rest = memoryview(archive)[8 + size :]
    while len(rest):
        if bytes(rest[:4]) == EMPTY_FRAME[:4].encode():
            rest = rest[8 + int.from_bytes(rest[4:8], "little") :]
            continue
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        yield reader.decompress(rest)
        rest = rest[len(rest) - len(reader.unused_data) :]


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] != "None" else None
    for batch in batches:
        for archive in batch.column(0):
            rows = []
            for one in records_of(archive.as_buffer().to_pybytes()):
                head, _, body = one.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                payload = body[: int(fields["Content-Length"])]
                stored_here = fields["WARC-Type"] == "response"
                rows.append((name(fields["WARC-Record-ID"]), len(payload) if stored_here else int(fields["X-Payload-Length"]),
                             hashlib.sha256(payload).hexdigest() if stored_here else fields["WARC-Payload-Digest"][7:],
                             fields["WARC-Type"], name(fields.get("WARC-Refers-To")), payload if stored_here else None))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                  ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to and payload (null for revisits) of every record in folder."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_parse, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def pages_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each record says."""
    folder = fresh_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).drop("payload")
