"""Web archives of Zstandard-compressed WARC records.

An archive begins with a skippable frame that holds a compression dictionary.
One frame for each record follows. Pages whose payload another page shares
are stored as revisit records, which name the page that has the payload.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.scratch import Scratch

# Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
VERSION = b"WARC/1.1"
DICTIONARY_BYTES = 32 << 10
# How much of an archive the reader hands to the decoder at once. What lies behind
# the end of a frame is copied, so this is small.
READ_BYTES = 16 << 10


def dictionary_frame(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressionDict | None]:
    """A leading frame with a dictionary trained on ``samples``. Where there is
    too little to train on, the dictionary is empty."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
        data = trained.as_bytes()
    except zstandard.ZstdError:
        trained, data = None, b""
    return struct.pack("<II", DICTIONARY_FRAME, len(data)) + data, trained


def record(kind: str, page_id: int | None, url: str | None, refers_to: int | None, payload: bytes) -> bytes:
    """One record. A revisit has no block; its headers describe the payload."""
    block = b"" if kind == "revisit" else payload
    headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", None if page_id is None else f"<urn:page:{page_id}>"),
        ("WARC-Target-URI", None if url is None else "".join(url.splitlines())),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("WARC-Payload-Digest", "sha1:" + hashlib.sha1(payload).hexdigest()),
        ("WARC-Payload-Length", str(len(payload))),
        ("Content-Length", str(len(block))),
    ]
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers if v is not None)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, in order. Raises ValueError where a
    frame, a header or a length is not as it should be."""
    magic, size = struct.unpack_from("<II", data) if len(data) >= 8 else (0, 0)
    if magic != DICTIONARY_FRAME or len(data) < 8 + size:
        raise ValueError("the archive does not begin with a dictionary frame")
    words = zstandard.ZstdCompressionDict(data[8 : 8 + size]) if size else None
    decoder = zstandard.ZstdDecompressor(dict_data=words)
    held, at = memoryview(data), 8 + size
    while at < len(held):
        frame = decoder.decompressobj()
        parts = []
        while not frame.eof:
            if at >= len(held):
                raise ValueError("the archive ends inside a frame")
            try:
                parts.append(frame.decompress(held[at : at + READ_BYTES]))
            except zstandard.ZstdError as error:
                raise ValueError(f"a frame cannot be decoded: {error}") from error
            at = min(at + READ_BYTES, len(held)) - len(frame.unused_data)
        whole = b"".join(parts)
        head, found, body = whole.partition(b"\r\n\r\n")
        version, *lines = head.split(b"\r\n")
        if not found or version != VERSION:
            raise ValueError("a record does not begin with WARC headers")
        headers = dict(line.decode().split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        if len(body) != length + 4 or body[length:] != b"\r\n\r\n":
            raise ValueError(f"a record's block has {len(body) - 4} bytes; its header says {length}")
        yield headers, body[:length]


def _writer(root: str, archive_bytes: int):
    """Write a partition's pages as archives of limited size. Names and contents
    depend on the partition alone, so a repeated task replaces its own files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = pafs.FileSystem.from_uri(root)
        files.create_dir(folder, recursive=True)
        task = TaskContext.get()
        held: list[bytes] = []
        size = number = 0

        def flush() -> pa.RecordBatch:
            nonlocal held, size, number
            frame, words = dictionary_frame([r[: 16 << 10] for r in held[:2000]])
            packer = zstandard.ZstdCompressor(level=3, dict_data=words)
            name = f"{folder}/pages-{task.partitionId():06d}-{number:04d}.warc.zst"
            draft = f"{folder}/_draft-{task.taskAttemptId()}-{number}"
            with files.open_output_stream(draft) as out:
                out.write(frame)
                for r in held:
                    out.write(packer.compress(r))
            files.move(draft, name)
            written = pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(held)], pa.int64())], ["path", "records"])
            held, size, number = [], 0, number + 1
            return written

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                refers_to = refers_to.as_py()
                kind = "response" if refers_to is None else "revisit"
                held.append(record(kind, page_id.as_py(), url.as_py(), refers_to, (html.as_py() or "").encode()))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield flush()
        if held:
            yield flush()

    return write


def write_archives(pages: DataFrame, root: str, least_bytes: int = 1000, archive_bytes: int = 32 << 20) -> int:
    """Write each row of ``pages`` (``page_id, url, html``) as one record to
    archives in the folder ``root``, and return the number of records.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest page_id keeps the payload and the others revisit it. A null
    html is an empty payload. Rows without page_id, and all rows with the
    largest id of their payload, are responses. Repeated rows get a record each.
    """
    folder = pages.sparkSession._jvm.org.apache.hadoop.fs.Path(root)
    folder.getFileSystem(pages.sparkSession._jsc.hadoopConfiguration()).mkdirs(folder)
    pages = pages.select("page_id", "url", "html", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.select("page_id", "url", "html", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes"))
    shared = (
        pages.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    records = pages.join(shared, ["digest", "bytes"], "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") < F.col("holder"), F.col("holder")).alias("refers_to")
    )
    written = records.sortWithinPartitions("page_id", "url").mapInArrow(_writer(root, archive_bytes), "path string, records long")
    return written.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "block"]

    def number(urn: str | None) -> int | None:
        return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], names)

    for files in batches:
        for data in files.column("content"):
            rows, size = [], 0
            for headers, block in read_archive(data.as_py()):
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if headers["WARC-Type"] == "response" and hashlib.sha1(block).hexdigest() != digest:
                    raise ValueError(f"the payload of {headers.get('WARC-Record-ID')} does not match its digest")
                rows.append((
                    number(headers.get("WARC-Record-ID")), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                    number(headers.get("WARC-Refers-To")), digest, int(headers["WARC-Payload-Length"]), block,
                ))
                size += len(block)
                if size > 4 << 20:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


def read_archives(spark, root: str) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload_digest, payload_bytes,
    block`` for every record of the archives in ``root``, none if it holds no archive."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(root).select("content")
    return files.mapInArrow(
        _records,
        "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, block binary",
    )


def archive_folder(spark) -> str:
    """A new folder for archives that all executors share."""
    return Scratch(spark).path()
