"""Indexed WARC archives that support reading individual records without a full scan.

Each record is a separate gzip member. Writers index its file, offset, length, URL and digest, and
readers filter that index, sort by offset and coalesce nearby records into a single range read.
Payloads are deduplicated: a duplicate is written as a revisit record that references the original.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stakelens.llm.sieve import bloom_left_join
from stakelens.llm.tasks import get_shuffle_partitions, to_valid_text
from stakelens.operators.joins import lookup_join
from stakelens.sources.folders import resolve_uri, snapshot, write_folder
from stakelens.sources.tables import create_report_df

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVE_BYTES = 1 << 30

# Records at most this far apart are coalesced into one read, up to the maximum read size.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_ROWS_PER_BATCH, _BYTES_PER_BATCH = 256, 8 << 20
_SCAN_BYTES = 16 << 10


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Arrow uses the s3 scheme instead of Hadoop's s3a.
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _encode_target_uri(url: str | None) -> str:
    """Encode a URL as a header value, which must be non-empty and free of spaces and control characters."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _serialise_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _serialise_record(page: dict, date: str) -> bytes:
    """Serialise a page as a gzipped WARC record. A page with an ``original`` is written as a revisit."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _serialise_headers("HTTP/1.1 200 OK", http_headers) + page["payload"]
    warc_headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Page-ID": page["page_id"],
    }
    if original := page["original"]:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _serialise_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR,
        1,
        _GZIP_WBITS,
    )


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = data.partition(_HEADER_TERMINATOR)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _parse_warc_record(member: bytes, entry: dict) -> dict:
    """Parse the record for an index entry and validate it against the entry's digest."""
    warc_headers, body = _split_headers(zlib.decompress(member, _GZIP_WBITS))
    http_headers, payload = _split_headers(body[: int(warc_headers["Content-Length"])])
    is_response = warc_headers["WARC-Type"] == RESPONSE
    header_digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    digest = hashlib.sha256(payload).hexdigest() if is_response else header_digest
    if not digest == header_digest == entry["payload_digest"]:
        raise ValueError(
            f"The record at byte {entry['offset']} of {entry['file']} does not match the index"
        )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": entry["url"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "record_type": warc_headers["WARC-Type"],
        "refers_to": refers_to,
        "payload": payload if is_response else None,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield batches limited by both row count and bytes, since consecutive large pages could overflow a batch."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if len(buffer) == _ROWS_PER_BATCH or buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _write_files(
    pages: Iterator[dict], output_dir: str, date: str, archive_bytes: int
) -> Iterator[dict]:
    """Write the pages to new archive files and yield an index entry for each page."""
    filesystem, path = _resolve_filesystem(output_dir)
    for first_page in pages:
        filesystem.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with filesystem.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=1 << 20
        ) as archive:
            for page in chain([first_page], pages):
                record = _serialise_record(page, date)
                archive.write(record)
                yield page | {
                    "file": f"{output_dir}/{filename}",
                    "offset": offset,
                    "length": len(record),
                }
                offset += len(record)
                if offset >= archive_bytes:
                    break


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is written as the
    response and the others as revisits. A row with a null id, or one that repeats the smallest id,
    is also a response. Null html is treated as empty, other columns are dropped, and empty input
    produces an empty index.

    Each task attempt writes its own files and only successful attempts are indexed, so orphaned
    files from a lost executor are never read.
    """
    output_dir = resolve_uri(pages.sparkSession, output_dir).rstrip("/")
    date = fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = to_valid_text("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    originals = (
        hashed_pages.where(
            (F.col("payload_bytes") >= min_revisit_bytes) & F.col("page_id").isNotNull()
        )
        .groupBy("payload_digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = F.col("page_id") > F.col("original.page_id")
    records = bloom_left_join(
        hashed_pages, snapshot(originals), "payload_digest"
    ).withColumns(
        {
            "record_type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_batches(
            _write_files(_rows(batches), f"{output_dir}/records", date, archive_bytes),
            INDEX_SCHEMA,
        )

    return write_folder(
        records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)),
        f"{unquote(output_dir)}/index",
    ).rows


def _iter_gzip_members(
    archive: pa.NativeFile, uri: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, length and contents of each gzip member, streaming the file in a single pass."""
    offset, data = 0, archive.read(_SCAN_BYTES)
    while data:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = [decompressor.decompress(data)]
        length = len(data)
        while not decompressor.eof:
            if not (data := archive.read(_SCAN_BYTES)):
                raise ValueError(f"The record at byte {offset} of {uri} is cut off")
            chunks.append(decompressor.decompress(data))
            length += len(data)
        length -= len(decompressor.unused_data)
        yield offset, length, b"".join(chunks)
        offset = offset + length
        data = decompressor.unused_data or archive.read(_SCAN_BYTES)


def _scan_archive(uri: str) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=MAX_READ_BYTES
    ) as archive:
        for offset, length, record in _iter_gzip_members(archive, uri):
            warc_headers = _split_headers(record)[0]
            if warc_headers["WARC-Type"] in (RESPONSE, REVISIT):
                yield {
                    "page_id": (
                        int(warc_headers["Page-ID"])
                        if "Page-ID" in warc_headers
                        else None
                    ),
                    "url": warc_headers["WARC-Target-URI"],
                    "payload_digest": warc_headers["WARC-Payload-Digest"].removeprefix(
                        "sha256:"
                    ),
                    "record_type": warc_headers["WARC-Type"],
                    "file": uri,
                    "offset": offset,
                    "length": length,
                }


def index_archives(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Rebuild the index for archives that were moved or whose index was lost, scanning one file per task.

    The ``url`` comes from the WARC header: spaces and control characters are percent-encoded, and a
    missing URL is ``about:blank``. Only responses and revisits are indexed. A truncated file fails
    the job, so pass only previously indexed files, not orphaned files from a lost executor.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_batches(
            chain.from_iterable(_scan_archive(row["file"]) for row in _rows(batches)),
            INDEX_SCHEMA,
        )

    uris = sorted({resolve_uri(spark, path) for path in paths})
    files = create_report_df(
        spark, enumerate(uris), StructType.fromDDL("number int, file string")
    )
    return files.repartitionById(len(uris) or 1, "number").mapInArrow(
        scan_partition, from_arrow_schema(INDEX_SCHEMA)
    )


def coalesce_reads(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by offset, into range reads."""
    read_group = []
    for entry in entries:
        if read_group and (
            entry["offset"] - read_group[-1]["offset"] - read_group[-1]["length"]
            > max_gap
            or entry["offset"] + entry["length"] - read_group[0]["offset"] > max_read
        ):
            yield read_group
            read_group = []
        read_group.append(entry)
    if read_group:
        yield read_group


def _fetch_records(
    entries: Iterator[dict], max_gap: int, max_read: int
) -> Iterator[dict]:
    for uri, file_entries in groupby(entries, itemgetter("file")):
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_file(path) as archive:
            for read_group in coalesce_reads(file_entries, max_gap, max_read):
                start = read_group[0]["offset"]
                data = memoryview(
                    archive.read_at(
                        read_group[-1]["offset"] + read_group[-1]["length"] - start,
                        start,
                    )
                )
                for entry in read_group:
                    yield _parse_warc_record(
                        data[entry["offset"] - start :][: entry["length"]], entry
                    )


def read_records(
    entries: DataFrame, max_gap: int = MAX_GAP_BYTES, max_read: int = MAX_READ_BYTES
) -> DataFrame:
    """Read the record for each index entry, using ``RECORD_SCHEMA``. Revisits have a null ``payload``.

    Large files are split across tasks by byte range. A record that is corrupt or does not match its entry fails the job.
    """
    # Entries are much smaller than their records, so set the partition count to stop AQE coalescing by size.
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    partitioned_df = entries.select(INDEX_SCHEMA.names).repartition(
        num_partitions, "file", F.floor(F.col("offset") / max_read)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_batches(
            _fetch_records(_rows(batches), max_gap, max_read), RECORD_SCHEMA
        )

    return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def read_pages(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the given entries of ``index``, fetching each payload once."""
    responses = index.where(F.col("record_type") == RESPONSE).dropDuplicates(
        ["payload_digest"]
    )
    required_responses = responses.join(
        entries.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    payloads = read_records(required_responses).select(
        "payload_digest", F.col("payload").cast("string").alias("html")
    )
    return lookup_join(
        entries.select("page_id", "url", "payload_digest"), payloads, "payload_digest"
    ).drop("payload_digest")
