"""Read and write WARC 1.1 archives as seekable Zstandard bundles, indexed for random access.

An archive is a directory. `bundles/` holds `.warc.zst` files of independent frames, and the Parquet
table `index/` maps each record id to its bundle, frame and offset in that frame. Tasks write
content-addressed bundles, and Spark commits the index. Only indexed records belong to the
archive, so a retried or failed task cannot duplicate or corrupt a record.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hangarworks.llm.batches import MEBIBYTE, iter_slices
from hangarworks.llm.seekable import SeekableFile, compress_frame, seek_table
from hangarworks.llm.tables import with_group_totals
from hangarworks.session import estimate_task_count
from hangarworks.sources.files import qualify_path

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)

# Every record requires a target URI, so this placeholder is used for null URLs.
_PLACEHOLDER_URL = "about:invalid"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = MEBIBYTE // 4,
    bundle_bytes: int = 32 * MEBIBYTE,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to a new archive at `path`, which must be on shared storage.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a `response`, and the rest become `revisit` records that refer to it. Frames roll
    over at `frame_bytes` of uncompressed records, and bundles at `bundle_bytes` of compressed data.

    Null HTML becomes an empty payload, and records are never split across frames. Null ids and URLs
    round-trip as null; null ids sort first. Rows tied for the largest id are all responses, and
    duplicate rows produce identical records with the same record id. Empty input produces an
    empty archive. Other columns are ignored. Fails rather than overwriting an existing archive.
    """
    archive_uri = qualify_path(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.make_valid_utf8(url_column).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        # SHA-1 is the usual WARC digest, but collisions can be forged, so add a second hash.
        F.struct(F.sha1(payload), F.xxhash64(payload)).alias("content"),
    )
    grouped = with_group_totals(
        hashed_pages,
        "content",
        ["page_id", "url"],
        last=(F.max, F.struct("page_id", "url")),
    )
    is_revisit = (
        f"length(payload) >= {min_revisit_bytes} AND NOT page_id <=> last.page_id"
    )
    records = grouped.selectExpr(
        "page_id",
        "url",
        "payload",
        "digest",
        f"IF({is_revisit}, last, NULL) AS original",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for batch_slice in iter_slices(batch["payload"])
            for page in batch[batch_slice].to_pylist()
        )
        frames = _iter_frames(pages, date, frame_bytes)
        while index := _write_bundle(frames, archive_uri, bundle_bytes):
            yield pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)

    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{path}/index"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: `record_id`, `page_id`, `bundle`, `frame`, in-frame `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_archive(
    spark: SparkSession, path: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read all records in an archive, or only those in `entries`, a subset of its index.

    Only the required frames are read. For a response, `payload_bytes` and `payload_digest` are
    computed from `payload`, and a digest mismatch raises an error. A revisit has no payload: both
    values come from its headers, and `refers_to` (page id) and `refers_to_record` identify the
    original response.
    """
    archive_uri = qualify_path(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(archive_uri)
        index_entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in groupby(index_entries, itemgetter("bundle")):
            with fs.open_input_file(f"{root}/bundles/{bundle}") as file:
                reader = SeekableFile(file)
                for frame_idx, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.frame(frame_idx)
                    extents = map(itemgetter("offset", "length"), frame_entries)
                    records = [
                        _parse_record(content[start : start + length])
                        for start, length in extents
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    entries = read_index(spark, path) if entries is None else entries
    locations = entries.select("bundle", "frame", "offset", "length")
    # Set the partition count explicitly, as index entries are far smaller than their records.
    partitioned = locations.repartitionByRange(
        estimate_task_count(spark), "bundle", "frame"
    )
    return partitioned.sortWithinPartitions(*locations.columns).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _iter_frames(
    pages: Iterator[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    """Yield compressed frames of complete records, each paired with its index entries."""
    buffer, entries = bytearray(), []
    for page in pages:
        record_id = _record_id(page, page["digest"])
        record = _serialize_record(page, record_id, date)
        extent = {"offset": len(buffer), "length": len(record)}
        entries.append({"record_id": record_id, "page_id": page["page_id"], **extent})
        buffer += record
        if len(buffer) >= frame_bytes:
            yield compress_frame(buffer), entries
            buffer, entries = bytearray(), []
    if entries:
        yield compress_frame(buffer), entries


def _write_bundle(
    frames: Iterator[tuple[bytes, list[dict]]], archive_uri: str, byte_budget: int
) -> list[dict]:
    """Write the next frames as one bundle and return its index entries (empty if none remain)."""
    bundle_frames, index, digest = [], [], hashlib.sha256()
    for frame, entries in frames:
        index += [{**entry, "frame": len(bundle_frames)} for entry in entries]
        bundle_frames.append(frame)
        digest.update(frame)
        byte_budget -= len(frame)
        if byte_budget <= 0:
            break
    filename = f"{digest.hexdigest()[:32]}.warc.zst"
    if bundle_frames:
        fs, root = _resolve_filesystem(archive_uri)
        fs.create_dir(f"{root}/bundles")
        temp_path = f"{root}/bundles/.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path, compression=None) as file:
            file.writelines([*bundle_frames, seek_table(bundle_frames)])
        fs.move(temp_path, f"{root}/bundles/{filename}")
    return [{**entry, "bundle": filename} for entry in index]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Only the S3 scheme needs rewriting."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _record_id(page: dict, digest: str) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['page_id']} {digest} {page['url']}"
    ).urn


def _target_uri(url: str | None) -> str:
    return _PLACEHOLDER_URL if not url else quote(url, _URL_SAFE_CHARS)


def _serialize_record(page: dict, record_id: str, date: str) -> bytes:
    """Serialize a WARC record. Headers without a WARC- or Content- prefix are custom extensions."""
    url, original = page["url"], page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
        "Page-URL": None if url is None else quote(url),
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{_record_id(original, page['digest'])}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", headers) + block + b"\r\n\r\n"


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _parse_record(record: bytes) -> dict:
    headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = headers["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest."
        )
    return {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": unquote(headers["Page-URL"]) if "Page-URL" in headers else None,
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "refers_to": int(headers["Refers-To-Page-ID"]) if is_revisit else None,
        "refers_to_record": (
            headers["WARC-Refers-To"].strip("<>") if is_revisit else None
        ),
    }
