"""Read and write Zstandard-compressed WARC archives of web pages.

Tasks stream archives through Arrow's file systems (local, HDFS, S3, GCS and others), so an archive
never has to fit in memory. Each task attempt writes to unique file names, and an archive is visible
only once Spark has committed its row to the folder's manifest. A lost executor can therefore leave
an orphaned file, but never a missing or duplicate record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from watchfloor.llm import arrays, warc_format
from watchfloor.llm.warc_format import ArchiveError, FrameReader, Record
from watchfloor.operators import joins
from watchfloor.sources import scratch
from watchfloor.sources.files import StoragePath

_MANIFEST_FILE = "manifest.parquet"
_PAGE_ID_HEADER = "Watchfloor-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

_DICTIONARY_BYTES = 112 * 2**10
_SAMPLE_BYTES_PER_PAGE = 8 * 2**10
_BUFFER_BYTES = 4 * 2**20

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _resolve(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style location, which isn't percent-encoded, to a file system and path."""
    uri = quote(location, safe=":/@") if urlsplit(location).scheme else location
    return pyarrow.fs.FileSystem.from_uri(uri)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    first_page_id = page["first_page_id"]
    is_revisit = first_page_id is not None and first_page_id != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[_PAGE_ID_HEADER] = page["page_id"]
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(first_page_id, page["digest"])
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )
    return warc_format.format_record(headers, block)


def _train_dictionary(pages: DataFrame, sample_pages: int, date: str) -> bytes | None:
    """Train a compression dictionary on sampled page prefixes; return None if there are too few."""
    step = max(1, pages.count() // max(1, sample_pages))
    sample = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0).withColumns(
        {
            "payload": F.substring("payload", 1, _SAMPLE_BYTES_PER_PAGE),
            "first_page_id": F.lit(None),
        }
    )
    records = [
        _format_page_record(page.asDict(), date) for page in sample.take(sample_pages)
    ]
    size = min(_DICTIONARY_BYTES, sum(map(len, records)) // 20)
    try:
        return zstandard.train_dictionary(size, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return None


def _write_frames(
    frames: Iterator[bytes], folder: str, dictionary_frame: bytes, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write frames to archives, rolling over at ``archive_bytes``, and yield the manifest rows."""
    while first_frame := next(frames, None):
        name = f"{uuid.uuid4().hex}.warc.zst"
        filesystem, path = _resolve(folder)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{name}", None, _BUFFER_BYTES
        ) as archive:
            size, record_count = archive.write(dictionary_frame + first_frame), 1
            while size < archive_bytes and (frame := next(frames, None)):
                size, record_count = size + archive.write(frame), record_count + 1
        yield pa.record_batch(
            {"name": [name], "records": [record_count], "size": [size]}
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**30,
    dictionary_pages: int = 1000,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits of it. A page without an id is never the target
    of a revisit. Null HTML is written as empty, a null URL as ``about:blank``, and duplicate rows
    are kept. The compression dictionary is trained on the first 8 KB of up to ``dictionary_pages``
    pages, which affects only archive size. Returns the result of ``list_archives``.
    """
    spark = pages.sparkSession
    if StoragePath(spark, folder).exists():
        raise FileExistsError(folder)
    folder = StoragePath(spark, folder).absolute()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select("page_id", "url", payload).withColumn(
        "digest", F.sha2("payload", 256)
    )
    dictionary = _train_dictionary(pages, dictionary_pages, date)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True
        )
        frames = (
            compressor.compress(_format_page_record(page, date))
            for batch in arrays.slices(batches, "payload")
            for page in batch.to_pylist()
        )
        dictionary_frame = (
            warc_format.build_dictionary_frame(dictionary) if dictionary else b""
        )
        return _write_frames(frames, folder, dictionary_frame, archive_bytes)

    with scratch.tidying_up():
        large_pages = pages.where(F.length("payload") >= min_revisit_bytes)
        # Materialize the aggregate so Spark can split skewed partitions when many pages share a payload.
        first_page_ids = scratch.spool(
            large_pages.groupBy("digest").agg(F.min("page_id").alias("first_page_id"))
        )
        pages_with_first_id = pages.join(
            joins.disable_broadcast(first_page_ids), "digest", "left"
        )
        manifest = pages_with_first_id.mapInArrow(
            write_partition, "name string, records long, size long"
        )
        manifest.write.parquet(f"{folder}/{_MANIFEST_FILE}")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``size`` of each archive in a folder's manifest.

    Falls back to listing ``.warc.zst`` files if there is no manifest.
    """
    folder = StoragePath(spark, StoragePath(spark, folder).absolute())
    if (folder / _MANIFEST_FILE).exists():
        manifest = spark.read.parquet((folder / _MANIFEST_FILE).uri)
        return manifest.select(
            F.concat(F.lit(f"{folder.uri}/"), "name").alias("path"), "size"
        )
    files = spark.read.load(
        folder.uri, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return files.select("path", F.col("length").alias("size"))


def _verify_digest(record: Record) -> None:
    """Verify a complete payload against its digest, which may be hexadecimal or base 32."""
    algorithm, _, expected = (
        record.headers.get("warc-payload-digest", "").lower().partition(":")
    )
    partial_markers = {"warc-truncated", "warc-segment-number"}.intersection(
        record.headers
    )
    if (
        algorithm in ("sha1", "sha256")
        and record.headers["warc-type"] != "revisit"
        and not partial_markers
    ):
        digest = hashlib.new(algorithm, record.payload).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise ArchiveError("The payload doesn't match its digest")


def _parse_record_fields(frame: bytes) -> dict:
    try:
        record = warc_format.parse_record(frame)
        _verify_digest(record)
    except ArchiveError as error:
        return {"error": str(error)}
    return {
        "record_type": record.headers["warc-type"],
        "record_id": record.headers["warc-record-id"],
        "url": record.headers.get("warc-target-uri"),
        "refers_to": record.headers.get("warc-refers-to"),
        "headers": record.headers,
        "payload": record.payload,
    }


def _read_archive(location: str) -> Iterator[dict]:
    filesystem, path = _resolve(location)
    with filesystem.open_input_stream(path, None, _BUFFER_BYTES) as stream:
        reader = FrameReader(stream)
        try:
            for frame in reader:
                yield {
                    "archive": location,
                    "offset": reader.offset,
                    **_parse_record_fields(frame),
                }
        except ArchiveError as error:
            yield {"archive": location, "offset": reader.offset, "error": str(error)}


def _to_record_batches(rows: Iterable[dict], strict: bool) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        if strict and "error" in row:
            raise ArchiveError(
                f"{row['archive']} at byte {row['offset']}: {row['error']}"
            )
        batch.append(row)
        size += len(row.get("payload", b"")) + 2**10
        if size >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)


def read_archives(archives: DataFrame, *, strict: bool = True) -> DataFrame:
    """Read the archive at each ``path`` into one row per record, using one task per archive.

    Returns the ``archive``, the frame's ``offset``, ``record_type``, ``record_id``, ``url``, the
    id that a revisit ``refers_to``, all ``headers`` keyed by lower-case name, and the ``payload``.

    Validates checksums, required headers, lengths and payload digests. Invalid data fails the job
    if ``strict``, and otherwise produces a row with an ``error``. Reading continues after an
    invalid record, but stops at a corrupt frame because its end is unknown. Empty files and null
    paths produce no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location in batch["path"].to_pylist():
                yield from _to_record_batches(_read_archive(location), strict)

    paths = archives.select("path").dropna()
    return paths.repartition(max(1, paths.count())).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _page_id() -> Column:
    return (
        F.try_element_at("headers", F.lit(_PAGE_ID_HEADER.lower()))
        .try_cast("long")
        .alias("page_id")
    )


@scratch.spooled
def index_pages(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record and the location of its payload.

    Returns ``page_id``, ``url``, ``record_type`` and the page that a revisit ``refers_to``, plus
    the ``archive``, ``offset``, ``payload_bytes`` and SHA-256 ``payload_digest`` of the response
    that stores the payload. These are null for a revisit whose response isn't in ``records``.
    """
    payload_info = F.struct(
        _page_id(),
        "archive",
        "offset",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    pages = scratch.spool(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            _page_id(),
            "url",
            "record_type",
            "record_id",
            "refers_to",
            payload_info.alias("stored"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = pages.where(~is_revisit)
    responses_by_id = responses.groupBy(F.col("record_id").alias("refers_to"))
    revisits = joins.join_aggregate(
        pages.where(is_revisit).drop("stored"),
        responses_by_id.agg(F.min("stored").alias("stored")),
        ["refers_to"],
    )
    return responses.unionByName(revisits).select(
        "page_id",
        "url",
        "record_type",
        F.when(is_revisit, F.col("stored.page_id")).alias("refers_to"),
        *(
            f"stored.{name}"
            for name in ("archive", "offset", "payload_bytes", "payload_digest")
        ),
    )
